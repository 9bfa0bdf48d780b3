-- uses: cleaned_messages, message_cells
SELECT *
FROM cleaned_messages
JOIN (SELECT message_id, count(number) = 12 AS complete FROM message_cells GROUP BY message_id) USING (message_id)
