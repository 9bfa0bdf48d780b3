-- uses: cleaned_messages, score_linear_models
SELECT loan_id, model_id, message_id, submitted_at, score, prediction
FROM score_linear_models JOIN cleaned_messages USING (message_id, loan_id)
QUALIFY row_number() OVER (PARTITION BY loan_id, model_id ORDER BY submitted_at DESC, message_id DESC) = 1
