WITH counted AS (
    SELECT row_no, defaulted, count(*) OVER (PARTITION BY defaulted) AS n_alike
    FROM feature_rows JOIN label_rows USING (row_no)
    WHERE split = 'train' AND defaulted IN (0, 1)
)
SELECT row_no, defaulted, count(*) OVER () / (count(DISTINCT defaulted) OVER () * n_alike) AS balanced_weight,
       max(n_alike) OVER () / n_alike AS ratio_weight, if(defaulted = 1, 7, 1)::DOUBLE AS fixed_weight
FROM counted
