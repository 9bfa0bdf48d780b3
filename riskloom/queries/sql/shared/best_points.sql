-- uses: roc_curve_points, run_areas
-- The point of each curve with the greatest Youden's J.
SELECT * FROM roc_curve_points JOIN run_areas USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tp * negatives - fp * positives DESC, threshold DESC) = 1
