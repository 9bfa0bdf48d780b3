-- uses: feature_list
-- One row per prepared row and feature; `cell` is null unless the value is finite.
SELECT row_no, split, feature_no, feature_name, CASE WHEN isfinite(raw) THEN raw END AS cell
FROM (SELECT * FROM feature_rows UNPIVOT INCLUDE NULLS (raw FOR feature_name IN (COLUMNS(* EXCLUDE (row_no, split)))))
JOIN feature_list USING (feature_name)
