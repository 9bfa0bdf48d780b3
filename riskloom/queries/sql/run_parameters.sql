SELECT run_id, entry.param_name, experiment, last(entry.param_value ORDER BY place) AS param_value,
       count(*)::INT AS n_entries, count(DISTINCT [entry.param_value]) > 1 AS conflicting,
       CASE WHEN regexp_full_match(param_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(param_value AS DOUBLE)) THEN param_value::DOUBLE END AS number_value
FROM (SELECT run_id, experiment, unnest(params) AS entry, generate_subscripts(params, 1) AS place FROM training_runs)
WHERE entry.param_name IS NOT NULL
GROUP BY run_id, entry.param_name, experiment
