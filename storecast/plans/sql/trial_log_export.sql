WITH parsed AS (
    -- DuckDB accepts a bare NaN or Infinity, which JSON doesn't.
    SELECT *, regexp_matches(regexp_replace(params, '"([^"\\]|\\.)*"', '', 'g'), 'NaN|Inf') AS bare,
           CASE WHEN json_valid(params) AND NOT bare THEN params::JSON END AS settings,
           ['BIGINT', 'UBIGINT'] AS integers, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
    FROM trials
)
SELECT run_id, model, trial_no, usable AS score,
       CASE WHEN json_type(settings, '$.epsilon') IN numbers
            THEN (settings ->> '$.epsilon')::DOUBLE END AS epsilon,
       CASE WHEN json_type(settings, '$.gamma') IN numbers
            THEN (settings ->> '$.gamma')::DOUBLE END AS gamma,
       (settings ->> '$.gamma') IS NOT DISTINCT FROM 'auto' AS gamma_auto,
       CASE WHEN json_type(settings, '$.learning_rate') IN numbers
            THEN (settings ->> '$.learning_rate')::DOUBLE END AS learning_rate,
       CASE WHEN json_type(settings, '$.max_depth') IN integers
            THEN try_cast(settings ->> '$.max_depth' AS INT) END AS max_depth,
       CASE WHEN json_type(settings, '$.reg_alpha') IN numbers
            THEN (settings ->> '$.reg_alpha')::DOUBLE END AS reg_alpha,
       CASE WHEN json_type(settings, '$.hidden_features') = 'ARRAY'
             AND list_has_all(integers, json_type(settings, '$.hidden_features[*]'))
            THEN try_cast(settings ->> '$.hidden_features' AS INT[]) END AS hidden_features,
       CASE WHEN json_type(settings, '$.predict_logs') = 'BOOLEAN'
            THEN (settings ->> '$.predict_logs')::BOOLEAN END AS predict_logs
FROM parsed
