WITH expected AS (SELECT ['sample_submission.csv', 'store.csv', 'test.csv', 'train.csv'] AS names),
deliveries AS (
    SELECT delivery_id, names, list(DISTINCT file_name) AS found,
           count(*) FILTER (line_no > 1 AND list_contains(names, file_name)) AS n_data_lines
    FROM csv_lines, expected
    GROUP BY ALL
)
SELECT delivery_id, list_has_all(found, names) AS complete,
       coalesce(array_to_string([it FOR it IN names IF NOT list_contains(found, it)], ','), '')
           AS missing_files,
       len([it FOR it IN found IF NOT list_contains(names, it)]) AS n_other_files,
       n_data_lines
FROM deliveries
