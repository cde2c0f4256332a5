SELECT line_id, delivery_id, f IS NOT NULL AS accepted,
       f[1]::BIGINT AS forecast_id, f[2]::BIGINT AS store, f[3]::INT AS day_of_week,
       f[4]::DATE AS sale_date, nullif(f[5], '')::INT AS is_open, f[6]::INT AS promo,
       nullif(f[7], '') AS state_holiday, f[8]::INT AS school_holiday
FROM (SELECT *,
             CASE WHEN len(fields) = 8 AND try_cast(fields[4] AS DATE) >= DATE '0001-01-01'
                   AND regexp_full_match(array_to_string(fields, ','),
                       '-?\d{1,18},-?\d{1,18},[1-7],\d{4}-\d\d-\d\d,[01]?,[01],[0abc]?,[01]')
                  THEN fields END AS f
      FROM split_lines WHERE file_name = 'test.csv')
