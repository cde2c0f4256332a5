-- Common table expressions that precede every statement in this folder.
WITH days AS (
    SELECT *,
           year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
           day(sale_date)::INT AS sale_day, week(sale_date)::INT AS iso_week,
           isodow(sale_date)::INT AS weekday_no,
           coalesce(list_position(['a', 'b', 'c'], state_holiday) - 1, 3) AS holiday_code,
           received_at::DATE - sale_date > 1 AS late,
           coalesce(sales > 0 AND is_open IS DISTINCT FROM 0, false) AS is_trading
    FROM store_days
),
requests AS (
    SELECT *,
           year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
           week(sale_date)::INT AS iso_week
    FROM future_days
),
trading AS (SELECT * FROM days WHERE is_trading),
latest AS (SELECT max(sale_date) AS last_day FROM store_days),
-- Trading rows with the in-sample weekday baseline and its relative error.
baseline AS (
    SELECT *, (prediction - sales + 0.1) / (sales + 0.1::DOUBLE) AS error
    FROM (SELECT *, avg(sales) OVER (PARTITION BY store, sale_year, day_of_week) AS prediction
          FROM trading)
),
batched AS (
    SELECT *, series_pos // 50 AS batch_no, (series_pos % 50)::INT AS batch_pos
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY store ORDER BY sale_date, row_id) - 1 AS series_pos,
                 count(*) OVER (PARTITION BY store) AS series_length
          FROM trading)
    WHERE series_pos // 50 < series_length // 50
),
-- The latest six weeks with both baselines, fitted on the weeks before.
held_out AS (
    SELECT *,
           coalesce(avg(known) OVER (PARTITION BY store, sale_year, day_of_week),
                    avg(known) OVER (PARTITION BY store, day_of_week),
                    avg(known) OVER (PARTITION BY store), avg(known) OVER ()) AS by_weekday,
           coalesce(avg(known) OVER (PARTITION BY store, sale_year, iso_week),
                    avg(known) OVER (PARTITION BY store, iso_week),
                    avg(known) OVER (PARTITION BY store), avg(known) OVER ()) AS by_week
    FROM (SELECT *, CASE WHEN sale_date <= last_day - 42 THEN sales END AS known
          FROM trading, latest)
    QUALIFY known IS NULL
),
-- Requests among the trading rows, so that windows give them the history's means.
asked AS (SELECT * FROM requests UNION ALL BY NAME SELECT * FROM trading),
competitors AS (
    SELECT *,
           CASE WHEN NOT isnan(competition_distance) THEN competition_distance END AS distance,
           CASE WHEN competition_open_since_month BETWEEN 1 AND 12
                 AND competition_open_since_year BETWEEN 1 AND 9999
                THEN make_date(competition_open_since_year, competition_open_since_month, 1)
           END AS opened_on
    FROM stores
),
coded_stores AS (
    SELECT store,
           list_position(['a', 'b', 'c', 'd'], store_type) - 1 AS type_code,
           list_position(['a', 'b', 'c'], assortment) - 1 AS assortment_code,
           type_code IS NOT NULL AND assortment_code IS NOT NULL AS encodable,
           coalesce(distance, median(distance) OVER ()) AS competition_distance,
           distance IS NULL AS distance_filled,
           promo2
    FROM competitors
),
usable_stores AS (SELECT * FROM coded_stores WHERE encodable),
picks AS (SELECT DISTINCT * FROM split_picks WHERE side IN ('train', 'test')),
accepted_splits AS (
    SELECT split_name FROM split_picks
    EXCEPT
    SELECT split_name FROM picks GROUP BY split_name, store, batch_no HAVING count(*) = 2
),
trials AS (SELECT DISTINCT *, CASE WHEN isfinite(score) THEN score END AS usable FROM search_trials),
boards AS (
    SELECT run_id, CASE WHEN json_valid(body) THEN
                       CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS board
    FROM leaderboard_files
),
entries AS (
    SELECT run_id, model, place,
           CASE WHEN json_type(raw) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN
               CASE WHEN isfinite(raw::DOUBLE) THEN raw::DOUBLE END END AS score
    FROM (SELECT *, json_extract(board, '/' || model || '/score') AS raw
          FROM (SELECT run_id, board, unnest(json_keys(board)) AS model,
                       generate_subscripts(json_keys(board), 1) AS place
                FROM boards))
),
-- Data lines with their unquoted fields, which are null if the quoting is broken.
split_lines AS (
    SELECT line_id, delivery_id, file_name,
           CASE WHEN regexp_full_match(closed, '(("[^"]*"|[^",]*),)+') THEN
               [trim(field, '"') FOR field IN regexp_extract_all(closed, '("[^"]*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS closed
          FROM csv_lines WHERE line_no > 1)
),
history_lines AS (
    SELECT line_id, delivery_id, f IS NOT NULL AS accepted,
           f[1]::BIGINT AS store, f[2]::INT AS day_of_week, f[3]::DATE AS sale_date,
           nullif(f[4], '')::BIGINT AS sales, nullif(f[5], '')::BIGINT AS customers,
           nullif(f[6], '')::INT AS is_open, f[7]::INT AS promo,
           nullif(f[8], '') AS state_holiday, f[9]::INT AS school_holiday
    FROM (SELECT *,
                 CASE WHEN len(fields) = 9 AND try_cast(fields[3] AS DATE) >= DATE '0001-01-01'
                       AND regexp_full_match(array_to_string(fields, ','),
                           '-?\d{1,18},[1-7],\d{4}-\d\d-\d\d,(-?\d{1,18})?,(-?\d{1,18})?,'
                           || '[01]?,[01],[0abc]?,[01]')
                      THEN fields END AS f
          FROM split_lines WHERE file_name = 'train.csv')
),
store_lines AS (
    SELECT line_id, delivery_id, f IS NOT NULL AS accepted,
           f[1]::BIGINT AS store, f[2] AS store_type, f[3] AS assortment,
           nullif(f[4], '')::DOUBLE AS competition_distance,
           nullif(f[5], '')::INT AS competition_open_since_month,
           nullif(f[6], '')::INT AS competition_open_since_year,
           f[7]::INT AS promo2, nullif(f[8], '')::INT AS promo2_since_week,
           nullif(f[9], '')::INT AS promo2_since_year, nullif(f[10], '') AS promo_interval
    FROM (SELECT *,
                 CASE WHEN len(fields) = 10
                       AND coalesce(try_cast(fields[5] AS INT), 1) BETWEEN 1 AND 12
                       AND coalesce(try_cast(fields[8] AS INT), 1) BETWEEN 1 AND 53
                       AND regexp_full_match(array_to_string(fields[:9], ','),
                           '-?\d{1,18},[a-d],[a-c],(\d+(\.\d+)?)?,\d{0,2},(\d{4})?,'
                           || '[01],\d{0,2},(\d{4})?')
                      THEN fields END AS f
          FROM split_lines WHERE file_name = 'store.csv')
)
