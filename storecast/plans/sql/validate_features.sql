WITH verdicts AS (
    SELECT sales >= 0 AS sales, customers >= 0 AS customers,
           day_of_week BETWEEN 1 AND 7 AS day_of_week, promo IN (0, 1) AS promo,
           school_holiday IN (0, 1) AS school_holiday, promo2 IN (0, 1) AS promo2,
           store_type IN ('a', 'b', 'c', 'd') AS store_type,
           assortment IN ('a', 'b', 'c') AS assortment, isfinite(distance) AS competition_distance
    FROM store_days AS d LEFT JOIN competitors USING (store)
    WHERE is_open IS DISTINCT FROM 0 AND d.sales IS DISTINCT FROM 0
),
counts AS (
    SELECT {'n_rows': count(*), 'n_present': count(COLUMNS(*)),
            'n_invalid': count(nullif(COLUMNS(*), true))} AS '\0'
    FROM verdicts
)
SELECT input_name, found.n_rows, found.n_rows - found.n_present AS n_missing, found.n_invalid,
       found.n_rows > 0 AND n_missing + found.n_invalid = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME input_name VALUE found)
