WITH sliced AS (SELECT sale_date, sales::HUGEINT AS sales, unnest([0, weekday_no]) AS slice_no FROM trading),
ranged AS (
    SELECT *, min(sales) OVER slice AS lo, max(sales) OVER slice - min(sales) OVER slice AS span
    FROM sliced
    WINDOW slice AS (PARTITION BY slice_no)
),
binned AS (
    SELECT *, least(1 + 10 * (sales - lo) // greatest(span, 1), 10)::INT AS bin_no FROM ranged
)
SELECT slice_no, sale_date, bin_no, lo + span * (bin_no - 1) / 10 AS bin_low,
       lo + span * bin_no / 10 AS bin_high, count(*) AS n_rows
FROM binned
GROUP BY ALL
