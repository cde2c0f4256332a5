WITH sliced AS (
    SELECT sale_date, avg(sales) AS mean, stddev_pop(sales) AS deviation,
           unnest([0, weekday_no]) AS slice_no
    FROM trading
    GROUP BY sale_date, weekday_no
),
placed AS (SELECT *, row_number() OVER (PARTITION BY slice_no ORDER BY sale_date) AS place FROM sliced),
weighted AS (
    SELECT slice_no, here.sale_date, other.mean, other.deviation,
           exp(-1 * pow(here.place - other.place, 2)) AS wide,
           exp(-5 * pow(here.place - other.place, 2)) AS tight
    FROM placed AS here JOIN placed AS other USING (slice_no)
)
SELECT slice_no, sale_date, sum(wide * mean) / sum(wide) AS smooth_mean,
       sum(wide * (mean - deviation)) / sum(wide) AS smooth_lower,
       sum(wide * (mean + deviation)) / sum(wide) AS smooth_upper,
       sum(tight * (mean - deviation)) / sum(tight) AS tight_lower,
       sum(tight * (mean + deviation)) / sum(tight) AS tight_upper
FROM weighted
GROUP BY ALL
