SELECT weekday_no, count(*) AS n_dates, avg(daily_mean) AS mean_sales
FROM (SELECT sale_date, weekday_no, avg(sales) AS daily_mean FROM trading GROUP BY ALL)
GROUP BY weekday_no
