SELECT row_id, store, sale_date, len(string_split(missing_columns, ','))::INT AS n_missing,
       missing_columns
FROM (SELECT *, concat_ws(',',
                    CASE WHEN sales IS NULL THEN 'sales' END,
                    CASE WHEN customers IS NULL THEN 'customers' END,
                    CASE WHEN is_open IS NULL THEN 'is_open' END,
                    CASE WHEN state_holiday IS NULL THEN 'state_holiday' END,
                    CASE WHEN store_type IS NULL THEN 'store_type' END,
                    CASE WHEN distance IS NULL THEN 'competition_distance' END) AS missing_columns
      FROM store_days LEFT JOIN competitors USING (store))
WHERE missing_columns <> ''
