SELECT row_id, store, sale_date, opened_on,
       (greatest(sale_date, opened_on) - opened_on)::INT AS open_days
FROM store_days LEFT JOIN competitors USING (store)
