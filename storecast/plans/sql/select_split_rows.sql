SELECT split_name, row_id, side, store, batch_no, sale_date, sales
FROM batched JOIN picks USING (store, batch_no) JOIN accepted_splits USING (split_name)
