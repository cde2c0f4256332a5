SELECT * FROM store_lines
