SELECT * FROM history_lines
