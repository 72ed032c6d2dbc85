SELECT file, line_no, line, delivery_id, received_at FROM access_lines
QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY received_at, delivery_id) = 1
