SELECT file, line_no, line, delivery_id, received_at FROM access_lines
