SELECT DISTINCT * FROM request_records
