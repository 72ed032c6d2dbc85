SELECT request_id, logged_at, reason FROM (
  SELECT DISTINCT ON (request_id, logged_at) request_id, logged_at,
    CASE WHEN host IS NULL OR host = '' THEN 'no_host'
         WHEN ts IS NULL THEN 'no_time'
         WHEN url IS NULL OR url = '' THEN 'no_url'
         WHEN status IS NULL OR status NOT BETWEEN 100 AND 599 THEN 'bad_status'
         WHEN bytes < 0 THEN 'bad_bytes' END AS reason
  FROM request_records
) WHERE reason IS NOT NULL
