WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT host, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT CAST(ts AS DATE)) AS active_days, count(*) AS requests
FROM latest WHERE ts IS NOT NULL AND host IS NOT NULL AND host <> '' GROUP BY host
