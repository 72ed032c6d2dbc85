WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS misses, count(DISTINCT url) AS distinct_urls
FROM latest WHERE ts IS NOT NULL AND host IS NOT NULL AND status = 404
GROUP BY ALL HAVING count(*) >= 20
