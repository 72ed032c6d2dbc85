WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT day, hour, requests
FROM (SELECT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS requests
      FROM latest WHERE ts IS NOT NULL GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY day ORDER BY requests DESC) = 1
