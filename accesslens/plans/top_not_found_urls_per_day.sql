WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT day, url, misses, CAST(rank() OVER (PARTITION BY day ORDER BY misses DESC) AS INTEGER) AS rnk
FROM (
  SELECT CAST(ts AS DATE) AS day, url, count(*) AS misses
  FROM latest
  WHERE url IS NOT NULL AND ts IS NOT NULL AND status = 404
  GROUP BY ALL
)
QUALIFY rnk <= 10
