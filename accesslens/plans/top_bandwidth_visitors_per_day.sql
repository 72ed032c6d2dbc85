WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT day, host, bytes, CAST(rank() OVER (PARTITION BY day ORDER BY bytes DESC) AS INTEGER) AS rnk
FROM (
  SELECT CAST(ts AS DATE) AS day, host, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
  FROM latest WHERE ts IS NOT NULL AND host IS NOT NULL GROUP BY ALL
)
QUALIFY rnk <= 5
