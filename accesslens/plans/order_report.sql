WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT day, host, hits, CAST(rank() OVER (PARTITION BY day ORDER BY hits DESC) AS INTEGER) AS rnk
FROM (
  SELECT CAST(ts AS DATE) AS day, host, count(*) AS hits
  FROM latest
  WHERE host IS NOT NULL 
  GROUP BY ALL
)
QUALIFY rnk <= 3
