WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT day, referrer, hits, CAST(rank() OVER (PARTITION BY day ORDER BY hits DESC) AS INTEGER) AS rnk
FROM (
  SELECT CAST(ts AS DATE) AS day, referrer, count(*) AS hits
  FROM latest
  WHERE referrer IS NOT NULL AND ts IS NOT NULL AND referrer <> '-'
  GROUP BY ALL
)
QUALIFY rnk <= 5
