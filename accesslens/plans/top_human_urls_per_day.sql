WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT day, url, hits, CAST(rank() OVER (PARTITION BY day ORDER BY hits DESC) AS INTEGER) AS rnk
FROM (
  SELECT CAST(ts AS DATE) AS day, url, count(*) AS hits
  FROM latest
  WHERE ts IS NOT NULL AND url IS NOT NULL
    AND (host IS NULL OR host NOT IN (SELECT host FROM host_labels WHERE is_robot))
  GROUP BY ALL
)
QUALIFY rnk <= 3
