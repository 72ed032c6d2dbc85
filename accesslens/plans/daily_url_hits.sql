WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT CAST(ts AS DATE) AS day, url, count(*) AS hits FROM latest WHERE url IS NOT NULL GROUP BY ALL
