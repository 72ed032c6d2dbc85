WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, per AS (
  SELECT url, CAST(ts AS DATE) AS day, status, count(*) AS n
  FROM latest WHERE ts IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL GROUP BY ALL
),
dom AS (SELECT url, day, status FROM per QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY n DESC, status) = 1),
seq AS (SELECT url, day, lag(day) OVER (PARTITION BY url ORDER BY day) AS prev_day,
               lag(status) OVER (PARTITION BY url ORDER BY day) AS prev_status, status FROM dom)
SELECT url, day, prev_day, prev_status, status FROM seq WHERE prev_status IS NOT NULL AND prev_status <> status
