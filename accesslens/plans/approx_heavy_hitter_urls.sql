WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
),
counts AS (
  SELECT CAST(ts AS DATE) AS day, url, count(*) AS est_hits
  FROM latest WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY ALL
),
shares AS (SELECT day, url, est_hits, sum(est_hits) OVER (PARTITION BY day) AS m FROM counts)
SELECT day, url, est_hits FROM shares WHERE est_hits >= 0.01 * m
