WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT day, status_class, requests,
       CAST(requests AS DOUBLE) / sum(requests) OVER (PARTITION BY day) AS share
FROM (
  SELECT CAST(ts AS DATE) AS day,
         CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'invalid' END AS status_class,
         count(*) AS requests
  FROM latest WHERE ts IS NOT NULL GROUP BY ALL
)
