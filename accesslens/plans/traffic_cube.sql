WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
),
classed AS (
  SELECT CAST(r.ts AS DATE) AS day, r.server,
         CASE WHEN l.is_robot THEN 'robot' WHEN NOT l.is_robot THEN 'human' ELSE 'unlabeled' END AS host_class,
         CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'invalid' END AS status_class,
         r.host, r.bytes
  FROM latest r LEFT JOIN host_labels l ON r.host = l.host
  WHERE r.ts IS NOT NULL
)
SELECT day, server, host_class, status_class, count(*) AS requests, count(DISTINCT host) AS visitors,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM classed GROUP BY CUBE (day, server, host_class, status_class)
HAVING count(*) > 0
