WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, classed AS (
  SELECT CAST(r.ts AS DATE) AS day, r.host,
         CASE WHEN l.is_robot THEN 'robot' WHEN NOT l.is_robot THEN 'human' ELSE 'unlabeled' END AS host_class
  FROM latest r LEFT JOIN host_labels l ON r.host = l.host
  WHERE r.ts IS NOT NULL
),
counts AS (SELECT day, host_class, count(*) AS requests, count(DISTINCT host) AS hosts FROM classed GROUP BY ALL)
SELECT day, host_class, requests, hosts, CAST(requests AS DOUBLE) / sum(requests) OVER (PARTITION BY day) AS share
FROM counts
