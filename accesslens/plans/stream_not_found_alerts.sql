WITH f AS (
  SELECT host, logged_at, status FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at) = 1
),
m AS (SELECT host, logged_at, lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at) AS prev FROM f WHERE status = 404 AND host <> ''),
s AS (SELECT host, logged_at, count_if(prev IS NULL OR logged_at - prev > INTERVAL 10 MINUTE)
             OVER (PARTITION BY host ORDER BY logged_at RANGE UNBOUNDED PRECEDING) AS burst FROM m)
SELECT host, min(logged_at) AS burst_start, list(logged_at ORDER BY logged_at)[3] AS alert_at
FROM s GROUP BY host, burst HAVING count(*) >= 3
