WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
),
r AS (SELECT host, ts, coalesce(status BETWEEN 400 AND 599, false) AS failed FROM latest WHERE ts IS NOT NULL),
e AS (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS prev FROM r WHERE failed AND host <> ''),
s AS (SELECT host, ts, count_if(prev IS NULL OR ts - prev > INTERVAL 10 MINUTE)
             OVER (PARTITION BY host ORDER BY ts RANGE UNBOUNDED PRECEDING) AS burst FROM e),
b AS (SELECT host, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS errors FROM s GROUP BY host, burst HAVING count(*) >= 3)
SELECT b.host, burst_start, burst_end, errors, count(r.ts) AS other_requests, count_if(coalesce(r.failed, false)) AS other_errors
FROM b LEFT JOIN r ON r.ts BETWEEN burst_start AND burst_end AND r.host IS DISTINCT FROM b.host
GROUP BY ALL
