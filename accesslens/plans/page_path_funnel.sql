WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, r AS (SELECT request_id, host, ts, url FROM latest WHERE ts IS NOT NULL AND host IS NOT NULL AND host <> ''),
o AS (SELECT *, lag(ts) OVER (PARTITION BY host ORDER BY ts, request_id) AS prev_ts,
             lead(ts) OVER (PARTITION BY host ORDER BY ts, request_id) AS next_ts,
             lead(url) OVER (PARTITION BY host ORDER BY ts, request_id) AS next_url0
      FROM r),
m AS (SELECT *, prev_ts IS NULL OR ts - prev_ts > INTERVAL 30 MINUTE AS is_entry,
             next_ts IS NULL OR next_ts - ts > INTERVAL 30 MINUTE AS is_exit FROM o),
s AS (SELECT *, max(CASE WHEN is_entry THEN ts END) OVER (PARTITION BY host ORDER BY ts, request_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM m),
r1 AS (SELECT host, session_start, ts, request_id, ts AS t1 FROM s WHERE url = '/'),
r2 AS (SELECT s.host, s.session_start, s.ts, s.request_id, t1 FROM s JOIN r1 p ON s.host = p.host AND s.session_start = p.session_start
       AND (s.ts, s.request_id) > (p.ts, p.request_id) AND s.ts - t1 <= INTERVAL 10 MINUTE WHERE s.url = '/index.html'),
r3 AS (SELECT s.host, s.session_start FROM s JOIN r2 p ON s.host = p.host AND s.session_start = p.session_start
       AND (s.ts, s.request_id) > (p.ts, p.request_id) AND s.ts - t1 <= INTERVAL 10 MINUTE WHERE s.url = '/search'),
n AS (SELECT (SELECT count(DISTINCT (host, session_start)) FROM r1) AS n1, (SELECT count(DISTINCT (host, session_start)) FROM r2) AS n2,
             (SELECT count(DISTINCT (host, session_start)) FROM r3) AS n3)
SELECT 1 AS step, '/' AS url, n1 AS visits, CASE WHEN n1 > 0 THEN 1.0::DOUBLE END AS share FROM n
UNION ALL SELECT 2, '/index.html', n2, CASE WHEN n1 > 0 THEN n2 / n1 END FROM n
UNION ALL SELECT 3, '/search', n3, CASE WHEN n1 > 0 THEN n3 / n1 END FROM n
