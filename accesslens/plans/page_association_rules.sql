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
v AS (SELECT count(*) AS n FROM s WHERE is_entry),
p AS (SELECT DISTINCT host, session_start, url FROM s WHERE url IS NOT NULL),
c AS (SELECT url, count(*) AS held FROM p GROUP BY url),
pairs AS (SELECT a.url AS from_url, b.url AS to_url, count(*) AS visits
          FROM p a JOIN p b ON a.host = b.host AND a.session_start = b.session_start AND a.url <> b.url GROUP BY ALL)
SELECT from_url, to_url, visits, visits / n AS support, visits / f.held AS confidence,
       visits * n / (f.held * t.held) AS lift
FROM pairs, v JOIN c f ON f.url = from_url JOIN c t ON t.url = to_url
WHERE visits * 100 >= n AND visits * 5 >= f.held
