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
visits AS (SELECT host, session_start, max(ts) AS session_end, count(*) AS requests, count(DISTINCT url) AS distinct_urls
           FROM s GROUP BY host, session_start)
SELECT url, CAST(count_if(is_entry) AS BIGINT) AS entries, CAST(count_if(is_exit) AS BIGINT) AS exits
FROM s WHERE url IS NOT NULL AND (is_entry OR is_exit) GROUP BY url
