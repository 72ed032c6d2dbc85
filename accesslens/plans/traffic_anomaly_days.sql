WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, c AS (SELECT CAST(ts AS DATE) AS day, count(*) AS requests FROM latest WHERE ts IS NOT NULL GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
s AS (SELECT cal.day, coalesce(c.requests, 0) AS requests FROM cal LEFT JOIN c USING (day)),
w AS (SELECT day, requests,
             row_number() OVER (ORDER BY day) AS i,
             avg(requests) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m,
             stddev_pop(requests) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sd
      FROM s)
SELECT day, CAST(requests AS BIGINT) AS requests,
       CASE WHEN i > 7 THEN CAST(m AS DOUBLE) END AS baseline,
       coalesce(i > 7 AND abs(requests - m) > 3 * sd, false) AS anomalous
FROM w
