WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, hd AS (SELECT DISTINCT host, CAST(ts AS DATE) AS day FROM latest WHERE ts IS NOT NULL AND host IS NOT NULL AND host <> ''),
fd AS (SELECT host, min(day) AS first_day FROM hd GROUP BY host)
SELECT day, count(*) AS visitors, CAST(count_if(day = first_day) AS BIGINT) AS new_visitors,
       CAST(count(*) - count_if(day = first_day) AS BIGINT) AS returning_visitors
FROM hd JOIN fd USING (host) GROUP BY day
