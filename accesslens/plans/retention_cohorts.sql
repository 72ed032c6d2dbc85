WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, hd AS (SELECT DISTINCT host, CAST(ts AS DATE) AS day FROM latest WHERE ts IS NOT NULL AND host IS NOT NULL AND host <> ''),
fd AS (SELECT host, min(day) AS first_day FROM hd GROUP BY host)
, sizes AS (SELECT first_day AS cohort_day, count(*) AS cohort_size FROM fd GROUP BY ALL),
last AS (SELECT max(day) AS last_day FROM hd),
grid AS (SELECT cohort_day, cohort_size, CAST(unnest(range(0, least(30, last_day - cohort_day) + 1)) AS INTEGER) AS day_offset
         FROM sizes, last)
SELECT g.cohort_day, g.day_offset, g.cohort_size,
       (SELECT count(*) FROM hd JOIN fd USING (host)
        WHERE fd.first_day = g.cohort_day AND hd.day = g.cohort_day + g.day_offset) AS active
FROM grid g
