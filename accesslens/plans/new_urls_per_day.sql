WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, dated AS (SELECT CAST(ts AS DATE) AS day, url FROM latest WHERE ts IS NOT NULL),
firsts AS (SELECT url, min(day) AS day FROM dated WHERE url IS NOT NULL GROUP BY url)
SELECT d.day,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_urls,
       (SELECT count(DISTINCT url) FROM dated x WHERE x.day = d.day) AS urls
FROM (SELECT DISTINCT day FROM dated) d
