WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT host, CAST(count_if(url = '/robots.txt') AS BIGINT) AS fetches,
       min(CASE WHEN url = '/robots.txt' THEN ts END) AS first_fetch, count(*) AS requests
FROM latest WHERE host IS NOT NULL GROUP BY host HAVING count_if(url = '/robots.txt') > 0
