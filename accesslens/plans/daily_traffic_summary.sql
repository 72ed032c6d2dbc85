WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(DISTINCT url) AS urls, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       CAST(count_if(coalesce(status BETWEEN 400 AND 499, false)) AS BIGINT) AS client_errors,
       CAST(count_if(coalesce(status BETWEEN 500 AND 599, false)) AS BIGINT) AS server_errors
FROM latest WHERE ts IS NOT NULL GROUP BY ALL
