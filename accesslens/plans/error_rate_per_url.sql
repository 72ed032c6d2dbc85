WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT url, count(*) AS requests, CAST(count_if(coalesce(status BETWEEN 400 AND 599, false)) AS BIGINT) AS errors,
       CAST(count_if(coalesce(status BETWEEN 400 AND 599, false)) AS DOUBLE) / count(*) AS error_rate
FROM latest WHERE url IS NOT NULL GROUP BY ALL
