WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       CAST(count_if(coalesce(status BETWEEN 400 AND 599, false)) AS BIGINT) AS errors
FROM latest WHERE ts IS NOT NULL GROUP BY ALL
