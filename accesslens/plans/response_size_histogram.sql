WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT CAST(ts AS DATE) AS day,
       CAST(CASE WHEN bytes = 0 THEN -1 ELSE length(bin(bytes)) - 1 END AS INTEGER) AS bucket,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM latest WHERE ts IS NOT NULL AND bytes IS NOT NULL AND bytes >= 0 GROUP BY ALL
