WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT method, protocol, count(*) AS requests,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM latest GROUP BY ALL
