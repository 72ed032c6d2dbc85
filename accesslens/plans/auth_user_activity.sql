WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT auth_user, CAST(ts AS DATE) AS day, count(*) AS requests, count(DISTINCT host) AS hosts
FROM latest WHERE ts IS NOT NULL AND auth_user IS NOT NULL AND auth_user <> '-' GROUP BY ALL
