SELECT CAST(ts AS DATE) AS day, count(*) AS records,
       CAST(count_if(logged_at - ts > INTERVAL 1 HOUR) AS BIGINT) AS late_records,
       CAST(floor(max(epoch_us(logged_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM request_records WHERE ts IS NOT NULL GROUP BY ALL
