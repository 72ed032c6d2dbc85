WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, h AS (SELECT url, CAST(ts AS DATE) AS day, count(*) AS hits FROM latest
           WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY ALL)
SELECT a.url, a.day, a.hits, CAST(sum(b.hits) AS BIGINT) AS hits_7d
FROM h a JOIN h b ON a.url = b.url AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.url, a.day, a.hits
