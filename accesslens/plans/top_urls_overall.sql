WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT url, count(*) AS hits, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rnk
FROM latest WHERE url IS NOT NULL GROUP BY url
QUALIFY rnk <= 10
