WITH counted AS (
  SELECT d.*, coalesce(c.n, 0) AS received_lines FROM log_deliveries d LEFT JOIN (
    SELECT delivery_id, 'primary' AS location, count(DISTINCT line_no) AS n FROM access_lines GROUP BY 1
    UNION ALL
    SELECT delivery_id, 'backup' AS location, count(DISTINCT line_no) AS n FROM mirror_lines GROUP BY 1
  ) c USING (delivery_id, location)
)
SELECT delivery_id, file, location, declared_lines, CAST(received_lines AS BIGINT) AS received_lines,
       CASE WHEN declared_lines IS NULL THEN 'unstated' WHEN received_lines < declared_lines THEN 'short'
            WHEN received_lines > declared_lines THEN 'excess' ELSE 'complete' END AS verdict
FROM counted
