WITH counted AS (
  SELECT d.*, coalesce(c.n, 0) AS received_lines FROM log_deliveries d LEFT JOIN (
    SELECT delivery_id, 'primary' AS location, count(DISTINCT line_no) AS n FROM access_lines GROUP BY 1
    UNION ALL
    SELECT delivery_id, 'backup' AS location, count(DISTINCT line_no) AS n FROM mirror_lines GROUP BY 1
  ) c USING (delivery_id, location)
)
, whole AS (SELECT *, declared_lines IS NULL OR received_lines >= declared_lines AS is_whole FROM counted),
pick_whole AS (SELECT file, delivery_id, location FROM whole WHERE location = 'primary' AND is_whole
               QUALIFY row_number() OVER (PARTITION BY file ORDER BY delivered_at, delivery_id) = 1),
pick_other AS (SELECT file, delivery_id, location FROM whole WHERE file NOT IN (SELECT file FROM pick_whole)
               QUALIFY row_number() OVER (PARTITION BY file ORDER BY received_lines DESC,
                       CASE WHEN location = 'primary' THEN 0 ELSE 1 END, delivered_at, delivery_id) = 1),
chosen AS (SELECT * FROM pick_whole UNION ALL SELECT * FROM pick_other),
rows AS (SELECT delivery_id, 'primary' AS location, line_no, line FROM access_lines
         UNION ALL SELECT delivery_id, 'backup', line_no, line FROM mirror_lines)
SELECT DISTINCT c.file, r.line_no, r.line, c.location, c.delivery_id
FROM chosen c JOIN rows r USING (delivery_id, location)
