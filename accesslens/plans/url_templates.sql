WITH RECURSIVE u AS (SELECT DISTINCT url, split_part(url, '?', 1) AS path FROM request_records WHERE url IS NOT NULL),
p AS (SELECT DISTINCT path, string_split(path, '/') AS segments FROM u),
t AS (
  SELECT path, segments, 0 AS level, NULL::VARCHAR AS template FROM p
  UNION ALL
  SELECT path, segments, level + 1, concat_ws('/', template,
         CASE WHEN segments[level + 1] = '' OR count(*) OVER (PARTITION BY template, segments[level + 1]) >= 10
              THEN segments[level + 1] ELSE '{}' END)
  FROM t WHERE level < len(segments)
)
SELECT url, template FROM u JOIN t USING (path) WHERE level = len(segments)
