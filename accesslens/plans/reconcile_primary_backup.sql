WITH p AS (SELECT file, line_no, list_sort(list(DISTINCT line)) AS t FROM access_lines GROUP BY ALL),
b AS (SELECT file, line_no, list_sort(list(DISTINCT line)) AS t FROM mirror_lines GROUP BY ALL),
f AS (SELECT DISTINCT file FROM access_lines INTERSECT SELECT DISTINCT file FROM mirror_lines),
j AS (SELECT coalesce(p.file, b.file) AS file, p.t AS pt, b.t AS bt
      FROM p FULL OUTER JOIN b ON p.file = b.file AND p.line_no = b.line_no)
SELECT file,
       CAST(count_if(pt IS NOT NULL AND bt IS NOT NULL AND pt = bt) AS BIGINT) AS matching,
       CAST(count_if(pt IS NOT NULL AND bt IS NOT NULL AND pt <> bt) AS BIGINT) AS text_differs,
       CAST(count_if(pt IS NOT NULL AND bt IS NULL) AS BIGINT) AS primary_only,
       CAST(count_if(pt IS NULL AND bt IS NOT NULL) AS BIGINT) AS backup_only
FROM j WHERE file IN (SELECT file FROM f) GROUP BY file
