WITH l AS (SELECT file, line_no, line, count(*) AS a FROM access_lines GROUP BY ALL),
r AS (SELECT file, line_no, line, count(*) AS b FROM mirror_lines GROUP BY ALL),
d AS (SELECT coalesce(l.file, r.file) AS file, coalesce(l.line_no, r.line_no) AS line_no, coalesce(l.line, r.line) AS line,
             coalesce(a, 0) - coalesce(b, 0) AS diff
      FROM l FULL OUTER JOIN r ON l.file IS NOT DISTINCT FROM r.file AND l.line_no IS NOT DISTINCT FROM r.line_no
                                AND l.line IS NOT DISTINCT FROM r.line)
SELECT CASE WHEN diff > 0 THEN 'left' ELSE 'right' END AS side, file, line_no, line, CAST(abs(diff) AS BIGINT) AS surplus
FROM d WHERE diff <> 0
