WITH x AS (
  SELECT file, line_no, delivery_id, received_at, line,
         try_strptime(nullif(regexp_extract(line, '\[(\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1), ''),
                      '%d/%b/%Y:%H:%M:%S %z') AS instant,
         regexp_extract(line, '(?s)^(?:.*?\[\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\](?:[^"]*"(.*?)"(?:\s+(\d{3}|-)(?:\s+(\d+|-))?(?:\s|$)|\s*$))?)?.*$',
                        ['req', 'st', 'sz']) AS tail
  FROM access_lines
),
parsed AS (
  SELECT *,
         string_split_regex(nullif(regexp_replace(tail.req, '^\s+|\s+$', '', 'g'), ''), '\s+') AS tok,
         nullif(regexp_extract(line, '^\s*(\S+)', 1), '') AS h,
         nullif(regexp_extract(line, '^\s*\S+\s+(\S+)', 1), '') AS i,
         nullif(regexp_extract(line, '^\s*\S+\s+\S+\s+(\S+)', 1), '') AS u
  FROM x
)
, requests AS (
  SELECT file, line_no, delivery_id, received_at, line,
         h AS host,
         CASE WHEN NOT starts_with(i, '[') THEN i END AS ident,
         CASE WHEN NOT starts_with(u, '[') THEN u END AS auth_user,
         CAST(timezone('UTC', instant) AS DATE) AS day,
         tok[1] AS method, tok[2] AS url, tok[3] AS protocol,
         TRY_CAST(tail.st AS INTEGER) AS status,
         TRY_CAST(tail.sz AS BIGINT) AS bytes
  FROM parsed WHERE instant IS NOT NULL
)
SELECT 'urls' AS report, day, key, hits, CAST(rank() OVER (PARTITION BY day ORDER BY hits DESC) AS INTEGER) AS rnk
FROM (SELECT day, url AS key, count(*) AS hits FROM requests WHERE url IS NOT NULL GROUP BY ALL)
QUALIFY rnk <= 2
UNION ALL
SELECT 'visitors' AS report, day, key, hits, CAST(rank() OVER (PARTITION BY day ORDER BY hits DESC) AS INTEGER) AS rnk
FROM (SELECT day, host AS key, count(*) AS hits FROM requests WHERE host IS NOT NULL GROUP BY ALL)
QUALIFY rnk <= 2
