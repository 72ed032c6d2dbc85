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
SELECT file, line_no, TRY_CAST(tail.sz AS BIGINT) AS bytes FROM parsed
