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
SELECT
  CAST(count_if(coalesce(host IS NULL OR CAST(host AS VARCHAR) = '' OR contains(CAST(host AS VARCHAR), 'NULL') OR contains(CAST(host AS VARCHAR), 'null'), true)) AS BIGINT) AS host,
  CAST(count_if(coalesce(ident IS NULL OR CAST(ident AS VARCHAR) = '' OR contains(CAST(ident AS VARCHAR), 'NULL') OR contains(CAST(ident AS VARCHAR), 'null'), true)) AS BIGINT) AS ident,
  CAST(count_if(coalesce(auth_user IS NULL OR CAST(auth_user AS VARCHAR) = '' OR contains(CAST(auth_user AS VARCHAR), 'NULL') OR contains(CAST(auth_user AS VARCHAR), 'null'), true)) AS BIGINT) AS auth_user,
  CAST(count_if(coalesce(day IS NULL OR CAST(day AS VARCHAR) = '' OR contains(CAST(day AS VARCHAR), 'NULL') OR contains(CAST(day AS VARCHAR), 'null'), true)) AS BIGINT) AS day,
  CAST(count_if(coalesce(method IS NULL OR CAST(method AS VARCHAR) = '' OR contains(CAST(method AS VARCHAR), 'NULL') OR contains(CAST(method AS VARCHAR), 'null'), true)) AS BIGINT) AS method,
  CAST(count_if(coalesce(url IS NULL OR CAST(url AS VARCHAR) = '' OR contains(CAST(url AS VARCHAR), 'NULL') OR contains(CAST(url AS VARCHAR), 'null'), true)) AS BIGINT) AS url,
  CAST(count_if(coalesce(protocol IS NULL OR CAST(protocol AS VARCHAR) = '' OR contains(CAST(protocol AS VARCHAR), 'NULL') OR contains(CAST(protocol AS VARCHAR), 'null'), true)) AS BIGINT) AS protocol,
  CAST(count_if(coalesce(status IS NULL OR CAST(status AS VARCHAR) = '' OR contains(CAST(status AS VARCHAR), 'NULL') OR contains(CAST(status AS VARCHAR), 'null'), true)) AS BIGINT) AS status,
  CAST(count_if(coalesce(bytes IS NULL OR CAST(bytes AS VARCHAR) = '' OR contains(CAST(bytes AS VARCHAR), 'NULL') OR contains(CAST(bytes AS VARCHAR), 'null'), true)) AS BIGINT) AS bytes
FROM requests
