WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
SELECT CASE WHEN contains(host, ':') THEN 'ipv6'
            WHEN regexp_full_match(host, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') THEN 'ipv4'
            WHEN contains(host, '.') THEN array_to_string(list_slice(string_split(lower(host), '.'), -2, -1), '.')
            ELSE lower(host) END AS domain,
       count(*) AS requests, count(DISTINCT host) AS hosts
FROM latest WHERE host IS NOT NULL AND host <> '' GROUP BY ALL
