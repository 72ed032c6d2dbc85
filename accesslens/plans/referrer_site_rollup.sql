WITH latest AS (
  SELECT * FROM request_records
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1
)
, sites AS (
  SELECT lower(nullif(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1), '')) AS site, host
  FROM latest WHERE referrer IS NOT NULL AND referrer <> '-'
),
counts AS (SELECT site, count(*) AS requests, count(DISTINCT host) AS visitors FROM sites GROUP BY ALL)
SELECT site, requests, visitors, CAST(requests AS DOUBLE) / sum(requests) OVER () AS share FROM counts
