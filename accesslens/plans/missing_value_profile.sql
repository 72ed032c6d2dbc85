SELECT
  CAST(count_if(request_id IS NULL OR CAST(request_id AS VARCHAR) = '' OR contains(CAST(request_id AS VARCHAR), 'NULL') OR contains(CAST(request_id AS VARCHAR), 'null')) AS BIGINT) AS request_id,
  CAST(count_if(host IS NULL OR CAST(host AS VARCHAR) = '' OR contains(CAST(host AS VARCHAR), 'NULL') OR contains(CAST(host AS VARCHAR), 'null')) AS BIGINT) AS host,
  CAST(count_if(ident IS NULL OR CAST(ident AS VARCHAR) = '' OR contains(CAST(ident AS VARCHAR), 'NULL') OR contains(CAST(ident AS VARCHAR), 'null')) AS BIGINT) AS ident,
  CAST(count_if(auth_user IS NULL OR CAST(auth_user AS VARCHAR) = '' OR contains(CAST(auth_user AS VARCHAR), 'NULL') OR contains(CAST(auth_user AS VARCHAR), 'null')) AS BIGINT) AS auth_user,
  CAST(count_if(ts IS NULL OR CAST(ts AS VARCHAR) = '' OR contains(CAST(ts AS VARCHAR), 'NULL') OR contains(CAST(ts AS VARCHAR), 'null')) AS BIGINT) AS ts,
  CAST(count_if(method IS NULL OR CAST(method AS VARCHAR) = '' OR contains(CAST(method AS VARCHAR), 'NULL') OR contains(CAST(method AS VARCHAR), 'null')) AS BIGINT) AS method,
  CAST(count_if(url IS NULL OR CAST(url AS VARCHAR) = '' OR contains(CAST(url AS VARCHAR), 'NULL') OR contains(CAST(url AS VARCHAR), 'null')) AS BIGINT) AS url,
  CAST(count_if(protocol IS NULL OR CAST(protocol AS VARCHAR) = '' OR contains(CAST(protocol AS VARCHAR), 'NULL') OR contains(CAST(protocol AS VARCHAR), 'null')) AS BIGINT) AS protocol,
  CAST(count_if(status IS NULL OR CAST(status AS VARCHAR) = '' OR contains(CAST(status AS VARCHAR), 'NULL') OR contains(CAST(status AS VARCHAR), 'null')) AS BIGINT) AS status,
  CAST(count_if(bytes IS NULL OR CAST(bytes AS VARCHAR) = '' OR contains(CAST(bytes AS VARCHAR), 'NULL') OR contains(CAST(bytes AS VARCHAR), 'null')) AS BIGINT) AS bytes,
  CAST(count_if(referrer IS NULL OR CAST(referrer AS VARCHAR) = '' OR contains(CAST(referrer AS VARCHAR), 'NULL') OR contains(CAST(referrer AS VARCHAR), 'null')) AS BIGINT) AS referrer,
  CAST(count_if(user_agent IS NULL OR CAST(user_agent AS VARCHAR) = '' OR contains(CAST(user_agent AS VARCHAR), 'NULL') OR contains(CAST(user_agent AS VARCHAR), 'null')) AS BIGINT) AS user_agent,
  CAST(count_if(server IS NULL OR CAST(server AS VARCHAR) = '' OR contains(CAST(server AS VARCHAR), 'NULL') OR contains(CAST(server AS VARCHAR), 'null')) AS BIGINT) AS server,
  CAST(count_if(logged_at IS NULL OR CAST(logged_at AS VARCHAR) = '' OR contains(CAST(logged_at AS VARCHAR), 'NULL') OR contains(CAST(logged_at AS VARCHAR), 'null')) AS BIGINT) AS logged_at
FROM request_records
