-- Lookup answers per day and status.
WITH req AS (
    SELECT received_at, path, string_split(path, '/') AS parts FROM record_requests
),
parsed AS (
    SELECT received_at, path,
           CASE WHEN len(parts) < 3 OR parts[2] <> 'record' THEN 404
                WHEN NOT regexp_full_match(parts[3], '[+-]?[0-9]+') OR TRY_CAST(parts[3] AS BIGINT) IS NULL THEN 400
                WHEN TRY_CAST(parts[3] AS BIGINT) NOT BETWEEN 0 AND 4294967295 THEN 404
           END AS reject_status,
           TRY_CAST(parts[3] AS BIGINT) AS value
    FROM req
),
ids AS (
    SELECT received_at, path, CASE WHEN reject_status IS NULL THEN value END AS biblionumber, reject_status
    FROM parsed
),
answers AS (
    SELECT i.received_at, i.path,
           coalesce(i.reject_status, CASE WHEN s.doc IS NULL THEN 404 ELSE 200 END) AS status,
           CASE WHEN coalesce(i.reject_status, CASE WHEN s.doc IS NULL THEN 404 ELSE 200 END) = 200 THEN s.doc
                WHEN i.reject_status = 400 THEN 'record ID must be an integer'
                ELSE 'not found' END AS body
    FROM ids i LEFT JOIN stored_records s ON s.biblionumber = i.biblionumber
)
SELECT CAST(received_at AS DATE) AS day, status, count(*) AS requests FROM answers GROUP BY 1, 2
