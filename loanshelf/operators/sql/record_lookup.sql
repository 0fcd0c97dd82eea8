-- Per distinct accepted id: 200 and the stored document, or 404.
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
)
SELECT i.biblionumber, CASE WHEN s.doc IS NULL THEN 404 ELSE 200 END AS status, s.doc
FROM (SELECT DISTINCT biblionumber FROM ids WHERE reject_status IS NULL) i
LEFT JOIN stored_records s ON s.biblionumber = i.biblionumber
