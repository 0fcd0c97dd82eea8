-- The stored documents as typed title records.
WITH stored AS (
    SELECT CAST(json_extract(doc, '$.Biblionumber') AS BIGINT) AS biblionumber,
           coalesce(CAST(json_extract(doc, '$.ItemsTotal') AS BIGINT), 0) AS items_total,
           coalesce(CAST(json_extract(doc, '$.Checkouts1m') AS BIGINT), 0) AS checkouts_1m,
           coalesce(CAST(json_extract(doc, '$.Checkouts6m') AS BIGINT), 0) AS checkouts_6m,
           CASE WHEN len(CAST(json_extract(doc, '$.Branches') AS VARCHAR[])) > 0
                THEN CAST(json_extract(doc, '$.Branches') AS VARCHAR[]) END AS branches,
           CASE WHEN len(CAST(json_extract(doc, '$.Availability') AS VARCHAR[])) > 0
                THEN CAST(json_extract(doc, '$.Availability') AS VARCHAR[]) END AS availability,
           coalesce(timezone('UTC', CAST(regexp_replace(json_extract_string(doc, '$.Updated'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)),
                    TIMESTAMP '0001-01-01') AS updated
    FROM stored_records
)
SELECT biblionumber, items_total, checkouts_1m, checkouts_6m, branches, availability, updated FROM stored
