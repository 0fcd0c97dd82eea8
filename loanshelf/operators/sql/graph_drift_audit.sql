-- Managed facts of matched subjects that differ from the stored record.
WITH stored AS (
    SELECT CAST(json_extract(doc, '$.Biblionumber') AS BIGINT) AS biblionumber,
           coalesce(CAST(json_extract(doc, '$.ItemsTotal') AS BIGINT), 0) AS items_total,
           coalesce(CAST(json_extract(doc, '$.Checkouts1m') AS BIGINT), 0) AS checkouts_1m,
           coalesce(CAST(json_extract(doc, '$.Checkouts6m') AS BIGINT), 0) AS checkouts_6m,
           CASE WHEN len(CAST(json_extract(doc, '$.Branches') AS VARCHAR[])) > 0
                THEN CAST(json_extract(doc, '$.Branches') AS VARCHAR[]) END AS branches,
           CASE WHEN len(CAST(json_extract(doc, '$.Availability') AS VARCHAR[])) > 0
                THEN CAST(json_extract(doc, '$.Availability') AS VARCHAR[]) END AS availability,
           timezone('UTC', CAST(regexp_replace(json_extract_string(doc, '$.Updated'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) AS updated
    FROM stored_records
),
graph AS (SELECT DISTINCT subject, predicate, object, datatype, lang FROM graph_triples),
ids AS (
    SELECT DISTINCT subject, object AS id_text FROM graph_triples
    WHERE predicate = 'http://data.example.org/ontology#recordId' AND datatype = 'string' AND lang IS NULL
),
matches AS (
    SELECT i.subject, r.biblionumber, i.id_text
    FROM ids i JOIN stored r ON CAST(r.biblionumber AS VARCHAR) = i.id_text
),
winners AS (SELECT subject, max(biblionumber) AS biblionumber FROM matches GROUP BY subject),
facts AS (
    SELECT DISTINCT biblionumber, predicate, object, datatype FROM (
        SELECT biblionumber, 'http://data.example.org/ontology#hasNumItems' AS predicate, CAST(items_total AS VARCHAR) AS object,
               'integer' AS datatype FROM stored
        UNION ALL
        SELECT biblionumber, 'http://data.example.org/ontology#hasHomeBranch', unnest(branches), 'string' FROM stored
        UNION ALL
        SELECT biblionumber, 'http://data.example.org/ontology#hasAvailableBranch', unnest(availability), 'string' FROM stored
    )
)
SELECT p.subject, p.biblionumber, p.predicate, p.object, p.datatype, 'stale' AS drift
FROM (SELECT DISTINCT g.subject, w.biblionumber, g.predicate, g.object, g.datatype
      FROM graph g JOIN winners w ON w.subject = g.subject WHERE g.predicate IN ('http://data.example.org/ontology#hasNumItems', 'http://data.example.org/ontology#hasHomeBranch', 'http://data.example.org/ontology#hasAvailableBranch')) p
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.biblionumber = p.biblionumber AND f.predicate = p.predicate
                  AND f.object = p.object AND f.datatype = p.datatype)
UNION ALL
SELECT w.subject, w.biblionumber, f.predicate, f.object, f.datatype, 'missing'
FROM winners w JOIN facts f ON f.biblionumber = w.biblionumber
WHERE NOT EXISTS (SELECT 1 FROM graph g WHERE g.subject = w.subject AND g.predicate = f.predicate
                  AND g.object = f.object AND g.datatype = f.datatype)
