-- Works reachable from each other over shared titles.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT w.object AS work, r.biblionumber
    FROM graph_triples w JOIN graph_triples i ON i.subject = w.subject JOIN stored_records r ON i.object = CAST(r.biblionumber AS VARCHAR)
    WHERE w.predicate = 'http://data.example.org/ontology#isPublicationOf' AND w.datatype = 'iri'
      AND i.predicate = 'http://data.example.org/ontology#recordId' AND i.datatype = 'string' AND i.lang IS NULL
),
links AS (SELECT DISTINCT a.work AS a, b.work AS b FROM pairs a JOIN pairs b USING (biblionumber)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
groups AS (SELECT a AS work, min(b) AS group_work, count(*) AS works FROM reach GROUP BY a)
SELECT work, group_work, works, (SELECT count(DISTINCT biblionumber) FROM pairs JOIN reach ON reach.b = pairs.work WHERE reach.a = groups.work) AS titles
FROM groups WHERE works > 1
