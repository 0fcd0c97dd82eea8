-- Sums and branch codes over the distinct titles of each work.
WITH titles AS MATERIALIZED (SELECT * FROM {title_records}),
members AS (
    SELECT DISTINCT w.object AS work, t.biblionumber
    FROM graph_triples w
    JOIN graph_triples i ON i.subject = w.subject
    JOIN titles t ON i.object = CAST(t.biblionumber AS VARCHAR)
    WHERE w.predicate = 'http://data.example.org/ontology#isPublicationOf' AND w.datatype = 'iri'
      AND i.predicate = 'http://data.example.org/ontology#recordId' AND i.datatype = 'string' AND i.lang IS NULL
)
SELECT m.work, count(*) AS titles, CAST(sum(items_total) AS BIGINT) AS items_total,
       CAST(sum(checkouts_1m) AS BIGINT) AS checkouts_1m, CAST(sum(checkouts_6m) AS BIGINT) AS checkouts_6m,
       nullif(list_sort(list_distinct(flatten(list(coalesce(branches, []))))), []) AS branches,
       nullif(list_sort(list_distinct(flatten(list(coalesce(availability, []))))), []) AS availability
FROM members m JOIN titles t USING (biblionumber) GROUP BY m.work
