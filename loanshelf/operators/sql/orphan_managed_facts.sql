-- Managed facts on subjects that have no recordId triple.
SELECT DISTINCT g.subject, g.predicate, g.object, g.datatype, g.lang FROM graph_triples g
WHERE g.predicate IN ('http://data.example.org/ontology#hasNumItems', 'http://data.example.org/ontology#hasHomeBranch', 'http://data.example.org/ontology#hasAvailableBranch')
  AND NOT EXISTS (SELECT 1 FROM graph_triples r WHERE r.subject = g.subject AND r.predicate = 'http://data.example.org/ontology#recordId')
