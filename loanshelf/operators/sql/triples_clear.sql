-- The graph without any managed fact.
SELECT DISTINCT subject, predicate, object, datatype, lang FROM graph_triples
WHERE predicate NOT IN ('http://data.example.org/ontology#hasNumItems', 'http://data.example.org/ontology#hasHomeBranch', 'http://data.example.org/ontology#hasAvailableBranch')
