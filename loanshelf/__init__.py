"""loanshelf: library circulation analytics on Spark.

From the raw tables of an integrated library system (copies, titles, holds,
transfers, current and returned loans) the jobs in this package compute one
record per title (copies, owning branches, branches with a copy on the shelf,
checkouts in the last one and six months), compare it with the previously
stored snapshot, and turn the differences into change feeds, JSON exports,
bulk lookups and updates of a publication graph kept as a table of triples.

Layout:

* ``sources``   typed reads of the source tables, the JSON snapshot codec and
  the versioned snapshot store;
* ``functions`` column expressions shared by the jobs (time cut-offs, JSON,
  SPARQL and form encodings);
* ``operators`` the DataFrame operators, one module per subject;
* ``plans``     whole jobs: a refresh cycle, replays, and one function per
  named query that reads its tables from a folder;
* ``streaming`` the same work under Structured Streaming.
"""

DEFAULT_NAMESPACE = "http://data.example.org/ontology#"
