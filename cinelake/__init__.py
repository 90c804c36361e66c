"""cinelake: Spark jobs that turn messy film sources into clean analytical tables.

The library reads scraped encyclopedia infoboxes, a film catalog export and a
large user-ratings table, types their free-text fields with built-in Spark
expressions, reconciles the two film sources, counts ratings per film and
loads the results, in batch or as files arrive.

Subpackages:

- ``functions``: column expressions (money, date and duration text, ids, flags,
  JSON-variant helpers).
- ``operators``: generic DataFrame operators (record maps, dedupe, profiling,
  reshaping, reconciliation, row slices).
- ``sources``: readers and writers (tables, JSON records, CSV, Parquet/JDBC sinks).
- ``plans``: the film jobs built from those operators.
- ``streaming``: Structured Streaming ingestion and snapshot refresh.
"""

__version__ = "0.1.0"
