"""basketry: retail feeds, till logs, published tables and the reports built on them, on Spark.

Subpackages: ``sources`` (readers), ``functions`` (column expressions for
lenient values and till stamps), ``sinks`` (publishing), ``operators``
(ranking and bounded-memory summaries), ``plans`` (the jobs' logic),
``streaming`` (restartable streaming jobs); ``jobs`` runs each question over
a folder of landed tables.
"""
