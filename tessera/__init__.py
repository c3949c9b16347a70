"""tessera: PySpark-native analytics and data-engineering operators.

The package is organised by what the code does:

* ``sources``   -- table loading, file formats, landed JSON feeds.
* ``functions`` -- Column-level helpers (text normalisation, coercion, flags, PII).
* ``operators`` -- generic DataFrame operators (deduplication, joins, windows,
  aggregates, event analytics, modelling, loading, quality).
* ``streaming`` -- Structured Streaming operators and runners.
* ``plans``     -- named jobs over the job-market warehouse tables, each a
  function ``(spark, root) -> DataFrame``.
"""

__version__ = "0.1.0"
