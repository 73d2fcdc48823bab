"""racelens: motor-racing results analytics on Spark.

The package turns the raw results export (races, drivers, constructors,
circuits, status codes, results, sprint results, standings, lap and pit
times) into typed tables and a catalog of reusable analytic views, all as
plain Spark DataFrame plans.

Layout:

* ``sources``   -- reading raw tables (Parquet or CSV), the batch loader and CSV export
* ``functions`` -- shared column expressions (scoring table, failure keywords,
  exact half-up rounding, number parsing)
* ``operators`` -- the analytic queries, one DataFrame function each
* ``plans``     -- multi-table jobs: the view catalog, season summary, year layout
* ``streaming`` -- incremental season points over arriving results
"""

__version__ = "0.1.0"
