"""ledgerline: order, invoicing, HR and blog analytics on Apache Spark.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``ledgerline.sources``   reads and writes the Parquet tables (typed reads,
  typed writes with quarantine, output locations, catalog namespaces).
* ``ledgerline.functions`` holds column expressions shared by the jobs
  (case-insensitive matching, word tokens, date labels, decimal rounding).
* ``ledgerline.operators`` holds the building blocks Spark has no single
  call for: quantified subqueries, NULL-aware NOT IN, table changes,
  writes through views, change propagation, generated keys, full-text
  search, data layout and profiling.
* ``ledgerline.plans``     holds the named reports and jobs, each a function
  ``(spark, data_dir) -> DataFrame`` over the Parquet tables in ``data_dir``.
* ``ledgerline.streaming`` keeps invoice totals and the audit log current
  from a stream of payment changes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
