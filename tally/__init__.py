"""tally: batch and streaming reports over movie catalogs, ratings, trip logs and video listings.

The library is a set of PySpark DataFrame building blocks:

* ``tally.sources``   readers for text lines, landed feed files and Parquet tables
* ``tally.functions`` column expressions (field splitting, strict parsing, weekday labels, rounding)
* ``tally.operators`` reusable table operators (tokenizing, aggregation, joins, top-K, latest-row
  selection, snapshot merges, graph iterations)
* ``tally.sinks``     text writers with overwrite or fail-if-exists semantics
* ``tally.plans``     the reports and jobs, composed from the above
* ``tally.streaming`` the same reports kept current over a stream of appended rows

Every operator stays lazy and declarative so Catalyst and adaptive execution choose the physical plan.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
