"""stardepot: a star-schema warehouse toolkit written as Spark DataFrame jobs.

It stages CSV or JDBC exports into typed tables, profiles and cleans them,
builds dimensions and a fact with surrogate keys, checks integrity rules,
publishes the warehouse, and answers roll-up, drill-down, slice, dice and
dashboard queries. Flight delays and cancellations are the worked domain.

Subpackages:

* ``sources``   -- CSV, Parquet table and JDBC readers and writers.
* ``functions`` -- column expressions (calendar attributes, null handling,
  rounding, group measures).
* ``operators`` -- domain-free DataFrame transformations (deduplication,
  reference splits, surrogate keys, data-quality rules, OLAP, graphs,
  sequences).
* ``plans``     -- the flight warehouse jobs and queries assembled from them.
* ``streaming`` -- Structured Streaming versions of the load and its KPIs.
"""

__version__ = "0.1.0"
