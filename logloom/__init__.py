"""logloom: Spark jobs for activity logs, order streams and subscriber profiles.

The package turns raw text lines and message envelopes into ranked visit
lists, geolocated hit counts, running revenue counters, word frequencies,
purchase roll-ups and demographic profiles.  Every job is a DataFrame plan:
parsing, joins, aggregation and ranking run inside Spark, with no per-row
Python.

Subpackages:

* ``functions`` - column expressions shared by the jobs (field splitting,
  address parsing, number checks, exact rounding).
* ``sources`` - readers for the raw tables and the IP range dimension.
* ``operators`` - reusable table operators (range lookup, top-n, profile fold).
* ``sinks`` - text, JSON and partitioned writers and the versioned stores.
* ``plans`` - the jobs themselves, one module per workload.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
