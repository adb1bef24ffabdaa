"""Spark-native reconciliation of utility meter records across systems.

The package keeps a GIS layer of meters in step with the billing system and
the radio vendor's device feed.  Every step is a DataFrame-in, DataFrame-out
transformation built from Spark's own expressions, so Catalyst can prune,
push down and plan the whole run as one job graph.

Sub-packages:

* ``functions`` - column expressions (type conforming, key composition,
  date decoding, map projection).
* ``operators`` - table operators (data-quality filters, lookups, matching,
  change detection, applying a change set).
* ``sources`` - readers and writers (raw tables, device feed, asset layer,
  CSV run snapshots, JDBC extracts).
* ``plans`` - the end-to-end jobs: service and inventory extracts,
  cleaning, reconciliation, reports and the named jobs of ``plans.jobs``.
* ``streaming`` - Structured Streaming ingestion of the device feed and of
  meter events.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
