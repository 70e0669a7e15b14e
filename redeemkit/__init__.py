"""Coupon-redemption analytics on Spark.

The package answers one question at scale: a shopper has received a store's
coupon; will they redeem it?  It reads the offline and online activity logs,
profiles them, splits coupon receipts into redeemed and unredeemed samples,
builds per-user and per-merchant history counts, trains random forests and
scores newly issued coupons.

Layout:

* ``functions`` - column expressions: missing-value rules, CSV line rules,
  the seeded holdout hash.
* ``sources`` - readers and writers: the Parquet tables, landed CSV lines,
  headerless CSV outputs.
* ``operators`` - DataFrame operators: segments, feature tables, joins,
  profiles, sketches, forests and metrics.
* ``plans`` - the jobs a data team runs, each a function of
  ``(spark, tables_dir)`` that reads the tables and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of ingest, counting and
  scoring that survive stops and restarts.
* ``cli`` - ``python -m redeemkit JOB TABLES_DIR`` runs any job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "cli"]
