"""crmlens: CRM funnel, segmentation and campaign-conversion analytics on Spark.

The package turns raw CRM extracts (deal stages, deals, stage moves, leads,
phone multi-fields, orders, packages, shipment snapshots) and analyst sheets
(phone lists, hand-outs, won orders) into funnel milestones, purchase
profiles, campaign assignments and conversion reports.

Layout:

* ``functions``  Column -> Column expressions (text cleanup, weeks, rules).
* ``operators``  reusable DataFrame -> DataFrame building blocks
  (latest row per key, skew-safe ranking, key restriction, components).
* ``sources``    table loading, JDBC, workbooks, snapshots, upsert tables.
* ``plans``      the analytic jobs, each a lazy DataFrame plan.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``jobs``       one ``(spark, folder) -> DataFrame`` entry point per job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
