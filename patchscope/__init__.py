"""Patch-compliance analytics for server fleets, built on Spark.

The package reads instance inventories (Parquet, CSV or uploaded ``.xlsx``
workbooks), keeps the patch groups in scope, computes 19 compliance features
per account, trains and applies a random-forest model of an account's
compliance percentage, and keeps all of it fresh as new files land.

Layout:

* :mod:`patchscope.functions` - ``Column -> Column`` expressions for the
  dirty inventory cells (normalised text, counts, uptime, patch lists, paths).
* :mod:`patchscope.operators` - ``DataFrame -> DataFrame`` transforms
  (features, reports, labels, model, arrivals).
* :mod:`patchscope.sources` - readers for inventories, workbooks and tables.
* :mod:`patchscope.plans` - ready-made jobs over a folder of tables.
* :mod:`patchscope.streaming` - Structured Streaming refresh jobs.
"""

__version__ = "0.1.0"
