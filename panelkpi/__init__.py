"""Provider-by-month KPI reporting on Spark.

The package turns monthly CSV submissions (one line per provider and month)
into a typed panel, checks its quality, rolls it up by month, region and
financial year, ranks providers, and publishes report and chart tables.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own functions, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["config"]
