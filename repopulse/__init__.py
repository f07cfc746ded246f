"""repopulse: trend and anomaly analytics over code-hosting event logs, on Spark.

The library turns raw event day shards into daily per-repository activity,
scores each repository-day against its own trailing history, labels the scores
with language and license metadata, rolls them up per language, and publishes
ranked alerts and a daily summary as date-partitioned Parquet tables.

Every step is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the Parquet
scans and picks join strategies; only the functions in ``plans`` and
``streaming`` write tables.
"""

from repopulse.params import TrendParams

__all__ = ["TrendParams"]
