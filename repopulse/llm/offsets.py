"""Positions of rows in one long sequence, without sorting the sequence in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a cell should hold on average; a cell is sorted by one task.
CELL_ROWS = 20_000


def running_total(rows: DataFrame, group: str, cell: str, order: list[Column], value: Column) -> DataFrame:
    """``rows`` plus ``before``: the sum of ``value`` over the earlier rows of the group.

    Rows are ordered by ``cell``, then by ``order``. Only a cell's rows meet in
    one task, so a group may hold any share of all rows; its cells are summed
    first and carry one row each. ``group`` and ``cell`` must not be null.
    """
    earlier = (Window.unboundedPreceding, -1)
    cells = Window.partitionBy(group).orderBy(cell).rowsBetween(*earlier)
    inside = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(*earlier)
    starts = (
        rows.groupBy(group, cell)
        .agg(F.sum(value).alias("_sum"))
        .select(group, cell, F.coalesce(F.sum("_sum").over(cells), F.lit(0)).alias("_start"))
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [group, cell])
        .withColumn("before", F.col("_start") + F.col("_inside"))
        .drop("_start", "_inside")
    )
