"""Lasting changes in a repository's level of activity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less are equal.
EQUAL = 1e-9


def best_cuts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut ``values`` into stretches of at least ``shortest`` so that their cost is least.

    The cost is the squared distance of each value from its stretch's mean,
    plus ``penalty`` per cut. Of equal costs the one with fewer cuts wins, then
    the one whose first cut is earlier, then the second, and so on.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values - values.mean(), (values - values.mean()) ** 2))
    # From each place to the end: least cost, cuts needed, end of the first stretch.
    cost, cuts, stop = np.full(n + 1, math.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = -penalty
    cuts[n] = -1
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + cost[ends]
        equal = ends[total <= total.min() + EQUAL]
        best = equal[np.argmin(cuts[equal])]
        cost[start], cuts[start], stop[start] = total[best - start - shortest], cuts[best] + 1, best
    out, at = [], int(stop[0])
    while at < n:
        out.append(at)
        at = int(stop[at])
    return out


def level_shifts(activity: DataFrame, shortest: int = 7, penalty: float = 3.0) -> DataFrame:
    """One row for each day on which a repository's activity moved to a lasting new level.

    A repository's days with events, in order, are cut into stretches of at
    least ``shortest`` days by the logarithm of their event counts, so that a
    doubling counts alike at any size; ``penalty`` is what a cut must save. A
    burst of a few days makes no stretch of its own. Levels are mean events a
    day of the stretches before and after the cut.
    """
    schema = "repo_name string, event_date date, level_before double, level_after double, days_before long, days_after long"

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, days in zip(batch.column("repo_name").to_pylist(), batch.column("days"), strict=True):
                dates, events = days.values.field("event_date"), days.values.field("events_total").to_numpy()
                edges = [0, *best_cuts(np.log(events), shortest, penalty), len(events)]
                levels = [float(events[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
                for i, cut in enumerate(edges[1:-1]):
                    rows.append((name, dates[cut].as_py(), levels[i], levels[i + 1], cut - edges[i], edges[i + 2] - cut))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.string(), pa.date32(), pa.float64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["repo_name", "event_date", "level_before", "level_after", "days_before", "days_after"],
            )

    # A list holds one entry per day of a repository.
    series = activity.groupBy("repo_name").agg(F.array_sort(F.collect_list(F.struct("event_date", "events_total"))).alias("days"))
    return series.where(F.size("days") >= 2 * shortest).mapInArrow(shifts, schema)
