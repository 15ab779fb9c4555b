"""Days on which a title's reported hours jump to another level and back.

A series of daily hours is cut into runs of about equal level on a logarithmic scale. The best cut
minimises the squared distances to each run's mean plus a penalty for every run; dynamic programming
over the days finds it exactly. A title has one value a day, so a series stays short.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 3.0
EQUAL = 1e-9


def run_starts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the runs of the cheapest cut start; of equal ones the cut with fewer, then earlier runs."""
    size = len(values)
    if not size:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    total, runs, following = np.zeros(size + 1), np.zeros(size + 1, int), np.full(size + 1, size)
    for first in range(size - 1, -1, -1):
        ends = np.arange(first + 1, size + 1)
        spread = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)
        costs = np.maximum(spread, 0) + penalty + total[ends]
        cheapest = ends[costs <= costs.min() + EQUAL]
        following[first] = cheapest[np.argmin(runs[cheapest])]  # the first of those with fewest runs
        total[first], runs[first] = costs[following[first] - first - 1], runs[following[first]] + 1
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def hours_level_breaks(deltas: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per title, the first day of every run but the first, with the hours of that day and of the one before.

    ``deltas`` has one row per title and feed day; days without hours above 0 are left out. A series
    whose values all lie close together can't gain from a cut and isn't searched.
    """
    level = F.log10("hours_viewed")
    series = (
        deltas.where(F.col("hours_viewed") > 0)
        .groupBy("title_key")
        .agg(F.sort_array(F.collect_list(F.struct("feed_day", "hours_viewed"))).alias("days"), (F.var_pop(level) * F.count(level)).alias("spread"))
        .where(F.col("spread") > penalty - EQUAL)
    )

    @F.pandas_udf("array<int>")
    def breaks(hours: pd.Series) -> pd.Series:
        return pd.Series([run_starts(np.log10(np.asarray(values, float)), penalty)[1:] for values in hours], dtype=object)

    found = series.select("title_key", "days", F.explode(breaks(F.col("days.hours_viewed"))).alias("at"))
    here, before = F.get("days", F.col("at")), F.get("days", F.col("at") - 1)
    return found.select("title_key", here["feed_day"].alias("feed_day"), before["hours_viewed"].alias("hours_before"), here["hours_viewed"].alias("hours_after"))
