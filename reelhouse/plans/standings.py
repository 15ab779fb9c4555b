"""How the top titles of each release month change from one feed day to the next.

Ranking every title again for every day would cost titles times days. Instead, each title's figures
hold from one feed day to its next one, and only the distinct (votes, rating) pairs of a month are followed
through time. A pair outside the first ranks of a part of its month is outside those of the whole month,
too, so large months are cut into parts and the leaders of the parts meet in the next pass.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.titles import _CLEAN_KEYED_SQL, LATEST_ORDER, clean_lines, keyed_latest
from reelhouse.session import cut_lineage

MONTH = ("year", "month")
FIGURES = (*MONTH, "number_of_ratings", "rating")
OPEN = 2**31 - 1  # the end of figures that still hold, as a day number


def held_figures(raw: DataFrame) -> DataFrame:
    """Each title's release month, votes and rating with the days ``since`` and ``until`` (excluded) they hold.

    Days are numbers. A late line counts for its own feed day.
    """
    lines = clean_lines(raw).select("title", *LATEST_ORDER, *FIGURES)
    days = keyed_latest(lines, extra_key=("feed_day",)).withColumn("_figures", F.struct(*FIGURES))
    title = Window.partitionBy("title_key").orderBy("feed_day")
    changed = days.withColumn("_before", F.lag("_figures").over(title)).where(~F.col("_figures").eqNullSafe(F.col("_before")))
    since = F.unix_date("feed_day")
    return changed.select("title_key", *FIGURES, since.alias("since"), F.lead(since, 1, OPEN).over(title).alias("until"))


def _turns(held: DataFrame) -> DataFrame:
    """By how much the number of holders of each pair of figures changes, and on which days."""
    ends = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("by")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("by")))
    turns = held.select(*FIGURES, F.explode(ends).alias("_end")).groupBy(*FIGURES, F.col("_end.day").alias("day"))
    return turns.agg(F.sum("_end.by").alias("by")).where("by != 0")


def _lead(turns: pd.DataFrame, n: int) -> pd.DataFrame:
    """The first ``n`` dense ranks within one group of turns, each with the days it lasts."""
    holders, held, ranks, since, found = Counter(), [], {}, {}, []
    for day, rows in turns.sort_values("day").groupby("day"):
        for votes, rating, by in zip(rows["number_of_ratings"], rows["rating"], rows["by"], strict=True):
            pair = (votes, rating)
            if not holders[pair]:
                insort(held, pair)
            holders[pair] += by
            if not holders[pair]:
                held.pop(bisect_left(held, pair))
        now = {pair: rank for rank, pair in enumerate(reversed(held[-n:]), 1)}
        for pair in ranks.keys() | now.keys():
            if ranks.get(pair) != now.get(pair):
                if pair in ranks:
                    found.append((*pair, ranks[pair], since[pair], day))
                since[pair] = day
        ranks = now
    leaders = pd.DataFrame(found, columns=["number_of_ratings", "rating", "rank", "since", "until"])
    return leaders.assign(**{name: turns[name].iloc[0] for name in MONTH})


def leading_figures(held: DataFrame, n: int = 3, part_size: int = 200_000) -> DataFrame:
    """The (votes, rating) pairs with a dense rank of at most ``n`` in their release month, and when.

    A month is followed in parts of about ``part_size`` turns; each pass leaves at most a quarter of the parts.
    """
    schema = "number_of_ratings long, rating double, rank int, since int, until int, year int, month int"
    limit = OPEN
    while True:
        turns = cut_lineage(_turns(held))
        parts = F.least(F.ceil(F.count(F.lit(1)) / part_size), F.lit(limit)).cast("int")
        sizes = turns.groupBy(*MONTH).agg(parts.alias("parts"))
        most = sizes.agg(F.max("parts")).first()[0] or 1
        part = F.pmod(F.xxhash64("number_of_ratings", "rating"), F.col("parts")).alias("part")
        dealt = turns.join(sizes, [*MONTH]).select("*", part)
        held = dealt.groupBy(*MONTH, "part").applyInPandas(lambda rows: _lead(rows, n), schema)
        if most == 1:
            return held
        limit = max(1, most // 4)


def top_title_changes(raw: DataFrame, n: int = 3, part_size: int = 200_000) -> DataFrame:
    """Titles that entered, left or moved within the top ``n`` dense ranks of their release month, by feed day.

    ``rank`` is null for a title that left and ``previous_rank`` for one that entered. Played in order of
    ``feed_day``, the changes give the current standing.
    """
    held = cut_lineage(held_figures(raw))
    leaders = leading_figures(held, n, part_size).withColumnsRenamed({"since": "_since", "until": "_until"})
    standing = held.join(leaders, [*FIGURES]).select(
        *MONTH, "title_key", "rank", F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until")
    ).where("since < until")
    place = Window.partitionBy("title_key", *MONTH).orderBy("since")
    seen = standing.select(
        "*",
        F.when(F.lag("until").over(place) == F.col("since"), F.lag("rank").over(place)).alias("before"),
        F.coalesce(F.lead("since").over(place) == F.col("until"), F.lit(False)).alias("stays"),
    )
    here = F.struct(F.col("since").alias("day"), "rank", F.col("before").alias("previous_rank"))
    gone = F.struct(F.col("until").alias("day"), F.lit(None).cast("int").alias("rank"), F.col("rank").alias("previous_rank"))
    left = ~F.col("stays") & (F.col("until") < OPEN)
    changes = seen.select("title_key", *MONTH, F.explode(F.when(left, F.array(here, gone)).otherwise(F.array(here))).alias("_c"))
    return changes.where(~F.col("_c.rank").eqNullSafe(F.col("_c.previous_rank"))).select(
        F.date_from_unix_date("_c.day").alias("feed_day"), *MONTH, "title_key", "_c.rank", "_c.previous_rank"
    )


TOP_TITLE_CHANGES_SQL = f"""
WITH figures AS (
  SELECT *, lead(feed_day) OVER (PARTITION BY title_key ORDER BY feed_day) AS until
  FROM (SELECT *, row_number() OVER (PARTITION BY title_key, feed_day ORDER BY arrived_at DESC, line_id DESC) AS rn
        FROM ({_CLEAN_KEYED_SQL})) WHERE rn = 1
), days AS (
  SELECT feed_day, row_number() OVER (ORDER BY feed_day) AS n FROM (SELECT DISTINCT feed_day FROM title_feed)
), standing AS (
  SELECT * FROM (
    SELECT d.n, f.year, f.month, f.title_key, CAST(dense_rank() OVER (
        PARTITION BY d.n, f.year, f.month ORDER BY f.number_of_ratings DESC, f.rating DESC) AS INTEGER) AS rank
    FROM days d JOIN figures f ON f.feed_day <= d.feed_day AND (f.until IS NULL OR d.feed_day < f.until))
  WHERE rank <= 3
), changes AS (
  SELECT n, year, month, title_key, now.rank AS rank, old.rank AS previous_rank
  FROM standing now FULL JOIN (SELECT n + 1 AS n, year, month, title_key, rank FROM standing) old
    USING (n, year, month, title_key)
)
SELECT feed_day, year, month, title_key, rank, previous_rank FROM changes JOIN days USING (n)
WHERE rank IS DISTINCT FROM previous_rank
"""
