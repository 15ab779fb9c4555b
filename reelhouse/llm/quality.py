"""Document quality by Bradley-Terry ranking of preference pairs.

Each pair sets a document marked good against one marked bad; logistic loss on the difference
of their features teaches the weights of a score. The score below which documents are rejected
is the quantile that matches the share of bad documents. All labelled documents take part in both.

Features describe the whole text: shares of symbols, capitals, exclamation marks, repeated
words and lines, and the like. The model is a few dozen numbers, whatever the corpus size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.medians import order_statistic
from reelhouse.session import cut_lineage

_SYMBOLS = str.maketrans("", "", "#*$%&|<>=_~^\\{}[]@+")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-ÞА-Я]{2,}")
_DIGITS = re.compile(r"[0-9]+")
_ENDS = re.compile(r"[.!?…。](?=\s|$)")


def features(text: str) -> list[float]:
    """What the ranking sees of a text; defined for empty and single-word texts, too."""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, size = max(1, len(words)), max(1, len(text))
    shares = [
        (len(text) - len(text.translate(_SYMBOLS))) / n,
        sum(map(len, _UPPER.findall(text))) / size,
        text.count("!") / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(len, _DIGITS.findall(text))) / size,
        text.count("|") / n,
        text.count("http") / n,
        text.count(",") / n,
        len(_ENDS.findall(text)) / n,
    ]
    return [math.log1p(len(words)), len(text) / n, 1.0 * (not words), *shares, *(math.log(share + 1e-3) for share in shares)]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([features(text or "") for text in texts]).reshape(len(texts), -1)


@dataclass(frozen=True)
class Ranking:
    """A fitted score; ``probability`` maps the rejection threshold to ``cutoff``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    cutoff: float = 0.3

    def score(self, table: np.ndarray) -> np.ndarray:
        return np.clip((table - self.mean) / self.spread, -8, 8) @ self.weights

    def probability(self, table: np.ndarray) -> np.ndarray:
        odds = self.score(table) - self.threshold + math.log(self.cutoff / (1 - self.cutoff))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _slopes(ahead: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Over pairs, rows of how far the good one is ahead: their number, the slope and the curvature of their loss, in one row."""
    lost = 1 / (1 + np.exp(np.clip(ahead @ weights, -500, 500)))
    curve = (ahead * (lost * (1 - lost))[:, None]).T @ ahead
    return np.concatenate([[len(ahead)], ahead.T @ lost, curve.ravel()])


def _climb(slopes: Callable[[np.ndarray], np.ndarray], size: int, rounds: int, ridge: float) -> np.ndarray:
    """The weights with the least loss, by Newton steps with a damped curvature."""
    weights = np.zeros(size)
    for _ in range(rounds):
        pairs, *sums = slopes(weights)
        slope = np.array(sums[:size]) / pairs - ridge * weights
        curve = np.reshape(sums[size:], (size, size)) / pairs + ridge * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 2.0 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_ranking(
    table: np.ndarray, good: np.ndarray, pairs: int = 50_000, rounds: int = 300, ridge: float = 1e-3, cutoff: float = 0.3, seed: int = 42
) -> Ranking:
    """Weights from ``pairs`` random pairs of a good and a bad row; all 0 if one kind is missing."""
    mean, spread = table.mean(axis=0), table.std(axis=0) + 1e-9
    plain = Ranking(mean, spread, np.zeros(table.shape[1]), cutoff=cutoff)
    if good.all() or not good.any():
        return plain
    rng = np.random.default_rng(seed)
    scaled = np.clip((table - mean) / spread, -8, 8)
    better, worse = (rng.choice(np.flatnonzero(kind), pairs) for kind in (good, ~good))
    ahead = scaled[better] - scaled[worse]
    weights = _climb(lambda weights: _slopes(ahead, weights), len(plain.weights), rounds, ridge)
    fitted = Ranking(mean, spread, weights, cutoff=cutoff)
    scores = fitted.score(table)
    return Ranking(mean, spread, weights, float(np.quantile(scores, np.mean(~good), method="midpoint")), cutoff)


ROWS_PER_BLOCK = 10_000
FEWEST_OF_A_KIND = 100


def labelled_features(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """The features ``found`` of each labelled document and whether it is ``good``.

    Texts are measured where they lie, so only their few numbers move to the labels.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([*_table(texts)])

    marked = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), (F.col(label_column) == 1).alias("good")
    )
    return docs.select(F.col(id_column).alias("_id"), measure(text_column).alias("found")).join(marked, "_id").select("found", "good")


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    rounds: int = 50, ridge: float = 1e-3, cutoff: float = 0.3,
) -> Ranking:
    """Fit the ranking on all labelled documents.

    ``labels`` has the ids that may be learned from and a label, 1 for good and 0 for bad;
    rows with a null id or another label are ignored. Documents are dealt into blocks by a hash of their features,
    and each is paired with one of the other kind in its block. If one kind is rare, its documents go to several blocks.
    """
    size = len(features(""))
    rows = cut_lineage(labelled_features(docs, labels, id_column, text_column, label_column))
    figures = [f(F.col("found")[at]) for f in (F.avg, F.stddev_pop) for at in range(size)]
    total, good, *figures = rows.agg(F.count(F.lit(1)), F.count_if("good"), *figures).first()
    if not total:
        return Ranking(np.zeros(1), np.ones(1), np.zeros(size), cutoff=cutoff)
    plain = Ranking(np.array(figures[:size]), np.array(figures[size:]) + 1e-9, np.zeros(size), cutoff=cutoff)
    if good in (0, total):
        return plain

    blocks = 1 + total // ROWS_PER_BLOCK
    copies = [min(blocks, 1 + FEWEST_OF_A_KIND * blocks // count) for count in (good, total - good)]
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good"), copies[0]).otherwise(copies[1]) - 1))
    dealt = rows.select("*", copy.alias("copy")).withColumn("block", F.pmod(F.pmod(F.xxhash64("found"), F.lit(blocks)) + F.col("copy"), F.lit(blocks)))

    def pair(block: pd.DataFrame) -> pd.DataFrame:
        table = np.stack(block["found"].to_numpy())
        order = np.lexsort(table.T)  # the same pairs whatever the rows' order
        kinds = block["good"].to_numpy(bool)[order]
        scaled = np.clip((table[order] - plain.mean) / plain.spread, -8, 8)
        better, worse = (np.random.default_rng(42).permutation(scaled[kind]) for kind in (kinds, ~kinds))
        count = max(len(better), len(worse)) if len(better) and len(worse) else 0
        ahead = np.resize(better, (count, size)) - np.resize(worse, (count, size))
        return pd.DataFrame({"ahead": [ahead.tobytes()]})

    pairs = cut_lineage(dealt.groupBy("block").applyInPandas(pair, "ahead binary"))

    def slopes(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                tables = [np.frombuffer(ahead).reshape(-1, size) for ahead in batch["ahead"]]
                yield pd.DataFrame({"sums": [sum(_slopes(table, weights) for table in tables)]})

        sums = pairs.mapInPandas(add, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
        return np.array([value for _, value in sorted(sums.groupBy("at").agg(F.sum("value")).collect())])

    fitted = Ranking(plain.mean, plain.spread, _climb(slopes, size, rounds, ridge), cutoff=cutoff)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"score": fitted.score(np.stack(batch["found"].to_numpy()))})

    scores = cut_lineage(rows.mapInPandas(score, "score double"))
    place = (total - 1) * (total - good) // total
    middle = [order_statistic(scores, "score", lambda _, at=at: F.lit(at).cast("bigint")).first()["score"] for at in (place, place + 1)]
    return Ranking(fitted.mean, fitted.spread, fitted.weights, sum(middle) / 2, cutoff)


def quality_score(text: Column, ranking: Ranking) -> Column:
    """The quality of each whole text from 0 to 1 (null: as empty)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.probability(_table(texts)))

    return score(text)
