"""Text rules judged per document and per host, with built-in Spark functions only.

A document that breaks a rule is dropped. Hosts whose documents mostly break rules are dropped
as a whole: each host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the spread of the rates, so a host with few documents isn't judged by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import SPACES, WORD
from reelhouse.session import cut_lineage

SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column, window: int = 3) -> tuple[Column, Column]:
    """How many words lie in windows found twice or more in a text.

    Returns two expressions: the first gives the sorted hashes of the windows from ``words``,
    and the second gives the count from a column ``_windows`` that holds them.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - window),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(window))).alias("hash"), i.alias("at")),
    )
    windows = F.when(F.size(words) >= window, F.sort_array(hashes)).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))
    at = F.col("_windows")
    twice = F.filter(
        at,
        lambda x, i: F.coalesce(F.get(at, i + 1)["hash"] == x["hash"], F.lit(False))
        | F.coalesce(F.get(at, F.when(i > 0, i - 1))["hash"] == x["hash"], F.lit(False)),
    )
    covered = F.flatten(F.transform(twice, lambda x: F.array(*(x["at"] + k for k in range(window)))))
    return windows, F.size(F.array_distinct(covered))


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules read (null text: all 0).

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word, equal to an earlier line) and ``n_repeat_words`` (words in three-word
    windows found twice or more), replacing columns of the same name.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    windows, repeats = repeated_words(F.col("_words"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(F.translate(line, SPACES, " ")) != "")
    return (
        docs.withColumns({"_words": F.regexp_extract_all(text, F.lit(f"({WORD})")), "_lines": lines})
        .withColumn("_windows", windows)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeats.cast("long"),
            }
        )
        .drop("_words", "_lines", "_windows")
    )


def host_verdicts(judged: DataFrame, host_column: str, failed_column: str, most_failing: float = 0.5) -> DataFrame:
    """One row per host: ``documents``, ``failures``, shrunk ``failure_rate`` and ``host_failed``.

    The beta prior matches the mean and the variance of the hosts' rates. Hosts that all have
    the same rate give a prior that outweighs any host. Null is a host like any other.
    """
    hosts = judged.groupBy(F.col(host_column).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(failed_column).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    mean, variance = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean, variance = mean or 0.0, variance or 0.0
    strength = max(mean * (1 - mean) / variance - 1, 0.0) if variance > 1e-12 else 1e12
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_failed", F.col("failure_rate") > most_failing)


def judge_documents(
    docs: DataFrame,
    text_column: str = "text",
    host_column: str = "source",
    least_words: int = 50,
    most_repeated_percent: int = 50,
    most_failing: float = 0.5,
) -> DataFrame:
    """The columns of ``docs`` except the text, its measures, ``base_failed`` and ``kept``.

    A document fails with fewer than ``least_words`` words or more than the given share of its
    words in repeated windows. It is kept if neither it nor its host fails. Rows are never
    merged, whatever their ids.
    """
    measured = text_measures(docs, text_column).drop(text_column)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    judged = cut_lineage(measured.withColumn("base_failed", failed))
    hosts = host_verdicts(judged, host_column, "base_failed", most_failing).select(F.col("host").alias("_host"), F.col("host_failed").alias("_failed"))
    joined = judged.join(hosts, F.col(host_column).eqNullSafe(F.col("_host")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.col("_failed")).drop("_host", "_failed")
