"""Free-text search in title descriptions from a stored word index.

The index is a table with one row per word and title, sorted by word, so a search reads only the
parts of the files that hold its words. A very common word is spread over many files. Matches are
scored by BM25: rare words count more, repeated ones less and less, and long descriptions are discounted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import nfc
from reelhouse.plans.titles import LATEST_TITLE_SNAPSHOT_SQL
from reelhouse.sources.tables import read_written_table, write_table

INDEX, TOTALS = "description_words", "description_totals"
WORD = r"[\p{L}\p{Nd}]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
BEST = 10


def words(text: Column | str) -> Column:
    """The runs of letters and digits of a text, in lower case and Unicode NFC form."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(f"({WORD})"))


def build_word_index(snapshot: DataFrame, target: str) -> None:
    """Write the word index of the current titles' descriptions to ``target``, replacing an older one.

    Titles without a description are left out; an empty one counts as a document without words.
    """
    texts = snapshot.where(F.col("description").isNotNull()).select("title_key", words("description").alias("words"))
    texts = texts.select("title_key", "words", F.size("words").alias("length")).persist()
    counted = texts.select("title_key", "length", F.explode("words").alias("word")).groupBy("word", "title_key", "length")
    postings = counted.agg(F.count(F.lit(1)).alias("times"))
    write_table(postings.repartitionByRange("word", "title_key").sortWithinPartitions("word", "title_key"), target, INDEX)
    write_table(texts.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")), target, TOTALS)
    texts.unpersist()


def search_descriptions(spark: SparkSession, target: str, queries: Sequence[str], best: int = BEST) -> DataFrame:
    """The ``best`` titles for each query by the word index in ``target``: ``query``, ``position``, ``title_key``, ``score``.

    A title matches if its description has any of the query's words. Queries without words or matches give no rows.
    """
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    wanted = [(row["query"], word) for row in asked.select("query", F.array_distinct(words("query")).alias("words")).collect() for word in row["words"]]
    terms = spark.createDataFrame(wanted, "query string, word string")
    documents, mean = read_written_table(spark, target, TOTALS).select("documents", F.coalesce("mean_length", F.lit(0.0))).first()

    postings = read_written_table(spark, target, INDEX).where(F.col("word").isin([*{word for _, word in wanted}]))
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))  # one row per word asked for
    rarity = F.log(1 + (documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + length)
    matches = postings.join(F.broadcast(holders), "word").join(F.broadcast(terms), "word")
    scores = matches.groupBy("query", "title_key").agg(F.round(F.sum(weight), 6).alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "title_key")
    return scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= best).select("query", "position", "title_key", "score")


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries 'harbour', 'Lantern signal!' and 'chases the hidden beacon'.



def _words_sql(text: str) -> str:
    return f"regexp_extract_all(lower(nfc_normalize({text})), '{WORD}')"


DESCRIPTION_SEARCH_SQL = f"""
WITH d AS (SELECT title_key, {_words_sql('description')} AS words FROM ({LATEST_TITLE_SNAPSHOT_SQL}) WHERE description IS NOT NULL),
p AS (SELECT title_key, len(words) AS len, unnest(words) AS word FROM d),
f AS (SELECT word, title_key, len, count(*) AS f FROM p GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
q AS (SELECT query, unnest(list_distinct({_words_sql('query')})) AS word
      FROM (VALUES ('harbour'), ('Lantern signal!'), ('chases the hidden beacon')) AS v(query)),
s AS (SELECT query, title_key, round(sum(
        ln(1 + ((SELECT count(*) FROM d) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / (SELECT avg(len(words)) FROM d))), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word) GROUP BY query, title_key)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, title_key) AS INTEGER) AS position, title_key, score
FROM s QUALIFY position <= 10
"""
