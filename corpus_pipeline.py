"""From raw documents to packed training sequences.

Five stages run in order. Each takes the session, the documents that the stage before it left and
the folder of source tables; its result is written as Parquet and read again by the next one. All
but the last return the columns of ``documents``, with ``n_chars`` kept true to the text.

Near duplicates are dropped row by row, also where ids repeat or are missing. Repeated passages are
cut by ``doc_id``: rows without one keep theirs, and rows with equal ids are not cut against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.mixing import drawn_documents, mix_sources
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.quality import learn_quality, quality_score
from reelhouse.llm.queries import tokenizer_file
from reelhouse.llm.simhash import without_near_duplicates
from reelhouse.llm.substrings import repeated_passages, without_repeats
from reelhouse.llm.words import WORD
from reelhouse.session import scratch_path
from reelhouse.sources.catalog import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose learned quality score reaches the threshold."""
    ranking = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), ranking) >= ranking.cutoff)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages of 50 words or more that a document with a smaller id holds already."""
    return _with_length(without_repeats(repeated_passages(docs)))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw every source's share of the mix, shuffled; a repeated document is a row for each copy.

    Only a document of more than a hundredth of its source's target is ever cut to meet it.
    """
    return _with_length(drawn_documents(mix_sources(docs, F.regexp_count("text", F.lit(WORD)), whole=0.01)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into sequences of at most 1024 tokens of even attention cost."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; returns the packed pieces with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
