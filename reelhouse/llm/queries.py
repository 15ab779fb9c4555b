"""The corpus operators applied to whole tables, each as a function of a session and a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.contamination import find_test_items, matched_words
from reelhouse.llm.host_rules import judge_documents
from reelhouse.llm.infilling import fill_in_middle, restored_text
from reelhouse.llm.lattice import score_documents
from reelhouse.llm.main_text import main_text
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.quality import learn_quality, quality_score
from reelhouse.llm.resampling import draw_by_weight, importance_weights
from reelhouse.llm.simhash import near_duplicate_components
from reelhouse.llm.substrings import kept_digests, repeated_passages
from reelhouse.llm.token_counts import count_tokens
from reelhouse.llm.vectors import near_duplicate_vectors
from reelhouse.llm.words import WORD
from reelhouse.session import cut_lineage
from reelhouse.sources.catalog import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a subword vocabulary in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 1024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = near_duplicate_components(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    texts = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return count_tokens(texts, tokenizer_file()).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    documents = read_table(spark, folder, "documents")
    sized = cut_lineage(documents.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words")))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mix_sources(sized, F.col("words")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to near duplicates of its label, and the one kept of each group."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumnRenamed("component", "component_id")


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measures, and whether it and its source pass the rules."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return judge_documents(documents).drop("source")


def held_out(parts: int) -> Column:
    """Whether a document is kept from learning: one in ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ranking = learn_quality(documents, read_table(spark, folder, "labels").where(~held_out(5)))
    scored = documents.select("doc_id", held_out(5).alias("held_out"), quality_score(F.col("text"), ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under word counts and under the subword lattice."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", held_out(10).alias("held_out"))
    return score_documents(documents, vocabulary_file("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those in 50-word passages of earlier documents, and a digest of the rest."""
    return kept_digests(repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the output and the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts and its rank in a draw of one in ten."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    weighted = importance_weights(documents, read_table(spark, folder, "benchmark"), longest=1)
    return draw_by_weight(weighted.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words and benchmark items that occur in it verbatim."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_test_items(documents, read_table(spark, folder, "benchmark"))
    hit = matched_words(F.col("matches"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
