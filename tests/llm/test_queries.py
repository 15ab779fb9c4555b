"""Every corpus job over small tables with odd rows: its columns, its rows and the whole pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import queries

COLUMNS = {
    "packed_sequences": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "near_duplicate_documents": "doc_id fingerprint component_id",
    "source_mixture": "doc_id size source_size target taken",
    "document_token_counts": "doc_id n_bytes n_tokens over_limit",
    "documents_without_repeats": "doc_id n_words n_removed kept_sha256",
    "page_main_text": "page_id url text n_chars",
    "document_quality": "doc_id held_out score predicted",
    "document_likelihood": "doc_id held_out n_tokens n_known train_tokens base_score score",
    "host_rule_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "near_duplicate_embeddings": "vec_id n_links component_id kept",
}


@pytest.fixture(scope="module")
def folder(spark, odd_documents, vocabularies, tmp_path_factory):
    """Made-up tables: odd documents with labels, some pages and vectors."""
    path, draw = str(tmp_path_factory.mktemp("tables")), random.Random(6)
    docs = odd_documents.drop("component").dropDuplicates(["doc_id"])
    prose = [(1000 + i, " ".join(draw.choices(["river", "lamp", "stone,", "walks", "under", "bright", "tale."], k=120)), "en", f"s{i % 3}", 1) for i in range(60)]
    docs.union(spark.createDataFrame(prose, docs.schema)).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(1000, 1060)] + [(i, 0, 0) for i in range(10, 40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, "u", f"<nav>Home</nav><article><p>{row[1]}</p></article>") for i, row in enumerate(prose)] + [(99, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    vectors = [(i, [draw.gauss(0, 1) for _ in range(4)], i % 2) for i in range(40)] + [(50, None, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.mark.parametrize("name", COLUMNS)
def test_jobs_return_their_columns_for_every_row(spark, folder, name):
    found = getattr(queries, name)(spark, folder)
    assert found.columns == COLUMNS[name].split()
    table = {"page_main_text": "pages", "near_duplicate_embeddings": "embeddings"}.get(name, "documents")
    wanted = {row[0] for row in spark.read.parquet(f"{folder}/{table}.parquet").select(found.columns[0]).collect()}
    ids = [row[0] for row in found.collect()]
    assert {*ids} == wanted and (len(ids) == len(wanted) or name == "packed_sequences")


def test_pipeline_hands_documents_on_and_packs_them(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.where(F.col("n_chars") != F.length("text")).count() == 0 or name in ("quality classifier", "SimHash near-dedup")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] == sizes[3] > 30
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024
    assert packed.where("doc_id >= 1000").select("doc_id").distinct().count() > 30
