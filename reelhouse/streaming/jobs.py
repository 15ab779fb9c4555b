"""Streaming jobs over landed feed data.

* ``incremental_feed_ingest``: CSV files landing in a folder -> cleaning -> lake, with
  the file sink's commit log giving exactly-once output per file. Use a lake of its own:
  batch writes into a streaming sink's folder are invisible to readers of that sink.
* ``running_genre_counts``, ``running_file_audit``, ``hourly_arrival_counts``: stateful
  aggregations (state kept in the checkpoint) whose updated groups are merged into
  catalog tables after each micro-batch. No watermark is set: any release month or hour
  may still receive lines, and no line may be dropped as late.
* ``latest_title_upsert``: each micro-batch is reduced to the latest line per title key
  and merged into the current-title table; a stored row is replaced only by a later one.
* ``streaming_top_titles``: each micro-batch's clean rows are stored, and only the release months it
  touches are ranked again.
* ``vanished_title_alerts``, ``rating_sessions``: each micro-batch adds what it has seen to a store, in a
  folder of its own that a replay writes again. The answer is computed from the whole store, so it doesn't
  matter in which order rows arrive, how late, or where a run stopped.

Feed lines arriving as Parquet files (the daily feed table's layout) are read with
``read_feed_stream``. A micro-batch takes files of up to ``BATCH_BYTES``, so that many small files don't
make many micro-batches; ``max_files_per_trigger`` bounds their number instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions import canonical_token, period_label, raw_genre_tokens
from reelhouse.operators.latest import latest_per_key
from reelhouse.plans.cleaning import parse_feed
from reelhouse.plans.marts import top_titles
from reelhouse.plans.ratings import rating_sessions as sessions_of
from reelhouse.plans.titles import merge_snapshot_table, titled_days, vanished_titles
from reelhouse.schemas import CLEAN_COLUMNS, feed_csv_schema
from reelhouse.sources.feed import CSV_READ_OPTIONS
from reelhouse.sources.stored import read_stored, replace_table


BATCH_BYTES = 1 << 30


def _batch_size(max_files_per_trigger: int | None) -> dict[str, str]:
    if max_files_per_trigger:
        return {"maxFilesPerTrigger": str(max_files_per_trigger)}
    return {"maxBytesPerTrigger": str(BATCH_BYTES)}


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def incremental_feed_ingest(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream newly landed feed CSVs through cleaning into a year/month-partitioned lake."""
    reader = (
        spark.readStream.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .options(**_batch_size(max_files_per_trigger))
        .schema(feed_csv_schema())
    )
    clean = parse_feed(reader.csv(landing)).where("clean").select(*CLEAN_COLUMNS)
    writer = (  # a file for each month and micro-batch, not one from every task
        clean.repartition("year", "month").writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("checkpointLocation", checkpoint)
        .option("path", lake_root)
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_feed_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed lines landing as Parquet files in ``source``, as a stream."""
    return spark.readStream.schema(schema).options(**_batch_size(max_files_per_trigger)).parquet(source)


def _merge_totals(table: str, keys: list[str]):
    """foreachBatch sink: updated aggregate rows replace the stored rows of their keys."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = read_stored(batch.sparkSession, table)
        if stored is not None:
            # updated totals only grow, so the larger row is the newer one
            payload = [c for c in batch.columns if c not in keys]
            both = stored.unionByName(batch)
            batch = latest_per_key(both, keys, [payload[0]], payload=payload[1:]).select(*batch.columns)
        replace_table(batch, table)

    return sink


def _run_aggregate(agg: DataFrame, table: str, keys: list[str], checkpoint: str, available_now: bool):
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_totals(table, keys))
    )
    return _run(writer, available_now)


def running_genre_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Clean rows per trimmed genre, kept current in a catalog table."""
    clean = parse_feed(lines).where("clean")
    tokens = F.array_distinct(F.filter(F.transform(raw_genre_tokens("genre"), canonical_token), lambda t: t != ""))
    genres = clean.select(F.explode(tokens).alias("genre_type"))
    agg = genres.groupBy("genre_type").agg(F.count(F.lit(1)).alias("rows"))
    return _run_aggregate(agg, table, ["genre_type"], checkpoint, available_now)


def running_file_audit(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Per delivered file: lines, clean lines, quarantined lines and the last arrival."""
    parsed = parse_feed(lines, keep=("feed_file", "arrived_at"))
    agg = parsed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("clean").alias("clean_lines"),
        F.count_if(~F.col("clean")).alias("quarantined"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return _run_aggregate(agg, table, ["feed_file"], checkpoint, available_now)


def hourly_arrival_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Lines and late lines per one-hour tumbling window of arrival time."""
    late = F.to_date("arrived_at") > F.col("feed_day")
    agg = (
        lines.groupBy(F.window("arrived_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
        .select(F.col("w.start").alias("window_start"), "lines", "late_lines")
    )
    return _run_aggregate(agg, table, ["window_start"], checkpoint, available_now)


def latest_title_upsert(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Streaming upsert of feed lines into the current-title table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot_table(batch.sparkSession, batch, table)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer, available_now)


def streaming_top_titles(lines: DataFrame, store_root: str, table: str, checkpoint: str, available_now: bool = True):
    """Keep the monthly top-three table current as lines stream in.

    Only the ranking columns are streamed, as a micro-batch is read with all columns of its stream. A batch's
    clean rows are stored in a folder of its own, so a replay writes them again instead of adding copies. They
    are sorted by release month, so that ranking the months of the next batch reads only their parts of the
    files. The top table holds a few rows a month.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{store_root.rstrip('/')}/batch={batch_id}"
        by_month = batch.hint("rebalance", "year", "month").sortWithinPartitions("year", "month")
        by_month.write.mode("overwrite").parquet(own)
        touched = spark.read.parquet(own).select("year", "month").distinct()
        periods = [row[0] for row in touched.select(period_label()).collect()]
        years = {int(period.split("/")[0]) for period in periods}
        top = top_titles(spark.read.parquet(store_root).where(F.col("year").isin(years) & period_label().isin(periods)))
        stored = read_stored(spark, table)
        if stored is not None:
            top = top.unionByName(stored.where(~F.col("yearandmonth").isin(periods)))
        replace_table(top, table)

    rows = parse_feed(lines).where("clean").select("title", "number_of_ratings", "rating", "year", "month")
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer, available_now)


def _store_batches(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], store_root: str, checkpoint: str) -> DataFrame:
    """Add what ``reduce`` keeps of each micro-batch to the store and return the whole store."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{store_root.rstrip('/')}/batch={batch_id}")

    _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    return rows.sparkSession.read.parquet(store_root).drop("batch")


def vanished_title_alerts(lines: DataFrame, store_root: str, checkpoint: str, silent_days: int = 90) -> DataFrame:
    """Take in the feed lines that arrived and return the current alerts for titles that left the feed.

    A late line can withdraw an alert or move it. The store holds the feed days of each title.
    """
    return vanished_titles(_store_batches(lines, titled_days, store_root, checkpoint), silent_days)


def rating_sessions(ratings: DataFrame, store_root: str, checkpoint: str, gap_hours: int = 24) -> DataFrame:
    """Take in the ratings that arrived and return every user's sessions so far.

    A late rating can extend a session or join two. The store holds the ratings without repeats within a batch.
    """
    return sessions_of(_store_batches(ratings, lambda batch: batch.distinct(), store_root, checkpoint), gap_hours)
