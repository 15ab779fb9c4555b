"""Session helpers: recommended settings and the shared folder for lineage cuts.

Jobs never pick a machine-local folder for intermediate data. Checkpoints, scratch
tables and stream checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Turn on AQE (coalescing, skew-join splitting) and pin the session time zone."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    single-machine ``local`` session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
            "spark.checkpoint.dir", None
        )
        if not conf and _is_local(spark):
            import tempfile

            conf = tempfile.mkdtemp(prefix="reelhouse-checkpoints-")
        if not conf:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(conf)
        found = spark.sparkContext.getCheckpointDir()
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages restart from it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


OPEN_PARTITIONS = 100


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Lets each task write up to ``OPEN_PARTITIONS`` partitions of a table side by side.

    Otherwise a task first sorts all its rows by partition, for which it holds them in memory. Only the rows
    that come after a further partition are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)
