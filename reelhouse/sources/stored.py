"""Catalog tables that are replaced whole or by partition, while others read them.

New rows are written to a folder of their own below the schema's location; then the catalog is
pointed to it. Readers see the old rows until that moment and the new ones after it, and a run that
stops before changes nothing. Old folders stay for readers that are still at work; remove them by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import partitions_side_by_side


def _new_folder(spark: SparkSession, table: str) -> str:
    """An unused folder for rows of ``table``, given as ``name`` or ``schema.name``."""
    schema, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(schema or spark.catalog.currentDatabase()).locationUri
    return f"{location.rstrip('/')}/{name}_versions/{uuid.uuid4().hex}"


def _create(df: DataFrame, table: str, folder: str, partition_by: Sequence[str] = ()) -> None:
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
    layout = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    df.sparkSession.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION '{folder}'")


def read_stored(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of a catalog table as they are now, or None before it is first written."""
    if not spark.catalog.tableExists(table):
        return None
    spark.catalog.refreshTable(table)  # another session may have replaced it
    return spark.table(table)


def replace_table(df: DataFrame, table: str) -> None:
    """Make ``df`` the rows of ``table``; it may read the table itself."""
    folder = _new_folder(df.sparkSession, table)
    df.write.parquet(folder)
    if df.sparkSession.catalog.tableExists(table):
        df.sparkSession.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        _create(df, table, folder)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for; it may read the table itself.

    Partition columns are whole numbers. Each partition switches by itself, so after a run that stops in
    between every one is whole, either old or new, and the same run repeated completes the rest.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, table)
    with partitions_side_by_side(spark):
        df.write.partitionBy(*partition_by).parquet(folder)
    if not spark.catalog.tableExists(table):
        _create(df, table, f"{folder}_unpartitioned", partition_by)
    # with a given schema, a folder without any rows can be read, too
    written = spark.read.schema(df.select(*partition_by).schema).parquet(folder).distinct().collect()
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added, moves = [], []
    for row in written:
        values = [f"{name}={row[name]}" for name in partition_by]
        part, place = f"PARTITION ({', '.join(values)})", f"LOCATION '{folder}/{'/'.join(values)}'"
        if "/".join(values) in known:
            moves.append(f"ALTER TABLE {table} {part} SET {place}")
        else:
            added.append(f"{part} {place}")
    with ThreadPoolExecutor(8) as pool:  # a statement moves one partition, and waits for the catalog
        list(pool.map(spark.sql, moves))
    if added:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
