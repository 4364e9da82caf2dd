"""Stages stored in buckets of their join keys.

A join on exactly these keys reads the stage bucket by bucket and moves only its
other side. The name of a version's folder ends in its number of buckets, so that any
later session can read it as a bucketed table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hearthcast.sources.stages import StageStore


def _bucketed_table(spark: SparkSession, folder: str, columns: str, keys: list[str]) -> str:
    """Name of the session's table over ``folder``; Spark only knows the buckets of tables in its catalog."""
    name = f"buckets_{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    by, location = ", ".join(f"`{k}`" for k in keys), folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {folder.rsplit('-', 1)[1]} BUCKETS LOCATION '{location}'"
    )
    return name


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def write_buckets(store: StageStore, stage: str, rows: DataFrame, keys: list[str], buckets: int | None = None) -> None:
    """Write a new version of a stage in ``buckets`` files by hash of ``keys``, and switch to it.

    There are as many buckets as shuffle partitions by default. With fewer, Spark would rather shuffle both sides of a join.
    """
    buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    version = f"{store.new_version(stage)[0]}-{buckets}"
    name = _bucketed_table(store.spark, f"{store.path(stage)}/{version}", _columns(rows), keys)
    rows.repartition(buckets, *keys).write.insertInto(name)
    store.commit(stage, version)


def read_buckets(store: StageStore, stage: str, columns: str, keys: list[str]) -> DataFrame:
    """The current version of a stage that ``write_buckets`` wrote with these ``columns`` and ``keys``."""
    folder = store.current(stage)
    if folder is None:
        raise FileNotFoundError(f"stage '{stage}' has not been written under {store.root}")
    return store.spark.table(_bucketed_table(store.spark, folder, columns, keys))
