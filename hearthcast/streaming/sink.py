"""An idempotent per-batch sink with a latest-row-per-key read.

Each micro-batch is written to its own ``batch=<id>`` folder with overwrite,
so a batch replayed after a failure replaces its own earlier attempt and is
never counted twice. Keyed results (upserts) are read back as the row of the
highest batch id per key; append-only results are read back whole. ``compact``
folds the batches so far into one table, so that reads don't grow with the
number of batches ever run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.sources.stages import StageStore

COMPACTED = "compacted"


def batch_writer(output: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function that writes the batch under ``output/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{output.rstrip('/')}/batch={int(batch_id)}")

    return write


def read_log(spark: SparkSession, output: str) -> DataFrame:
    """Every batch's rows, with the batch id; compacted batches have only the rows that were kept."""
    batches = spark.read.option("basePath", output).parquet(f"{output.rstrip('/')}/batch=*")
    store = StageStore(spark, output)
    if not store.exists(COMPACTED):
        return batches
    base = store.read(COMPACTED)
    last = base.agg(F.max("batch")).first()[0]
    return batches if last is None else base.unionByName(batches.filter(F.col("batch") > F.lit(last)))


def _latest(log: DataFrame, key: list[str]) -> DataFrame:
    others = [c for c in log.columns if c not in key]
    return log.groupBy(*key).agg(F.max_by(F.struct(*others), "batch").alias("_r")).select(*key, "_r.*")


def read_latest(spark: SparkSession, output: str, key: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch."""
    return _latest(read_log(spark, output), key).drop("batch")


def unseen(batch: DataFrame, batch_id: int, key: str, day: Column, seen: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` came neither earlier in it nor in an earlier batch, however long ago.

    Keys are stored under ``seen`` by ``day``, which copies of a row must agree on. So nothing is held in the stream's
    state, and a batch reads only the keys of days that occur in it. A replayed batch ignores its own earlier attempt.
    """
    keys = batch.select(key, F.coalesce(day.cast("int"), F.lit(-1)).alias("day")).distinct()
    batch_writer(seen, ["day"])(keys, batch_id)
    days = [r.day for r in keys.select("day").distinct().collect()]
    known = read_log(batch.sparkSession, seen).where((F.col("batch") < F.lit(batch_id)) & F.col("day").isin(days))
    return batch.dropDuplicates([key]).join(known.select(key), key, "left_anti")


def compact(spark: SparkSession, output: str, key: list[str] | None = None, partition_by: list[str] | None = None) -> int:
    """Fold all batches so far into one table and return its rows; run it while the stream is stopped.

    With a ``key`` only the latest row of each key is kept. Keys stored by ``unseen`` need ``partition_by=["day"]``. Folded batches are
    no longer read, and can be removed by retention tooling once no reader has them open.
    """
    log = read_log(spark, output)
    return StageStore(spark, output).write(COMPACTED, _latest(log, key) if key else log, partition_by)
