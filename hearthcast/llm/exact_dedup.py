"""Finds exact copies of texts through an extendible-hash index on shared files.

Building: copies are combined before the shuffle by key and text, so texts are
equal only when all their bytes are. The directory has a slot for each value of the keys' first
bits and doubles until no slot holds more entries than a bucket's capacity. Only overfull
buckets split, so each has a depth of its own, and several slots may point to one. A
bucket is a range of keys that one task owns: it counts the entries that chain at one key and writes them.
Looking up: a document's key gives its slot, the slot its bucket, and the bucket its
entry; where different texts chain at a key, the bytes of the texts decide.
"""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.session import checkpoint_dir


def text_key(text: Column, bits: int = 64) -> Column:
    """The leading ``bits`` bits of the text's hash."""
    key = F.xxhash64(text)
    return key if bits == 64 else F.shiftleft(F.shiftrightunsigned(key, 64 - bits), 64 - bits)


#: A directory of up to this many slots (20 bytes each) is sent to all tasks.
BROADCAST_SLOTS = 1_000_000


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(entries: DataFrame, bucket_capacity: int, key_bits: int = 64) -> tuple[DataFrame, int]:
    """``slot``, ``bucket`` (its lowest key) and ``depth`` of the bucket, and the number of bits that make a slot.

    A bucket has the smallest depth at which it holds ``bucket_capacity`` entries or fewer.
    """
    bits = max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_capacity)))
    while True:
        slots = entries.groupBy(_slot(bits).alias("slot")).agg(F.count("*").alias("entries")).checkpoint()
        if (slots.agg(F.max("entries")).first()[0] or 0) <= bucket_capacity or bits >= min(key_bits, 40):
            break
        bits += 1
    ranges = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    ranges = ranges.withColumn("start", F.expr(f"shiftrightunsigned(slot, {bits} - depth)"))
    sizes = ranges.groupBy("depth", "start").agg(F.sum("entries").alias("total"))
    fits = (F.col("total") <= bucket_capacity) | (F.col("depth") == bits)
    own = ranges.join(sizes, ["depth", "start"]).where(fits).groupBy("slot").agg(F.min(F.struct("depth", "start")).alias("own"))
    lowest = F.expr("if(own.depth = 0, 0L, shiftleft(own.start, 64 - own.depth))")
    return own.select("slot", lowest.alias("bucket"), "own.depth").checkpoint(), bits


def _with_bucket(keyed: DataFrame, directory: DataFrame, bits: int) -> DataFrame:
    if directory.count() <= BROADCAST_SLOTS:
        directory = F.broadcast(directory)
    return keyed.withColumn("slot", _slot(bits)).join(directory, "slot").drop("slot")


def build_index(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_capacity: int = 100_000,
    key_bits: int = 64,
) -> tuple[DataFrame, DataFrame, int]:
    """Write one entry per different text under ``folder``; returns the index and what ``build_directory`` does.

    An entry holds the text's ``key``, ``text_sha256``, the ``keep_id`` (largest
    id of its rows), ``group_size`` (their number), ``chained``, the number of
    entries at its key, and its ``bucket`` with its ``depth``. Fewer ``key_bits`` only make chains longer.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .groupBy(text_key(F.col("text"), key_bits).alias("key"), "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .write.parquet(f"{folder}/entries")
    )
    entries = spark.read.parquet(f"{folder}/entries")
    directory, bits = build_directory(entries, bucket_capacity, key_bits)
    (
        _with_bucket(entries, directory, bits)
        .repartition("bucket")
        .withColumn("chained", F.count("*").over(Window.partitionBy("bucket", "key")))
        .write.parquet(f"{folder}/buckets")
    )
    return spark.read.parquet(f"{folder}/buckets"), directory, bits


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    folder: str | None = None,
    bucket_capacity: int = 100_000,
    key_bits: int = 64,
) -> DataFrame:
    """Per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of the rows with the same text, the one with the largest id is kept. A null
    text counts as empty. Rows repeated with their id stand or fall together; an
    id that is null is kept only if no row of the group has one. The index is
    written to a new folder under the shared checkpoint folder unless ``folder``
    names a place for it; the result reads it, so it is not removed.
    """
    spark = docs.sparkSession
    folder = folder or f"{checkpoint_dir(spark)}/text-index-{uuid4().hex}"
    checkpoint_dir(spark)
    index, directory, bits = build_index(docs, folder, id_col, text_col, bucket_capacity, key_bits)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.withColumn("key", text_key(F.col("text"), key_bits))
    located = _with_bucket(keyed.select("id", "key"), directory, bits).drop("depth")
    found = located.join(index.where("chained = 1"), ["bucket", "key"])
    chains = index.where("chained > 1")
    if not chains.isEmpty():
        # Rare: the texts at the chained keys are read again and compared with each entry's own text.
        keys = chains.select("key").distinct()
        members = keyed.join(keys, "key", "left_semi")
        owners = members.groupBy("key", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        chained = members.join(owners, ["key", "text"]).withColumn("text_sha256", F.sha2("text", 256))
        columns = ["id", "keep_id", "group_size", "text_sha256"]
        found = found.select(columns).union(chained.select(columns))
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
