"""Mixes the sources of a corpus to target weights.

Targets are words per source. A source first gives every document as many
whole copies as its target holds its size; the rest is drawn by Pareto order
sampling: documents are ranked by random odds divided by their inclusion odds,
and taken in that order until the words reach the target. The cut is found by
narrowing histograms of the rank, so no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.session import checkpoint_dir

#: Bins of each histogram that narrows down the cut, and how many follow each other.
BINS, LEVELS = 4096, 2

#: Most bytes of a table of sources that is sent to all executors.
BROADCAST_BYTES = 8_000_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. None gets over ``most`` times its size; what is cut
    off goes to the others by weight. That ends at one level: each target is the
    lower of the source's limit and its weight times the level.
    """
    # One row per source, not per document, passes through the windows without a partition.
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    levels = weighed.withColumn("level", (total - before) / open_weight)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.coalesce("level", F.lit(float("inf")))).alias("target")
    )


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    right = right.withColumnRenamed("source", "of_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def _sent_if_small(sources: DataFrame) -> DataFrame:
    """Marks a stored table of one row per source for broadcast if its size allows, so that large sources needn't move."""
    size = sources.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 100)).first()[0] or 0
    return F.broadcast(sources) if size <= BROADCAST_BYTES else sources


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    short_words: int = 50,
    seed: int = 42,
    row_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Per row of ``docs``: its id, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    ``row_cols`` of ``docs`` follow, for telling rows with the same id apart.

    See ``source_targets`` for the targets. ``taken`` is ``copies`` times the size;
    a source's sum is off its target by half a document at most. Within a source a
    document's inclusion probability is proportional to ``size / (size + short_words)``,
    so texts of a few words are drawn less often. The draw depends only on ``seed``
    and the ids, so reruns agree; rows that repeat an id tie, and the larger is
    drawn first. Null or blank texts have size 0 and are never taken; a null
    source is a source like others.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), *row_cols
    ).checkpoint()
    chance = F.col("size") / (F.col("size") + short_words)
    sums = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * chance).alias("weighted")
    )
    targets = source_targets(sums.select("source", "source_size"), weights, share, most)
    plan = _sent_if_small(
        _same_source(targets, sums.select("source", "weighted"))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .checkpoint()
    )
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / 2.0**53
    inclusion = F.greatest(F.least(F.col("rest") * chance / F.col("weighted"), F.lit(0.999)), F.lit(1e-12))
    odds = (F.col("draw") / (1 - F.col("draw"))) / (F.col("inclusion") / (1 - F.col("inclusion")))
    ranked = (
        _same_source(sized, plan)
        .withColumns({"draw": draw, "inclusion": F.when(F.col("size") > 0, inclusion).otherwise(1e-12)})
        .withColumn("rank", odds / (1 + odds))
        .drop("draw", "inclusion", "weighted")
    )
    cut = source_cuts(ranked, plan)
    bins = rank_bins()
    placed = _same_source(ranked, cut, "left").withColumn(
        "side",
        F.when(F.col("cut").isNull() | (F.struct(*bins) < F.col("cut")), -1)
        .when(F.struct(*bins) == F.col("cut"), 0)
        .otherwise(1),
    )
    at_cut = Window.partitionBy("source", "side").orderBy("rank", "id", F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where("side = 0").withColumn("upto", F.col("below") + F.sum("size").over(at_cut))
    edge = edge.withColumn("drawn", (F.col("upto") - F.col("size") / 2 <= F.col("rest")).cast("int")).drop("upto")
    clear = placed.where("side <> 0").withColumn("drawn", ((F.col("side") < 0) & (F.col("rest") > 0)).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("drawn")).otherwise(0).cast("long")
    return clear.union(edge).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"), *row_cols,
    )


def rank_bins() -> list[Column]:
    """The bin of ``rank`` at each level, every level dividing the bins of the one before."""
    return [
        (F.floor(F.col("rank") * float(BINS ** (level + 1))) % BINS).cast("int").alias(f"bin{level}")
        for level in range(LEVELS)
    ]


def source_cuts(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source with a rest to draw: ``cut``, the bins in which the drawn words reach it, and the words ``below``."""
    names = [f"bin{level}" for level in range(LEVELS)]
    binned = ranked.select("source", "size", *rank_bins())
    found = plan.where("rest > 0").select("source", "rest", F.lit(0).cast("long").alias("below"))
    for level, name in enumerate(names):
        inside = _same_source(binned, found.select("source", *names[:level]).withColumnsRenamed({n: f"at_{n}" for n in names[:level]}))
        for n in names[:level]:
            inside = inside.where(F.col(n) == F.col(f"at_{n}"))
        sums = inside.groupBy("source", name).agg(F.sum("size").alias("words"))
        start = found.withColumnRenamed("source", "of_source")
        running = Window.partitionBy("source").orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
        found = _sent_if_small(
            sums.join(start, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("upto", F.col("below") + F.sum("words").over(running))
            .where("upto >= rest AND upto - words < rest")
            .select("source", *names[: level + 1], "rest", (F.col("upto") - F.col("words")).alias("below"))
            .checkpoint()
        )
    return found.select("source", F.struct(*names).alias("cut"), "below")
