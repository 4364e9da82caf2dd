"""Cities whose home values moved alike.

A city is the row of its yearly growth rates. Rows are split along random
directions into leaves of bounded size, several times over, and compared within
each leaf; then the neighbours of neighbours are tried. So the work grows with the number of
cities and not with its square. Up to ``LEAF`` different rows are one leaf, whose result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.session import checkpoint_dir

#: Rows compared with each other at most, how often all rows are split anew, and neighbours kept in between.
LEAF, TREES, KEPT = 2000, 4, 12

#: Share by which a round must shorten the links for another to follow.
SETTLED = 0.0005

#: Splits that follow each other at most; four parts each.
LEVELS = 16


def yearly_growths(annual: DataFrame, last_year: int, years: int = 10) -> DataFrame:
    """``city_norm`` and its ``growths`` of the last ``years``, for cities with a positive price in each of them and the one before."""
    priced = annual.where((F.col("price") > 0) & F.col("year").between(last_year - years, last_year))
    rows = priced.groupBy("city_norm").agg(F.sort_array(F.collect_list(F.struct("year", "price"))).alias("p"))
    steps = F.zip_with(F.slice("p.price", 2, years), F.slice("p.price", 1, years), lambda now, before: now / before - 1)
    return rows.where(F.size("p") == years + 1).select("city_norm", steps.alias("growths"))


def _distance(a: str, b: str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x) / F.size(a))


def _best(links: DataFrame, kept: int) -> DataFrame:
    """The ``kept`` nearest links of every row ``a``, each once."""
    once = links.repartition("a").groupBy("a", "b").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("a").orderBy("distance", "b")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept).drop("rank")


def _leaves(nodes: DataFrame, length: int, trees: int, leaf: int, seed: int) -> DataFrame:
    """``nodes`` once per tree, with the ``leaf`` it falls into there."""
    rng = np.random.default_rng(seed)
    rows = nodes.select("*", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), F.lit(0).cast("long").alias("leaf"))
    for _ in range(LEVELS):
        full = rows.groupBy("tree", "leaf").count().where(F.col("count") > leaf).drop("count").checkpoint()
        if full.isEmpty():
            break
        ways = rng.normal(size=(length, trees)).tolist()
        along = reduce(Column.__add__, (
            F.get("growths", F.lit(i)) * F.element_at(F.array(*map(F.lit, way)), F.col("tree")) for i, way in enumerate(ways)
        ))
        rows = rows.withColumn("along", along)
        cuts = rows.join(full, ["tree", "leaf"]).groupBy("tree", "leaf").agg(F.percentile_approx("along", [0.25, 0.5, 0.75]).alias("cuts"))
        part = F.size(F.filter("cuts", lambda c: c < F.col("along")))
        split = F.when(F.col("cuts").isNull(), F.col("leaf")).otherwise(F.xxhash64("leaf", part))
        rows = rows.join(cuts, ["tree", "leaf"], "left").withColumn("leaf", split).drop("along", "cuts").checkpoint()
    return rows


def _leaf_links(kept: int):
    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("node", ignore_index=True)
        names, rows = leaf["node"].to_numpy(), np.stack(leaf["growths"].to_list())

        def blocks() -> Iterator[pd.DataFrame]:
            step = max(1, 1_000_000 // len(rows))
            for start in range(0, len(rows), step):
                own = np.arange(start, min(start + step, len(rows)))
                apart = np.sqrt(np.mean((rows[own, None] - rows[None]) ** 2, axis=2))
                apart[np.arange(len(own)), own] = np.inf
                near = np.argsort(apart, axis=1, kind="stable")[:, : min(kept, len(rows) - 1)]
                found = np.take_along_axis(apart, near, axis=1)
                yield pd.DataFrame({"a": np.repeat(names[own], near.shape[1]), "b": names[near.ravel()], "distance": found.ravel()})

        return pd.concat(blocks())

    return compare


def _beyond(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links from every row to the neighbours of its neighbours, some more than once.

    Both rows of a pair meet at the neighbour they share, so growths move once per link and not once per pair.
    """
    near = links.join(nodes.select(F.col("node").alias("a"), F.col("growths").alias("left")), "a").drop("distance")
    onward = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
    far = onward.join(nodes.select(F.col("node").alias("c"), F.col("growths").alias("right")), "c")
    return near.join(far, "b").where("a <> c").select("a", F.col("c").alias("b"), _distance("left", "right").alias("distance"))


def _total(links: DataFrame) -> float:
    return links.agg(F.sum("distance")).first()[0] or 0.0


def nearest_rows(nodes: DataFrame, k: int, leaf: int = LEAF, trees: int = TREES, seed: int = 42) -> DataFrame:
    """Links ``a``, ``b``, ``distance`` from every ``node`` to at least ``k`` others with the nearest ``growths``.

    With several leaves, neighbours of neighbours are tried until that shortens all links together by less than ``SETTLED``.
    """
    checkpoint_dir(nodes.sparkSession)
    nodes = nodes.checkpoint()
    first = nodes.select(F.size("growths")).first()
    several = nodes.count() > leaf
    kept = max(k, KEPT) if several else k
    placed = _leaves(nodes, first[0] if first else 0, trees if several else 1, leaf, seed)
    links = placed.groupBy("tree", "leaf").applyInPandas(_leaf_links(kept), "a string, b string, distance double")
    links = _best(links, kept).checkpoint()
    total, before = _total(links), None
    while several and (before is None or total < before * (1 - SETTLED)):
        links = _best(links.union(_beyond(links, nodes)), kept).checkpoint()
        total, before = _total(links), total
    return links


def comparable_cities(growths: DataFrame, k: int = 5, leaf: int = LEAF) -> DataFrame:
    """The ``k`` cities nearest to each by the root mean squared difference of their yearly growths.

    Ties go by name. Cities with the same growths are one row in the search, named by the first of them, so any number
    of them can't crowd a leaf; each still lists the others.
    """
    alike = Window.partitionBy("growths").orderBy("city_norm")
    checkpoint_dir(growths.sparkSession)
    members = growths.withColumns({"node": F.first("city_norm").over(alike), "rank": F.row_number().over(alike)}).checkpoint()
    # With itself, a city never needs more than the first k + 1 of any group.
    shown = members.where(F.col("rank") <= k + 1).select("node", F.col("city_norm").alias("similar_city"))
    nodes = members.where("rank = 1").select("node", "growths")
    links = nearest_rows(nodes, k, leaf).union(nodes.select("node", F.col("node").alias("b"), F.lit(0.0)))
    order = Window.partitionBy("a").orderBy("distance", "similar_city")
    near = links.join(shown.withColumnRenamed("node", "b"), "b").withColumn("rank", F.row_number().over(order))
    lists = near.where(F.col("rank") <= k + 1).groupBy(F.col("a").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("distance", "similar_city"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: n["similar_city"] != F.col("city_norm")), 1, k)
    listed = members.join(lists, "node").select("city_norm", F.posexplode(others).alias("at", "other"))
    return listed.select("city_norm", (F.col("at") + 1).alias("position"), "other.similar_city", "other.distance")
