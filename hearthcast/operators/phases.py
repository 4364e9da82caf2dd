"""Phases of steady growth in a city's price history.

A city has at most one price per calendar year, so its growth rates fit in one
row. The best split of that row is found by dynamic programming over
prefix sums, in Arrow batches; everything around it is plain DataFrame work.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

#: Costs closer than this are equal.
SAME_COST = 1e-12


def phase_starts(growths, least: int = 3, price: float = 0.005) -> list[int]:
    """Where the phases start that split ``growths`` best.

    The cost is the squared deviation of all growths from their phase's mean plus ``price``
    per phase, and each phase has ``least`` growths or more. Equal costs go to fewer
    phases, then to the earlier start. Fewer than ``least`` growths have no phase.
    """
    n, sums, squares = len(growths), [0.0], [0.0]
    for g in growths:
        sums.append(sums[-1] + g)
        squares.append(squares[-1] + g * g)
    best: list[tuple[float, list[int]] | None] = [None] * n + [(0.0, [])]
    for start in range(n - least, -1, -1):
        for end in range(start + least, n + 1):
            if best[end] is None:
                continue
            total = sums[end] - sums[start]
            spread = squares[end] - squares[start] - total * total / (end - start)
            cost, starts = max(spread, 0.0) + price + best[end][0], [start, *best[end][1]]
            held = best[start]
            fewer = held is not None and (len(starts), starts) < (len(held[1]), held[1])
            if held is None or cost < held[0] - SAME_COST or (cost <= held[0] + SAME_COST and fewer):
                best[start] = (cost, starts)
    return best[0][1] if best[0] else []


@pandas_udf(ArrayType(IntegerType()))
def _starts(growths: pd.Series) -> pd.Series:
    return growths.map(phase_starts)


def growth_phases(annual: DataFrame) -> DataFrame:
    """One row per city and phase: its number, first and last year, number of growth rates and their mean.

    A growth rate needs positive prices in two calendar years that follow each other; gaps are passed over.
    """
    order = Window.partitionBy("city_norm").orderBy("year").rangeBetween(-1, -1)
    rates = annual.where("price > 0").withColumn("growth", F.col("price") / F.max("price").over(order) - 1)
    rows = rates.where("growth IS NOT NULL").groupBy("city_norm").agg(F.sort_array(F.collect_list(F.struct("year", "growth"))).alias("rates"))
    split = rows.where(F.size("rates") >= 3).withColumn("starts", _starts(F.col("rates.growth")))
    phases = split.select("city_norm", "rates", "starts", F.posexplode("starts").alias("at", "start"))
    end = F.coalesce(F.get("starts", F.col("at") + 1), F.size("rates"))
    own = phases.select("city_norm", "at", F.slice("rates", F.col("start") + 1, end - F.col("start")).alias("own"))
    return own.select(
        "city_norm",
        (F.col("at") + 1).alias("phase"),
        F.get("own.year", F.lit(0)).alias("start_year"),
        F.element_at("own.year", -1).alias("end_year"),
        F.size("own").alias("years"),
        (F.aggregate("own.growth", F.lit(0.0), lambda a, g: a + g) / F.size("own")).alias("mean_growth"),
    )
