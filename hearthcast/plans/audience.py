"""How many different cities users have asked about, month by month.

Each month is stored as a sketch of its distinct names. Sketches combine, so totals to date
come from the stored months, and only requests since the latest stored month are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key
from hearthcast.operators.scoring import dedupe_requests
from hearthcast.plans import inputs
from hearthcast.session import input_tag, store_root
from hearthcast.sources.partitions import PartitionedStage
from hearthcast.sources.stages import StageStore

#: 2^16 registers keep estimates within 1.3 % at three standard errors; small counts are exact.
REGISTERS = 16


def month_sketches(requests: DataFrame) -> DataFrame:
    """``month`` (as yyyymm), ``names`` asked for, and a sketch of the distinct ones; one row per month with a request."""
    once = dedupe_requests(requests)
    asked = F.when(F.col("kind") == "predict", F.array("city")).when(F.col("kind") == "batch", F.col("cities"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    rows = once.select((F.year(day) * 100 + F.month(day)).alias("month"), F.explode_outer(asked).alias("name"))
    named = rows.select("month", F.nullif(city_key("name"), F.lit("")).alias("name"))
    return named.groupBy("month").agg(F.count("name").alias("names"), F.hll_sketch_agg("name", REGISTERS).alias("sketch"))


def add_requests(stored: PartitionedStage, requests: DataFrame) -> list[int]:
    """Store the months of ``requests`` from the latest stored one on, and return those that were written."""
    latest = max(stored.versions(), default=None)
    if latest:
        start = F.to_timestamp(F.lit(f"{latest // 100}-{latest % 100:02d}-01T00:00:00Z"))
        requests = requests.where(F.col("received_at") >= start)
    return stored.update(month_sketches(requests), "names")


def to_date(sketches: DataFrame) -> DataFrame:
    """Distinct names per month and up to each month, from one row per month."""
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(
        F.make_date(F.floor(F.col("month") / 100).cast("int"), F.col("month") % 100, F.lit(1)).alias("month"),
        "names",
        F.hll_sketch_estimate("sketch").alias("month_cities"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("cities_to_date"),
    )


def requested_cities_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names asked for per month, and how many different ones in the month and so far."""
    root = f"{store_root(spark)}/requests-{input_tag(data_dir.rstrip('/'))}"
    stored = PartitionedStage(StageStore(spark, root), "requested_cities", "month")
    add_requests(stored, inputs.table(spark, data_dir, "forecast_requests"))
    return to_date(stored.read())
