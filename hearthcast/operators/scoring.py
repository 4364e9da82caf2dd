"""Scoring snapshot rows and answering forecast requests.

A scorer adds ``predicted_cagr`` to matrix rows. Two kinds exist: the
trained per-horizon models, and a closed-form stand-in
(``0.02 + 0.25 * momentum``) used to check request handling exactly.
Missing features count as 0 at scoring time only; answers that show
features say whether they are imputed.

Requests are answered by joining them to scored matrix rows, never by
looking rows up one request at a time: the matrix is scored once per
horizon, every (horizon, year) is ranked once, and each request
picks its rows by an equi-join. Adaptive execution broadcasts the scored
side when it is small and splits skewed keys (one city can carry a tenth of
all named requests).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key
from hearthcast.session import checkpoint_dir

FEATURES = ("price_level", "price_momentum_3y")
DEFAULT_HORIZON = 5
HORIZONS = (5, 10)
DEFAULT_TOP = 50
BLOCK = 100
NO_FEATURES = "No features found for the specified city and year"

Scorer = Callable[[DataFrame], DataFrame]


def impute_zero(df: DataFrame, features=FEATURES) -> DataFrame:
    """Missing features become 0.0 (scoring only)."""
    return df.withColumns({f: F.coalesce(F.col(f), F.lit(0.0)) for f in features})


def stand_in_scorer(df: DataFrame) -> DataFrame:
    """Closed-form scorer ``0.02 + 0.25 * momentum``, a missing momentum counting as 0."""
    m = F.coalesce(F.col("price_momentum_3y"), F.lit(0.0))
    return df.withColumn("predicted_cagr", F.lit(0.02) + F.lit(0.25) * m)


def score_stacked(stacked: DataFrame, scorers: dict[int, Scorer]) -> DataFrame:
    """Add ``predicted_cagr`` to stacked matrix rows, each horizon with its own scorer."""
    parts = [scorers[h](stacked.filter(F.col("horizon_years") == F.lit(h))) for h in sorted(scorers)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ requests


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the earliest delivery, with the number of copies."""
    cols = [c for c in requests.columns if c != "request_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return (
        requests.groupBy("request_id")
        .agg(first.alias("_r"), F.count(F.lit(1)).alias("copies"))
        .select("request_id", "_r.*", "copies")
    )


def _horizon() -> F.Column:
    return F.coalesce(F.col("h"), F.lit(DEFAULT_HORIZON)).cast("int")


def _valid_horizon() -> F.Column:
    return _horizon().isin(*HORIZONS)


def predict_city(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Answers to single-city requests that have a matrix row, with the imputed features used."""
    req = requests.filter(F.col("kind") == "predict").select(
        "request_id",
        city_key("city").alias("city"),
        "year",
        _horizon().alias("horizon_years"),
    ).filter(F.col("year").isNotNull() & F.col("horizon_years").isin(*HORIZONS))
    rows = scored.select(
        "horizon_years",
        F.col("city_norm").alias("city"),
        F.col("snapshot_year").alias("year"),
        "predicted_cagr",
        F.coalesce("price_level", F.lit(0.0)).alias("used_price_level"),
        F.coalesce("price_momentum_3y", F.lit(0.0)).alias("used_momentum_3y"),
    )
    return req.join(rows, ["horizon_years", "city", "year"], "inner").select(
        "request_id", "city", "year", "horizon_years", "predicted_cagr", "used_price_level", "used_momentum_3y"
    )


def _best_first():
    return F.col("predicted_cagr").desc_nulls_last(), F.col("city_norm").asc()


def top_positions(scored: DataFrame, k: int) -> DataFrame:
    """The first ``k`` scored rows of each (horizon, year) with their 1-based rank, best first, ties by city.

    For a small ``k``: Spark then applies the limit inside each input partition
    before the shuffle. ``all_positions`` ranks every row.
    """
    w = Window.partitionBy("horizon_years", "snapshot_year").orderBy(*_best_first())
    return scored.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= F.lit(k))


def all_positions(scored: DataFrame) -> DataFrame:
    """Every scored row with its 1-based rank in its (horizon, year), best first, ties by city.

    Rows are spread by ranges of the rank order, so one year may span many
    tasks: a row's rank is its place within its range plus the rows of its year
    in the ranges before. The ranges come from a sample, so they are fixed by a
    checkpoint before both are counted.
    """
    year = ["horizon_years", "snapshot_year"]
    checkpoint_dir(scored.sparkSession)
    spread = scored.repartitionByRange(*year, *_best_first()).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*year).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy(*year, "range").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.select(*year, "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*year, "range").orderBy(*_best_first()))
    # At most one row per range and per year: safe to broadcast.
    placed = spread.withColumn("place", place).join(F.broadcast(before), [*year, "range"])
    return placed.withColumn("position", F.col("before") + F.col("place")).drop("range", "place", "before")


def with_ranges(forecasts: DataFrame, tenths: int = 9) -> DataFrame:
    """Forecasts with the range that holds ``tenths`` tenths of outcomes like those of the calibration rows.

    ``forecasts`` has ``realised_cagr`` and marks rows the models never learnt from in ``calibration``. The range
    reaches as far to both sides as the k-th smallest error of these n rows, k being the least with 10 k >= ``tenths`` (n + 1);
    with too few of them there is no range. Errors are ranked over ranges of their order, so no horizon is sorted in one task.
    """
    error = F.abs(F.col("realised_cagr") - F.col("predicted_cagr"))
    known = forecasts.where("calibration").select(
        "horizon_years", F.lit(0).alias("snapshot_year"), "city_norm", (-error).alias("predicted_cagr")
    )
    wanted = known.groupBy("horizon_years").agg(F.ceil(F.lit(tenths) * (F.count(F.lit(1)) + 1) / 10).alias("k"))
    ranked = all_positions(known).join(F.broadcast(wanted), "horizon_years").where("position = k")
    # One row per horizon. The horizon has a name of its own, as it comes from the rows that the margins are joined to.
    margins = ranked.select(F.col("horizon_years").alias("of_horizon"), (-F.col("predicted_cagr")).alias("margin"))
    return forecasts.join(F.broadcast(margins), F.col("horizon_years") == F.col("of_horizon"), "left").select(
        "city_norm", "year", "horizon_years", "predicted_cagr",
        (F.col("predicted_cagr") - F.col("margin")).alias("lower"), (F.col("predicted_cagr") + F.col("margin")).alias("upper"),
        "realised_cagr", "calibration",
    )


def valid_rank_requests(requests: DataFrame) -> DataFrame:
    top = F.coalesce(F.col("top"), F.lit(DEFAULT_TOP)).cast("bigint")
    return (
        requests.filter(F.col("kind") == "rank")
        .select("request_id", "year", _horizon().alias("horizon_years"), top.alias("top"))
        .filter(F.col("year").isNotNull() & F.col("horizon_years").isin(*HORIZONS) & (F.col("top") >= 0))
    )


def _block(position):
    return F.floor((position - 1) / F.lit(BLOCK)).cast("int")


def year_sizes(scored: DataFrame) -> DataFrame:
    """Rows per (horizon, snapshot year); at most one row per horizon and calendar year."""
    return scored.groupBy("horizon_years", F.col("snapshot_year").alias("year")).agg(
        F.count(F.lit(1)).alias("year_rows")
    )


def rank(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """The top cities of one snapshot year for each valid ranking request.

    Rankings are cut into blocks of positions. Each request is joined to the
    blocks it needs, on (horizon, year, block), and its last block is cut at
    ``top``, so that no request meets rows far beyond those it asks for.
    """
    placed = all_positions(scored)
    ranked = placed.select(
        "horizon_years",
        F.col("snapshot_year").alias("year"),
        "position",
        F.col("city_norm").alias("city"),
        "predicted_cagr",
        "price_level",
        "price_momentum_3y",
        _block(F.col("position")).alias("block"),
    )
    # Bounded by the number of horizons times calendar years: safe to broadcast.
    sizes = F.broadcast(year_sizes(placed))
    wanted = valid_rank_requests(requests).filter(F.col("top") > 0).join(sizes, ["horizon_years", "year"])
    last = _block(F.least(F.col("top"), F.col("year_rows")))
    blocks = wanted.select("request_id", "horizon_years", "year", "top", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    return blocks.join(ranked, ["horizon_years", "year", "block"]).filter(F.col("position") <= F.col("top")).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "city",
        "year",
        "horizon_years",
        "predicted_cagr",
        "price_level",
        "price_momentum_3y",
    )


def predict_batch(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """One prediction or one error per listed name of each valid batch request, in list order."""
    req = requests.filter(F.col("kind") == "batch").select(
        "request_id", "cities", "year", _horizon().alias("horizon_years")
    ).filter(F.col("cities").isNotNull() & F.col("year").isNotNull() & F.col("horizon_years").isin(*HORIZONS))
    names = req.select(
        "request_id", "year", "horizon_years", F.posexplode("cities").alias("_pos", "_name")
    ).select(
        "request_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        city_key("_name").alias("city"),
        "year",
        "horizon_years",
    )
    rows = scored.select(
        "horizon_years", F.col("city_norm").alias("city"), F.col("snapshot_year").alias("year"), "predicted_cagr",
        F.lit(True).alias("_hit"),
    )
    joined = names.join(rows, ["horizon_years", "city", "year"], "left")
    return joined.select(
        "request_id",
        "position",
        "city",
        "year",
        "horizon_years",
        "predicted_cagr",
        F.when(F.col("_hit").isNull(), F.lit(NO_FEATURES)).alias("error"),
    )


def city_demand(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Every city, year and horizon named by single-city or batch requests, how often, and its forecast if there is one.

    Names are counted before the join, so that a city named by very many requests is one row of it.
    """
    named = F.when(F.col("kind") == "predict", F.array("city")).when(F.col("kind") == "batch", F.col("cities"))
    asked = (
        requests.select(_horizon().alias("horizon_years"), F.explode(named).alias("name"), "year")
        .where(F.col("year").isNotNull() & F.col("horizon_years").isin(*HORIZONS))
        .groupBy("horizon_years", city_key("name").alias("city_norm"), F.col("year").cast("int").alias("snapshot_year"))
        .agg(F.count(F.lit(1)).alias("times_asked"))
    )
    return asked.join(scored, ["horizon_years", "city_norm", "snapshot_year"], "left").select(
        F.col("city_norm").alias("city"), F.col("snapshot_year").alias("year"), "horizon_years", "times_asked",
        "predicted_cagr", "price_level", "price_momentum_3y",
    )


def validation_errors(requests: DataFrame, stacked: DataFrame) -> DataFrame:
    """Every request that cannot be answered, with the first failing check's status and message."""
    years = F.broadcast(
        stacked.select("horizon_years", F.col("snapshot_year").alias("year")).distinct().withColumn("_year_ok", F.lit(True))
    )
    keys = stacked.select(
        "horizon_years", F.col("city_norm").alias("_city"), F.col("snapshot_year").alias("year")
    ).withColumn("_row_ok", F.lit(True))
    req = requests.select(
        "request_id", "kind", "city", "cities", "year", "top", _horizon().alias("horizon_years")
    ).withColumn("_city", F.when(F.col("kind") == "predict", city_key("city")))
    req = req.join(years, ["horizon_years", "year"], "left").join(keys, ["horizon_years", "_city", "year"], "left")
    h_ok = F.col("horizon_years").isin(*HORIZONS)
    status_detail = (
        F.when((F.col("kind") != "batch") & F.col("year").isNull(), F.struct(F.lit(422).alias("s"), F.lit("year is required").alias("d")))
        .when(
            (F.col("kind") == "batch") & (F.col("cities").isNull() | F.col("year").isNull()),
            F.struct(F.lit(400).alias("s"), F.lit("Invalid payload. Expect cities (list), year (int) and h (int).").alias("d")),
        )
        .when(~h_ok, F.struct(F.lit(400).alias("s"), F.lit("Invalid horizon. Choose 5 or 10.").alias("d")))
        .when(
            (F.col("kind") == "rank") & (F.col("top") < 0),
            F.struct(F.lit(400).alias("s"), F.lit("top must not be negative").alias("d")),
        )
        .when(
            (F.col("kind") == "rank") & F.col("_year_ok").isNull(),
            F.struct(F.lit(404).alias("s"), F.concat(F.lit("No data found for snapshot_year="), F.col("year").cast("string")).alias("d")),
        )
        .when(
            (F.col("kind") == "predict") & F.col("_row_ok").isNull(),
            F.struct(F.lit(404).alias("s"), F.lit(NO_FEATURES + ".").alias("d")),
        )
    )
    return (
        req.withColumn("_e", status_detail)
        .filter(F.col("_e").isNotNull())
        .select("request_id", "kind", F.col("_e.s").cast("int").alias("status"), F.col("_e.d").alias("detail"))
    )


def top_every_year(scored: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The first ``k`` cities of every (horizon, snapshot year) by predicted growth."""
    return top_positions(scored, k).select(
        "horizon_years", "snapshot_year", F.col("position").cast("int").alias("position"), "city_norm", "predicted_cagr"
    )
