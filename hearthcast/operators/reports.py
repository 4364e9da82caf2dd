"""Summaries of realised growth: leaders, coverage, spread, metros and map bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key, trim_unicode
from hearthcast.functions.symbols import band_label, growth_band
from hearthcast.session import checkpoint_dir


def top_k_by(df: DataFrame, score: str, k: int, key: str = "city_norm", by: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``score`` descending, ties by ``key`` ascending, with a 1-based position.

    The rank filter on a literal ``k`` lets Spark insert a per-partition group
    limit before the shuffle, so only ``k`` rows per group and input
    partition travel.
    """
    w = Window.partitionBy(*(by or [])).orderBy(F.col(score).desc_nulls_last(), F.col(key).asc())
    return df.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= F.lit(k))


def realized_growth_leaders(matrix5: DataFrame, year: int = 2015, k: int = 50) -> DataFrame:
    """The ``k`` cities with the highest realised five-year growth after ``year``."""
    rows = matrix5.filter((F.col("snapshot_year") == F.lit(year)) & F.col("y_cagr_5y").isNotNull())
    ranked = rows.orderBy(F.col("y_cagr_5y").desc(), F.col("city_norm").asc()).limit(k)
    # ``orderBy + limit`` plans as one TakeOrderedAndProject: a top-k per partition, then a merge.
    w = Window.orderBy(F.col("y_cagr_5y").desc(), F.col("city_norm").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("position"),
        "city_norm",
        "y_cagr_5y",
        "price_level",
        "price_momentum_3y",
    )


def history_coverage(annual: DataFrame, m5: DataFrame, m10: DataFrame, years: DataFrame) -> DataFrame:
    """Per calendar year: priced cities and usable 5- and 10-year snapshot rows."""
    priced = annual.groupBy("year").agg(F.count_distinct("city_norm").alias("cities_priced"))
    r5 = m5.groupBy(F.col("snapshot_year").alias("year")).agg(
        F.count(F.lit(1)).alias("rows_5y"), F.count("price_momentum_3y").alias("with_momentum_5y")
    )
    r10 = m10.groupBy(F.col("snapshot_year").alias("year")).agg(F.count(F.lit(1)).alias("rows_10y"))
    out = years.join(priced, "year", "left").join(r5, "year", "left").join(r10, "year", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "year",
        F.coalesce("cities_priced", zero).alias("cities_priced"),
        F.coalesce("rows_5y", zero).alias("rows_5y"),
        F.coalesce("rows_10y", zero).alias("rows_10y"),
        F.coalesce("with_momentum_5y", zero).alias("with_momentum_5y"),
    )


def growth_quantiles(matrix5: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of realised 5-year growth per snapshot year."""
    rows = matrix5.filter(F.col("y_cagr_5y").isNotNull())
    q = F.percentile_approx("y_cagr_5y", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("snapshot_year").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        "snapshot_year",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
        "rows",
    )


def city_metros(places: DataFrame) -> DataFrame:
    """Metro of each normalised city: trimmed Metro text of its place with the largest RegionID.

    ``places`` has a row per place; repeated rows are alike and don't matter.
    """
    return places.groupBy(city_key("RegionName").alias("city_norm")).agg(
        trim_unicode(F.max_by("Metro", "RegionID")).alias("metro")
    )


def metro_growth_summary(matrix5: DataFrame, metros: DataFrame) -> DataFrame:
    """Realised five-year growth per metro and snapshot year.

    Counts, means and the best city are one partial aggregate; the median
    comes from ``exact_median``, which never gathers a whole metro in one
    task, so a metro holding a large share of all cities stays cheap.
    """
    rows = matrix5.filter(F.col("y_cagr_5y").isNotNull()).join(metros, "city_norm", "inner")
    # The rows feed several aggregates; write them once to the checkpoint
    # folder so the chain behind them is not recomputed for each branch.
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    best = F.min_by(F.struct("city_norm", "y_cagr_5y"), F.struct((-F.col("y_cagr_5y")).alias("n"), "city_norm"))
    summary = rows.groupBy("metro", "snapshot_year").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("y_cagr_5y").alias("mean_cagr"),
        best.alias("_best"),
    )
    medians = exact_median(rows, ["metro", "snapshot_year"], "y_cagr_5y")
    return summary.join(medians, ["metro", "snapshot_year"], "inner").select(
        "metro",
        "snapshot_year",
        "cities",
        "mean_cagr",
        F.col("median").alias("median_cagr"),
        F.col("_best.city_norm").alias("best_city"),
        F.col("_best.y_cagr_5y").alias("best_cagr"),
    )


def growth_band_counts(matrix5: DataFrame) -> DataFrame:
    """Cities per map growth band for each snapshot year of realised five-year growth."""
    banded = matrix5.select("snapshot_year", growth_band("y_cagr_5y").alias("band"), "y_cagr_5y")
    counts = banded.groupBy("snapshot_year", "band").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_if(F.col("y_cagr_5y").isNull()).alias("null_growth"),
    )
    # A year has at most seven band rows here, so this window is tiny.
    per_year = F.sum("cities").over(Window.partitionBy("snapshot_year"))
    return counts.select(
        "snapshot_year",
        "band",
        band_label("band").alias("band_label"),
        "cities",
        (F.col("cities") / per_year).alias("share"),
        "null_growth",
    )


def metro_forecast_summary(scored: DataFrame, metros: DataFrame) -> DataFrame:
    """Forecasts against realised growth per horizon, metro and snapshot year.

    ``scored`` holds matrix rows with ``predicted_cagr`` and the realised
    ``label``; ``metros`` maps each city to its metro. Per group: cities,
    mean prediction, mean realised growth over rows that have it, and the
    mean absolute error over those rows. One partial aggregate, no window.
    """
    rows = scored.join(metros, "city_norm", "inner")
    err = F.abs(F.col("predicted_cagr") - F.col("label"))
    return rows.groupBy("horizon_years", "metro", "snapshot_year").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("predicted_cagr").alias("mean_predicted"),
        F.avg("label").alias("mean_realized"),
        F.avg(err).alias("mean_abs_error"),
    )


def metro_investment_report(forecasts: DataFrame, metros: DataFrame, education: DataFrame) -> DataFrame:
    """Metros ranked per horizon by the mean growth forecast for their cities, with price, momentum and schools.

    ``forecasts`` has a row per horizon and city of one year, ``education`` the school index known then. Schools count by
    enrollment; cities without an index don't count. The best city has the highest forecast, the first by name among equals.
    """
    checkpoint_dir(forecasts.sparkSession)
    schools = education.where("edu_index IS NOT NULL").select("city_norm", "edu_index", "enrollment")
    rows = forecasts.join(metros, "city_norm").join(schools, "city_norm", "left").checkpoint()
    keys = ["horizon_years", "metro"]
    summary = rows.groupBy(*keys).agg(
        F.count("*").alias("cities"),
        F.avg("price_momentum_3y").alias("mean_momentum_3y"),
        F.try_divide(F.sum(F.col("edu_index") * F.col("enrollment")), F.sum("enrollment")).alias("edu_index"),
        F.avg("predicted_cagr").alias("mean_forecast"),
        F.min_by("city_norm", F.struct(-F.col("predicted_cagr"), "city_norm")).alias("best_city"),
    )
    medians = exact_median(rows, keys, "price_level").withColumnRenamed("median", "median_price")
    # A horizon has one row per metro here.
    order = Window.partitionBy("horizon_years").orderBy(F.desc("mean_forecast"), "metro")
    return summary.join(medians, keys, "left").select(
        *keys, F.row_number().over(order).alias("position"), "cities", "median_price", "mean_momentum_3y", "edu_index",
        "mean_forecast", "best_city",
    )


MEDIAN_ACCURACY = 10000


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when the count is even).

    No group is collected whole. A quantile sketch per group (bounded
    memory, combined map-side) brackets the middle ranks between two values
    ``lo`` and ``hi`` whose ranks are within a few ``n / accuracy`` of the
    middle. Rows below ``lo`` are only counted; the values inside
    ``[lo, hi]`` are reduced to (value, count) pairs and ranked to find the
    exact middle values. Rows with a null value are ignored.
    """
    rows = df.select(*keys, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    eps = 2.0 / accuracy
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"),
    ).select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    tagged = rows.join(stats, keys, "inner")
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("_x") < F.col("_lo")).alias("_below"))
    band = (
        tagged.filter((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
        .groupBy(*keys, "_x")
        .agg(F.count(F.lit(1)).alias("_c"))
        .join(below, keys, "inner")
        .join(stats.select(*keys, "_n"), keys, "inner")
    )
    # Ranks (1-based) of the two middle values in the whole group.
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    w = Window.partitionBy(*keys).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = band.withColumn("_upto", F.col("_below") + F.sum("_c").over(w)).withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    hit1 = F.when((F.col("_from") <= k1) & (k1 <= F.col("_upto")), F.col("_x"))
    hit2 = F.when((F.col("_from") <= k2) & (k2 <= F.col("_upto")), F.col("_x"))
    return cum.groupBy(*keys).agg(((F.max(hit1) + F.max(hit2)) / F.lit(2.0)).alias("median"))


def metro_price_index(panel: DataFrame) -> DataFrame:
    """Monthly price index per metro: 100 in its first month, then chained by the mean growth of places.

    A month's growth is the geometric mean over the places with a price in this month and in the one before, so places
    that enter or leave don't move the index. Without such places it stays the same. Prices that aren't
    positive are missing. Both windows are over months, which bounds them by the calendar.
    """
    month = F.col("year") * 12 + F.substring("date", 6, 2).cast("int")
    rows = panel.where("Metro IS NOT NULL").select(
        trim_unicode("Metro").alias("metro"), "RegionID", "date", month.alias("month"),
        F.when(F.col("zhvi") > 0, F.ln("zhvi")).alias("level"),
    )
    before = F.max("level").over(Window.partitionBy("RegionID").orderBy("month").rangeBetween(-1, -1))
    months = rows.withColumn("step", F.col("level") - before).groupBy("metro", "date", "month").agg(
        F.count("step").alias("places"), F.avg("step").alias("step"), F.count("level").alias("priced")
    )
    metro, priced = Window.partitionBy("metro"), F.when(F.col("priced") > 0, F.col("month"))
    chained = months.withColumns({
        "growth": F.sum(F.coalesce("step", F.lit(0.0))).over(metro.orderBy("month")),
        "first": F.min(priced).over(metro),
        "last": F.max(priced).over(metro),
    })
    return chained.where("month BETWEEN first AND last").select(
        "metro", "date", "places", (100 * F.exp("growth")).alias("price_index")
    )
