"""Published and revised monthly values.

The feed carries several releases of each (place, month); copies of one
release are identical. Every operator here first clusters the feed by
(RegionID, date) with one shuffle; de-duplicating releases and reducing to
one row per key then run inside that partitioning without another exchange.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.operators import features, panel as panel_ops

KEY = ["RegionID", "date"]
RELEASE = ["RegionID", "date", "released_at"]
ALLOWED_LATENESS_DAYS = 7
MICROS_PER_SECOND = 1_000_000


def releases(feed: DataFrame) -> DataFrame:
    """Distinct releases, clustered by (RegionID, date)."""
    return feed.repartition(*KEY).dropDuplicates(RELEASE)


def latest_values(feed: DataFrame) -> DataFrame:
    """Per (RegionID, date): the value of the latest release (null when withdrawn) and the number of releases."""
    latest = F.max_by(F.struct("zhvi", "released_at"), "released_at")
    return (
        releases(feed)
        .groupBy(*KEY)
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("versions"))
        .select(*KEY, F.col("_l.zhvi").alias("zhvi"), F.col("_l.released_at").alias("released_at"), "versions")
    )


def values_as_of(feed: DataFrame, as_of: str) -> DataFrame:
    """The values as known at ``as_of`` (UTC): only releases ingested by then count."""
    instant = datetime.fromisoformat(as_of)
    instant = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    micros = (instant - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    known = feed.filter(F.unix_micros("ingested_at") <= F.lit(micros))
    return latest_values(known).select(*KEY, "zhvi", "released_at")


def revision_sizes(feed: DataFrame) -> DataFrame:
    """How far each value moved between its first and its final release."""
    first = F.min_by(F.struct("zhvi"), "released_at")
    final = F.max_by(F.struct("zhvi"), "released_at")
    agg = releases(feed).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"), first.alias("_f"), final.alias("_l")
    )
    f, l = F.col("_f.zhvi"), F.col("_l.zhvi")
    return agg.select(
        *KEY,
        "versions",
        f.alias("first_zhvi"),
        l.alias("final_zhvi"),
        F.when(f.isNotNull() & l.isNotNull() & (f != 0), (l - f) / f).alias("rel_change"),
        l.isNull().alias("withdrawn"),
    )


def late_revision_audit(feed: DataFrame, allowed_lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """Per month label: delivered rows, distinct releases, late releases, largest delay and keys a late-dropping stream would get wrong."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("released_at")
    limit = F.lit(allowed_lateness_days * 86400 * MICROS_PER_SECOND)
    per_release = feed.repartition(*KEY).groupBy(*RELEASE).agg(
        F.count(F.lit(1)).alias("copies"), F.max(delay).alias("delay")
    ).withColumn("late", F.col("delay") > limit)
    per_key = per_release.groupBy(*KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if("late").alias("late_rows"),
        F.max("delay").alias("delay"),
        F.max_by("late", "released_at").alias("lost"),
    )
    per_date = per_key.groupBy("date").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.max("delay").alias("_delay"),
        F.count_if("lost").alias("lost_keys"),
    )
    return per_date.select(
        "date",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.floor(F.col("_delay") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
        F.col("lost_keys").cast("bigint").alias("lost_keys"),
    )


def lateness_by_release_week(feed: DataFrame, allowed_lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """Releases per UTC week (by its Monday), exact delay percentiles, the largest delay and the late releases.

    Releases are first counted per week and whole second of delay, so the
    window that finds the percentiles holds a row per second that occurs, not
    one per release. A release is late beyond the allowed days, to the microsecond.
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("released_at")
    per_release = feed.groupBy(*RELEASE).agg(F.max(delay).alias("delay")).filter(F.col("released_at").isNotNull())
    day = F.floor(F.unix_seconds("released_at") / F.lit(86400)).cast("int")
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    per_second = per_release.groupBy(
        monday.alias("week_start"), F.floor(F.col("delay") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("seconds")
    ).agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_if(F.col("delay") > F.lit(allowed_lateness_days * 86400 * MICROS_PER_SECOND)).alias("late"),
    )
    week = Window.partitionBy("week_start")
    known = F.when(F.col("seconds").isNotNull(), F.col("releases"))
    counted = per_second.withColumns({
        "reached": F.sum(known).over(week.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "total": F.sum(known).over(week),
    })
    return counted.groupBy("week_start").agg(
        F.sum("releases").alias("releases"),
        *[
            F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("seconds"))).alias(f"p{p}_seconds")
            for p in (50, 90, 99)
        ],
        F.max("seconds").alias("max_seconds"),
        F.sum("late").alias("late_releases"),
    )


def upsert_panel(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Panel rows with the latest release of their (RegionID, date) applied.

    A withdrawn latest release gives null. Releases of places or months not
    in the panel are ignored; the row count does not change, and applying
    the same feed again changes nothing.
    """
    latest = latest_values(feed).select(*KEY, F.col("zhvi").alias("_new"), F.lit(True).alias("_hit"))
    joined = panel.join(latest, KEY, "left")
    return joined.withColumn("zhvi", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("zhvi"))).drop("_new", "_hit")


def changed_values(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """``RegionID``, ``date``, ``year`` and new ``zhvi`` of panel months whose latest release has another value."""
    latest = latest_values(feed).select(*KEY, F.col("zhvi").alias("_new"))
    joined = panel.select(*KEY, "year", "zhvi").join(latest, KEY)
    changed = joined.where(~F.col("zhvi").eqNullSafe(F.col("_new")))
    return changed.select(*KEY, "year", F.col("_new").alias("zhvi")).distinct()


def with_changes(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """``panel`` with the values of ``changed_values`` in place; columns and row count stay."""
    new = changes.select(*KEY, F.col("zhvi").alias("_new"), F.lit(True).alias("_hit"))
    value = F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("zhvi"))
    return panel.join(new, KEY, "left").withColumn("zhvi", value).select(*panel.columns)


def unknown_place_revisions(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Releases whose place id is not in the panel."""
    places = panel.select("RegionID").distinct()
    return feed.join(places, "RegionID", "left_anti")


def matrices_from_panel(panel: DataFrame, horizons=features.HORIZONS) -> dict[int, DataFrame]:
    feats = features.annual_features(panel_ops.annual_last(panel), horizons)
    return {h: features.snapshot_rows(feats, h) for h in horizons}


def matrix_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of stacked matrices added, removed or changed (nulls equal nulls)."""
    key = ["horizon_years", "city_norm", "snapshot_year"]
    o = old.select(*key, *[F.col(c).alias(f"old_{c}") for c in ("price_level", "price_momentum_3y", "label")], F.lit(True).alias("_o"))
    n = new.select(*key, *[F.col(c).alias(f"new_{c}") for c in ("price_level", "price_momentum_3y", "label")], F.lit(True).alias("_n"))
    j = o.join(n, key, "full_outer")
    same = (
        F.col("old_price_level").eqNullSafe(F.col("new_price_level"))
        & F.col("old_price_momentum_3y").eqNullSafe(F.col("new_price_momentum_3y"))
        & F.col("old_label").eqNullSafe(F.col("new_label"))
    )
    change = F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed").when(~same, "updated")
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *key,
        "change",
        "old_label",
        "new_label",
        "new_price_level",
        F.col("new_price_momentum_3y").alias("new_momentum_3y"),
    )
