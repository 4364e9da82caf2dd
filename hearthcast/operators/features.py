"""Point-in-time features and forward growth labels.

Offsets are calendar years, never row positions: a RANGE frame of exactly
``-3`` (or ``+h``) years on the annual series returns the price of that year
or null, so gaps are not bridged. The annual series has at most one row per
city and calendar year, which bounds every window partition by the length
of the calendar, whatever the data volume or key skew. All frames share one
partitioning and ordering, so Spark evaluates them in a single Window node
after one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.numbers import cagr

HORIZONS = (5, 10)
MOMENTUM_YEARS = 3


def _at_offset(offset: int):
    w = Window.partitionBy("city_norm").orderBy("year").rangeBetween(offset, offset)
    return F.max("price").over(w)


def annual_features(annual: DataFrame, horizons=HORIZONS, momentum_years: int = MOMENTUM_YEARS) -> DataFrame:
    """Annual rows with the trailing momentum and, per horizon, the future price."""
    cols = {"_past": _at_offset(-momentum_years)}
    for h in horizons:
        cols[f"_future_{h}"] = _at_offset(h)
    out = annual.withColumns(cols)
    return out.withColumn("price_momentum_3y", cagr("_past", "price", momentum_years))


def trailing_momentum(annual: DataFrame, momentum_years: int = MOMENTUM_YEARS) -> DataFrame:
    """Every (city_norm, year) of the annual series with its price level and trailing momentum."""
    out = annual_features(annual, horizons=(), momentum_years=momentum_years)
    return out.select("city_norm", "year", F.col("price").alias("price_level"), "price_momentum_3y")


def forward_labels(annual: DataFrame, horizons=HORIZONS) -> DataFrame:
    """One row per (city_norm, year, horizon) whose future price exists, with its realised growth."""
    feats = annual_features(annual, horizons)
    parts = [
        feats.filter(F.col(f"_future_{h}").isNotNull()).select(
            "city_norm",
            "year",
            F.lit(h).alias("horizon_years"),
            F.col("price").alias("start_price"),
            F.col(f"_future_{h}").alias("end_price"),
            cagr("price", f"_future_{h}", h).alias("cagr"),
        )
        for h in horizons
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_rows(features: DataFrame, h: int, require_label: bool = True) -> DataFrame:
    """The snapshot matrix of one horizon from ``annual_features`` output.

    A row exists where the price ``h`` years later exists (unless
    ``require_label`` is false); a non-positive price keeps the row with a
    null label.
    """
    rows = features.filter(F.col(f"_future_{h}").isNotNull()) if require_label else features
    return rows.select(
        "city_norm",
        F.col("year").alias("snapshot_year"),
        F.col("price").alias("price_level"),
        "price_momentum_3y",
        cagr("price", f"_future_{h}", h).alias(f"y_cagr_{h}y"),
    )


def snapshot_matrix(annual: DataFrame, h: int) -> DataFrame:
    """Columns: city_norm, snapshot_year, price_level, price_momentum_3y, y_cagr_{h}y."""
    return snapshot_rows(annual_features(annual, (h,)), h)


def label_column(h: int) -> str:
    return f"y_cagr_{h}y"


def stacked_matrices(matrices: dict[int, DataFrame]) -> DataFrame:
    """Both matrices as one table with ``horizon_years`` and a common ``label`` column."""
    parts = [
        m.select(
            F.lit(h).alias("horizon_years"),
            "city_norm",
            "snapshot_year",
            "price_level",
            "price_momentum_3y",
            F.col(label_column(h)).alias("label"),
        )
        for h, m in sorted(matrices.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_year_slice(stacked: DataFrame, year: int, city: str | None = None) -> DataFrame:
    """Rows of one snapshot year (and optionally one city, matched by its normalised key).

    The slice is taken after the features are computed on the full history,
    so filtering never changes a value.
    """
    from hearthcast.functions.keys import city_key

    out = stacked.filter(F.col("snapshot_year") == F.lit(year))
    if city is not None:
        out = out.filter(F.col("city_norm") == city_key(F.lit(city)))
    return out


def latest_known(rows: DataFrame, index: DataFrame, max_age: int = 3) -> DataFrame:
    """City-years of ``rows`` with the latest school index entry known by then, at most ``max_age`` years old.

    Each entry is offered to the years it may serve, so the lookup is an equality join however the
    years lie. An entry is taken whole; without one, its columns are null and the row stays.
    """
    values = ("edu_index", "staar_meets", "staar_masters", "enrollment")
    serves = F.explode(F.sequence("year", F.col("year") + max_age))
    offered = index.select("city_norm", F.struct(F.col("year").alias("index_year"), *values).alias("entry"), serves.alias("year"))
    latest = offered.groupBy("city_norm", "year").agg(F.max_by("entry", "entry.index_year").alias("entry"))
    age = F.col("year") - F.col("entry.index_year")
    return rows.select("city_norm", "year").join(latest, ["city_norm", "year"], "left").select(
        "city_norm", "year", "entry.index_year", age.alias("age_years"), *(f"entry.{v}" for v in values)
    )


def join_covariates(stacked: DataFrame, index: DataFrame) -> DataFrame:
    """Stacked matrix rows with the school index joined on (city_norm, snapshot_year = year).

    A left join: rows without an index entry stay with null school columns.
    The index has one row per key, so no matrix row is repeated.
    """
    idx = index.withColumnRenamed("year", "snapshot_year")
    return stacked.join(idx, ["city_norm", "snapshot_year"], "left").select(
        "horizon_years", "city_norm", "snapshot_year", "price_level", "price_momentum_3y",
        "edu_index", "staar_meets", "staar_masters", "enrollment", "label",
    )
