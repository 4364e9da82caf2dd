"""Map layers, coordinate lookup and answer formats.

Top-k selection and the heat scale come before the coordinate join, as on
the map: an unmapped city still takes a place and can set the scale. The
coordinate table grows with the data, so it is joined by key and left to
adaptive execution to broadcast when it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key, geo_key
from hearthcast.functions.symbols import (
    band_color,
    band_label,
    growth_band,
    growth_stop,
    marker_radius,
    percent_text,
    stop_color,
    whole_number_text,
)

HEAT_FLOOR = 0.12
BOUNDS_PAD = 0.2


def heat_intensity(largest: Column, floor: float = HEAT_FLOOR) -> Column:
    """``min(1, max(0, x / M))`` with ``M = max(floor, largest)`` of the ranking; null growth ``x`` counts as 0."""
    x = F.coalesce(F.col("predicted_cagr"), F.lit(0.0))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), x / F.greatest(F.lit(floor), largest)))


def with_symbols(df: DataFrame, rate: str = "predicted_cagr") -> DataFrame:
    band = growth_band(rate)
    return df.withColumns(
        {
            "band": band,
            "band_color": band_color(band),
            "band_label": band_label(band),
            "stop": growth_stop(rate),
            "stop_color": stop_color(rate),
            "radius": marker_radius(rate),
        }
    )


def attach_coordinates(df: DataFrame, points: DataFrame, name_col: str) -> DataFrame:
    """Rows whose ``geo_key(name_col)`` has coordinates, one row per matching point."""
    keyed = df.withColumn("geo_key", geo_key(name_col))
    return keyed.join(points.select("geo_key", "lat", "lon"), "geo_key", "inner")


def map_layer(ranked: DataFrame, points: DataFrame, by: list[str]) -> DataFrame:
    """Plottable points of short rankings: heat intensity, symbols and coordinates.

    The largest growth comes from a window over the partitioning that the ranking has already.
    """
    heated = ranked.withColumn("intensity", heat_intensity(F.max("predicted_cagr").over(Window.partitionBy(*by))))
    return with_symbols(attach_coordinates(heated, points, "city"))


def bounds(layer: DataFrame, by: list[str], pad: float = BOUNDS_PAD) -> DataFrame:
    """Padded extent of each layer's points; no row for a layer without points."""
    agg = layer.groupBy(*by).agg(
        F.min("lat").alias("_a"), F.max("lat").alias("_b"), F.min("lon").alias("_c"), F.max("lon").alias("_d"),
        F.count(F.lit(1)).alias("points"),
    )
    p = F.lit(pad)
    return agg.select(
        *by,
        (F.col("_a") - p * (F.col("_b") - F.col("_a"))).alias("lat_min"),
        (F.col("_b") + p * (F.col("_b") - F.col("_a"))).alias("lat_max"),
        (F.col("_c") - p * (F.col("_d") - F.col("_c"))).alias("lon_min"),
        (F.col("_d") + p * (F.col("_d") - F.col("_c"))).alias("lon_max"),
        "points",
    )


def key_matches(raw: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct raw texts (column ``raw``) with their geo key and whether it has coordinates."""
    keys = points.select("geo_key").distinct().withColumn("matched", F.lit(True))
    keyed = raw.distinct().withColumn("key", geo_key("raw"))
    return keyed.join(keys, keyed["key"] == keys["geo_key"], "left").select(
        "raw", "key", F.coalesce("matched", F.lit(False)).alias("matched")
    )


def normalizer_disagreement(eligible: DataFrame, points: DataFrame) -> DataFrame:
    """Eligible places whose geo key differs between their matching key and their raw name."""
    places = eligible.select("RegionID", "RegionName").dropDuplicates(["RegionID"]).select(
        "RegionID", "RegionName", geo_key(city_key("RegionName")).alias("map_key"), geo_key("RegionName").alias("raw_key")
    ).filter(F.col("map_key") != F.col("raw_key"))
    keys = points.select("geo_key").distinct()
    by_raw = keys.select(F.col("geo_key").alias("raw_key"), F.lit(True).alias("in_lookup_by_raw"))
    by_norm = keys.select(F.col("geo_key").alias("map_key"), F.lit(True).alias("in_lookup_by_norm"))
    out = places.join(by_raw, "raw_key", "left").join(by_norm, "map_key", "left")
    return out.select(
        "RegionID",
        "RegionName",
        "map_key",
        "raw_key",
        F.coalesce("in_lookup_by_raw", F.lit(False)).alias("in_lookup_by_raw"),
        F.coalesce("in_lookup_by_norm", F.lit(False)).alias("in_lookup_by_norm"),
    )


def unmapped_cities(stacked: DataFrame, points: DataFrame) -> DataFrame:
    """Matrix cities whose geo key has no coordinates, with their row counts per horizon."""
    counts = stacked.groupBy("city_norm").agg(
        F.count_if(F.col("horizon_years") == 5).alias("rows_5y"),
        F.count_if(F.col("horizon_years") == 10).alias("rows_10y"),
    ).withColumn("map_key", geo_key("city_norm"))
    keys = points.select(F.col("geo_key").alias("map_key")).distinct()
    return counts.join(keys, "map_key", "left_anti").select("city_norm", "map_key", "rows_5y", "rows_10y")


def search_coordinates(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Coordinates for each single-city request's raw name, one row per matching point."""
    req = requests.filter(F.col("kind") == "predict").select("request_id", geo_key("city").alias("geo_key"))
    return req.join(points.select("geo_key", "lat", "lon"), "geo_key", "inner").select("request_id", "geo_key", "lat", "lon")


def map_cells(scored: DataFrame, points: DataFrame, zooms: range = range(6, 11)) -> DataFrame:
    """Markers per web-map tile at each zoom: how many, their mean place and growth, and the city that grows most.

    Markers are counted into the tiles of the deepest zoom once; a tile of any other zoom sums up the tiles inside it.
    Cities without a point are left out, as are points that web maps can't show.
    """
    deepest = max(zooms)
    n, pi = 2**deepest, math.pi
    shown = points.where("abs(lat) <= 85 AND lon >= -180 AND lon < 180 AND NOT isnan(lat) AND NOT isnan(lon)")
    tile_y = (1 - F.asinh(F.tan(F.radians("lat"))) / pi) / 2
    tiles = shown.select(
        F.col("geo_key").alias("city_norm"), "lat", "lon",
        F.floor(n * (F.col("lon") + 180) / 360).cast("int").alias("x"), F.floor(n * tile_y).cast("int").alias("y"),
    )
    keys = ["horizon_years", F.col("snapshot_year").alias("year"), "x", "y"]
    first = F.min(F.struct((-F.col("predicted_cagr")).alias("falling"), "city_norm")).alias("top")
    sums = [F.sum(c).alias(c) for c in ("lat", "lon", "predicted_cagr")]
    cells = scored.join(tiles, "city_norm").groupBy(*keys).agg(F.count(F.lit(1)).alias("markers"), *sums, first)
    zoom = F.explode(F.array(*(F.lit(z) for z in zooms)))
    levels = cells.withColumn("zoom", zoom).withColumns({c: F.expr(f"shiftright({c}, {deepest} - zoom)") for c in ("x", "y")})
    merged = levels.groupBy("horizon_years", "year", "zoom", "x", "y").agg(F.sum("markers").alias("markers"), *sums, F.min("top").alias("top"))
    return merged.select(
        "horizon_years", "year", "zoom", "x", "y", "markers",
        *((F.col(c) / F.col("markers")).alias(name) for c, name in (("lat", "lat"), ("lon", "lon"), ("predicted_cagr", "mean_cagr"))),
        F.col("top.city_norm").alias("top_city"),
    )


def report_rows(ranked: DataFrame) -> DataFrame:
    """Ranking answers as the report table shows them."""
    return ranked.select(
        "request_id",
        "position",
        "city",
        percent_text("predicted_cagr").alias("growth_pct"),
        whole_number_text("price_level").alias("price_text"),
        percent_text("price_momentum_3y").alias("momentum_text"),
    )


def prediction_records(ranked: DataFrame) -> DataFrame:
    """Ranking answers as JSON records with a nested feature object; a missing feature is JSON null."""
    record = F.struct(
        "city",
        "year",
        "horizon_years",
        "predicted_cagr",
        F.struct("price_level", "price_momentum_3y").alias("features"),
    )
    return ranked.select("request_id", "position", F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))


def band_rows(ranked: DataFrame) -> DataFrame:
    """Colour band, gradient stop and marker radius of every ranked prediction."""
    return with_symbols(ranked).select(
        "request_id", "position", "band", "band_color", "band_label", "stop", "stop_color", "radius"
    )


def per_request_intensity(ranked: DataFrame) -> DataFrame:
    """Heat intensity of rankings of any length, so their largest growth comes from an aggregate, not a window."""
    top = ranked.groupBy("request_id").agg(F.max("predicted_cagr").alias("_top"))
    return ranked.join(top, "request_id").select("request_id", "position", heat_intensity(F.col("_top")).alias("intensity"))


def top_rows_for_layer(scored: DataFrame, top: int, year: int | None) -> DataFrame:
    """Ranked rows for the map: per horizon (and year), the first ``top`` cities."""
    rows = scored if year is None else scored.filter(F.col("snapshot_year") == F.lit(year))
    w = Window.partitionBy("horizon_years", "snapshot_year").orderBy(
        F.col("predicted_cagr").desc_nulls_last(), F.col("city_norm").asc()
    )
    return (
        rows.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= F.lit(top))
        .select(
            "horizon_years",
            F.col("snapshot_year").alias("year"),
            F.col("position").cast("int").alias("position"),
            F.col("city_norm").alias("city"),
            "predicted_cagr",
        )
    )
