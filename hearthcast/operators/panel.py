"""Wide-to-long panel, the annual price series and per-city histories.

The melt is a row-local ``Expand`` with no shuffle; empty months stay as
rows. The annual series keeps, per normalised city and year, the price of the
latest observed month; places sharing a normalised name merge, the larger
``RegionID`` winning a tie on the same month. Because ``max_by`` combines
map-side, the shuffle carries at most one row per city, year and input
partition, not one per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key
from hearthcast.functions.numbers import nan_to_null
from hearthcast.sources.wide import month_columns, quote

PANEL_COLUMNS = ["RegionID", "RegionName", "State", "Metro", "date", "year", "zhvi", "city_norm"]


def melt_months(wide: DataFrame, id_columns: list[str], keep_nan: bool = False) -> DataFrame:
    """One row per input row and month column: ids, ``date`` (the label) and ``value``."""
    months = month_columns(wide.columns)
    # One stack() generator written as SQL text: a row-local expansion, no shuffle.
    pairs = ", ".join(f"'{m.label}', CAST({quote(m.name)} AS double)" for m in months)
    long = wide.selectExpr(*[quote(c) for c in id_columns], f"stack({len(months)}, {pairs}) AS (date, value)")
    if not keep_nan:
        long = long.withColumn("value", nan_to_null("value"))
    return long


def build_panel(eligible: DataFrame) -> DataFrame:
    """The long city-month panel of eligible places.

    Columns: RegionID, RegionName, State, Metro, date, year, zhvi, city_norm.
    NaN cells become null; zero and negative values stay.
    """
    ids = ["RegionID", "RegionName", "State", "Metro", "city_norm"]
    # The key is made once per place, not once per month.
    long = melt_months(eligible.withColumn("city_norm", city_key("RegionName")), ids)
    return long.select(
        "RegionID",
        "RegionName",
        "State",
        "Metro",
        "date",
        F.substring("date", 1, 4).cast("int").alias("year"),
        F.col("value").alias("zhvi"),
        "city_norm",
    )


def price_cell_quarantine(eligible: DataFrame) -> DataFrame:
    """Cells of eligible places that are NaN or not positive, which cannot enter a growth rate."""
    long = melt_months(eligible.select("RegionID", *[m.name for m in month_columns(eligible.columns)]), ["RegionID"], keep_nan=True)
    bad = long.filter(F.isnan("value") | (F.col("value") <= 0))
    return bad.select(
        "RegionID",
        "date",
        nan_to_null("value").alias("value"),
        F.when(F.isnan("value"), "nan").otherwise("non_positive").alias("reason"),
    )


def annual_last(panel: DataFrame) -> DataFrame:
    """Per (city_norm, year): the price of the latest observed month of that year.

    Rows with a null value or an empty key are dropped first; a partial year
    counts. Columns: city_norm, year, price, last_date, source_region.
    """
    observed = panel.filter(F.col("zhvi").isNotNull() & (F.col("city_norm") != ""))
    order = F.struct("date", "RegionID")
    best = F.max_by(F.struct(F.col("zhvi").alias("price"), F.col("date").alias("last_date"),
                             F.col("RegionID").alias("source_region")), order)
    return (
        observed.groupBy("city_norm", "year")
        .agg(best.alias("_b"))
        .select("city_norm", "year", "_b.price", "_b.last_date", "_b.source_region")
    )


def annual_from_wide(eligible: DataFrame) -> DataFrame:
    """The annual series straight from wide rows, without melting every month.

    For each place and year, the latest month holding a number that is not
    NaN is found inside the row (a ``coalesce`` over that year's months, latest
    first), so each place contributes one row per year instead of one per
    month. Places sharing a normalised name then merge exactly as in
    ``annual_last``: the latest date wins, then the larger ``RegionID``.
    Identical repeated rows cannot change the result.
    """
    by_year: dict[int, list] = {}
    for m in month_columns(eligible.columns):
        by_year.setdefault(m.year, []).append(m)
    parts = []
    for year, months in sorted(by_year.items()):
        latest_first = sorted(months, key=lambda m: m.label, reverse=True)
        valid = [f"({quote(m.name)} IS NOT NULL AND NOT isnan({quote(m.name)}))" for m in latest_first]
        value = "CASE " + " ".join(f"WHEN {v} THEN {quote(m.name)}" for v, m in zip(valid, latest_first)) + " END"
        label = "CASE " + " ".join(f"WHEN {v} THEN '{m.label}'" for v, m in zip(valid, latest_first)) + " END"
        parts.append(f"{year}, CAST({value} AS double), {label}")
    stack = f"stack({len(parts)}, {', '.join(parts)}) AS (year, price, last_date)"
    keyed = eligible.withColumn("city_norm", city_key("RegionName"))  # once per place, not once per year
    rows = keyed.selectExpr("RegionID", "city_norm", stack).filter(F.col("price").isNotNull() & (F.col("city_norm") != ""))
    best = F.max_by(F.struct("price", "last_date", F.col("RegionID").alias("source_region")), F.struct("last_date", "RegionID"))
    return (
        rows.groupBy("city_norm", F.col("year").cast("int").alias("year"))
        .agg(best.alias("_b"))
        .select("city_norm", "year", "_b.price", "_b.last_date", "_b.source_region")
    )


def history_series(annual: DataFrame) -> DataFrame:
    """Per city, parallel arrays of its years and prices in ascending year order.

    A city has at most one row per calendar year, so the arrays are bounded
    by the length of the calendar, not by the data volume.
    """
    pairs = F.sort_array(F.collect_list(F.struct("year", "price")))
    return (
        annual.groupBy("city_norm")
        .agg(pairs.alias("_p"))
        .select("city_norm", F.col("_p.year").alias("years"), F.col("_p.price").alias("prices"))
    )


def city_name_collisions(eligible: DataFrame) -> DataFrame:
    """Normalised keys shared by two or more eligible places."""
    places = eligible.select("RegionID", "RegionName").withColumn("city_norm", city_key("RegionName"))
    return (
        places.groupBy("city_norm")
        .agg(
            F.count_distinct("RegionID").alias("places"),
            F.array_sort(F.collect_set("RegionID")).alias("region_ids"),
            F.array_sort(F.collect_set("RegionName")).alias("raw_names"),
        )
        .filter(F.col("places") >= 2)
    )
