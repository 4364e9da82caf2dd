"""Named input tables of a data folder, and the shared derived stages.

Every job takes the folder holding the input tables as an argument. The
helpers here build the common chain: wide table, eligible
places, panel, annual series and matrices. Eligible places, annual series
and matrices are stored once per state of the input files, so that jobs on
them don't read the raw wide table again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators import eligibility, features, panel
from hearthcast.sources.wide import read_wide_parquet


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_wide_parquet(spark, f"{data_dir.rstrip('/')}/home_values.parquet")


def _stored(spark: SparkSession, data_dir: str, stage: str, rows: Callable[[], DataFrame],
            schema: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """A stage of these home values: the first job that needs it writes it, all later ones read it."""
    found = store(spark, data_dir)
    if not found.exists(stage):
        found.write(stage, rows(), partition_by)
    return found.read(stage, schema=schema)


def published(spark: SparkSession, data_dir: str, stage: str, rows: DataFrame, tables: tuple[str, ...] = ("home_values",),
              partition_by: list[str] | None = None) -> DataFrame:
    """The stored result of a job, written first if it isn't there for this state of its input ``tables``."""
    found = store(spark, data_dir, tables)
    if not found.exists(stage):
        found.write(stage, rows, partition_by)
    return found.read(stage, schema=rows.schema).select(*rows.columns)


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "eligible_wide", lambda: eligibility.eligible_places(wide(spark, data_dir)))


def city_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.build_panel(eligible(spark, data_dir))


def stored_city_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as a stored table, for jobs that read it more than once."""
    return published(spark, data_dir, "panel", city_panel(spark, data_dir).select(*panel.PANEL_COLUMNS))


def annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "annual", lambda: panel.annual_from_wide(eligible(spark, data_dir)))


def matrix(spark: SparkSession, data_dir: str, h: int) -> DataFrame:
    label = features.label_column(h)
    columns = ["city_norm", "snapshot_year", "price_level", "price_momentum_3y", label]
    schema = f"city_norm string, snapshot_year int, price_level double, price_momentum_3y double, {label} double"
    rows = _stored(
        spark, data_dir, f"matrix_{h}y", lambda: features.snapshot_matrix(annual(spark, data_dir), h),
        schema, ["snapshot_year"],
    )
    return rows.select(*columns)


def matrices(spark: SparkSession, data_dir: str, horizons=features.HORIZONS) -> dict[int, DataFrame]:
    return {h: matrix(spark, data_dir, h) for h in horizons}


def stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stacked_matrices(matrices(spark, data_dir))


def calendar_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar years spanned by the month columns of the wide table."""
    from hearthcast.sources.wide import month_columns

    years = sorted({m.year for m in month_columns(wide(spark, data_dir).columns)})
    return spark.range(years[0], years[-1] + 1).select(F.col("id").cast("int").alias("year"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with one row per request id (the earliest delivery)."""
    from hearthcast.operators.scoring import dedupe_requests

    return dedupe_requests(table(spark, data_dir, "forecast_requests"))


def stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both matrices stacked and scored by the closed-form stand-in scorer."""
    from hearthcast.operators.scoring import score_stacked, stand_in_scorer

    return score_stacked(stacked(spark, data_dir), {h: stand_in_scorer for h in features.HORIZONS})


def scored_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``stand_in_scored``, stored in buckets by horizon, city and year."""
    from hearthcast.sources.buckets import read_buckets, write_buckets

    keys = ["horizon_years", "city_norm", "snapshot_year"]
    columns = (
        "horizon_years int, city_norm string, snapshot_year int, price_level double, price_momentum_3y double, predicted_cagr double"
    )
    found = store(spark, data_dir)
    if not found.exists("scored_by_city"):
        rows = stand_in_scored(spark, data_dir).select(*(c.split()[0] for c in columns.split(", ")))
        write_buckets(found, "scored_by_city", rows, keys)
    return read_buckets(found, "scored_by_city", columns, keys)


def _files(spark: SparkSession, path: str) -> str:
    """A fingerprint of the names, lengths and modification times of a table's files, none of which is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}:{found[1]}"


def store(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("home_values",)):
    """Stage store of these input tables: stages and models fitted on them live here.

    The folder name is derived from the input path and the files of every
    table in ``tables``, so that a change to any of them gets a new store.
    """
    from hearthcast.session import input_tag, store_root
    from hearthcast.sources.stages import StageStore

    root = data_dir.rstrip("/")
    stamps = [f"{t}={_files(spark, f'{root}/{t}.parquet')}" for t in tables]
    return StageStore(spark, f"{store_root(spark)}/{input_tag(root, *stamps)}")


def refreshed_store(spark: SparkSession, data_dir: str):
    """Stage store of the last full refresh of this folder; it stays as it is until the next refresh."""
    from hearthcast.session import input_tag, store_root
    from hearthcast.sources.stages import StageStore

    return StageStore(spark, f"{store_root(spark)}/refreshed-{input_tag(data_dir.rstrip('/'))}")
