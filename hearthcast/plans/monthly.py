"""The monthly update: new value releases go into the stored panel, and everything behind it follows.

Panel, annual prices and both snapshot matrices are stored by year (see
``sources.partitions``). A release changes months of a few years, so only those years
of the panel are read and written, then the annual prices of those years, then
the matrix years whose price, momentum or label looks at one of them. Releases once applied
stay applied, as published values do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators import features, model, panel, revisions, scoring
from hearthcast.plans import inputs, training
from hearthcast.session import checkpoint_dir
from hearthcast.sources.partitions import PartitionedStage

VALUES = ["RegionID", "date", "zhvi", "city_norm", "year"]


class StoredPanel:
    """The stored tables of one store that value releases are merged into."""

    def __init__(self, store):
        self.panel = PartitionedStage(store, "current/panel", "year")
        self.annual = PartitionedStage(store, "current/annual", "year")
        self.unknown = PartitionedStage(store, "current/unknown_releases", "year")
        self.forecasts = PartitionedStage(store, "current/forecasts", "horizon_years")
        self.matrices = {h: PartitionedStage(store, f"current/matrix_{h}y", "snapshot_year") for h in features.HORIZONS}

    def merge(self, feed: DataFrame) -> dict[str, list[int]]:
        """Merge ``feed`` into the panel and return the years written per table.

        Releases of unknown places go to their own table. The same releases again write nothing.
        """
        checkpoint_dir(feed.sparkSession)
        year = F.substring("date", 1, 4).cast("int")
        published = [r[0] for r in feed.select(year).distinct().collect() if r[0]]  # calendar years
        changes = revisions.changed_values(self.panel.read(published), feed).checkpoint()
        years = [r[0] for r in changes.select("year").distinct().collect()]
        written = {"panel": []}
        if years:
            written["panel"] = self.panel.update(revisions.with_changes(self.panel.read(years), changes), "RegionID")
        # A panel keeps empty months, so any year lists all its places.
        places = self.panel.read([max(self.panel.versions(), default=0)])
        unknown = revisions.unknown_place_revisions(places, feed).dropDuplicates(revisions.RELEASE)
        written["unknown_releases"] = self.unknown.update(unknown.withColumn("year", year), "RegionID")
        return written

    def follow(self) -> dict[str, list[int]]:
        """Bring annual prices and matrices up to date with the panel, and return the years written per table."""
        sources = self.panel.versions()
        stale = self.annual.stale(sources)
        written = {"annual": []}
        if stale:
            prices = panel.annual_last(self.panel.read(stale))
            written["annual"] = self.annual.update(prices, "city_norm", {y: sources[y] for y in stale})
        prices = self.annual.versions()
        for h, matrix in self.matrices.items():
            looked_at = {y: [y, y - features.MOMENTUM_YEARS, y + h] for y in prices}
            made_from = {y: "|".join(str(prices.get(x)) for x in seen) for y, seen in looked_at.items()}
            stale = matrix.stale(made_from)
            written[f"matrix_{h}y"] = []
            if stale:
                rows = self.annual.read(sorted({x for y in stale for x in looked_at[y]}))
                found = features.snapshot_matrix(rows, h).where(F.col("snapshot_year").isin(stale))
                written[f"matrix_{h}y"] = matrix.update(found, "city_norm", {y: made_from[y] for y in stale})
        return written


def stored_panel(spark: SparkSession, data_dir: str) -> StoredPanel:
    """The stored tables of a data folder, made from its home values alone when they are first needed."""
    tables = StoredPanel(inputs.store(spark, data_dir))
    if not tables.panel.exists():
        tables.panel.update(inputs.stored_city_panel(spark, data_dir).select(*VALUES), "RegionID")
    return tables


def _positions(annual: DataFrame, scorers: dict[int, scoring.Scorer], year: int, name: str) -> DataFrame:
    """Forecasts of all cities from ``year`` with their place among their horizon's, columns starting with ``name``."""
    rows = features.trailing_momentum(annual).where(F.col("year") == year).withColumnRenamed("year", "snapshot_year")
    scored = [s(rows.withColumn("horizon_years", F.lit(h))) for h, s in scorers.items()]
    ranked = scoring.all_positions(scored[0].unionByName(scored[1]))
    return ranked.select(
        "horizon_years", "city_norm",
        F.col("price_level").alias(f"{name}_price_level"), F.col("price_momentum_3y").alias(f"{name}_momentum_3y"),
        F.col("predicted_cagr").alias(f"{name}_predicted_cagr"), F.col("position").cast("int").alias(f"{name}_position"),
    )


def forecast_moves(old_annual: DataFrame, new_annual: DataFrame, scorers: dict[int, scoring.Scorer], year: int) -> DataFrame:
    """Each city's forecast and position from the old and from the new prices; null where a city has none."""
    old, new = _positions(old_annual, scorers, year, "old"), _positions(new_annual, scorers, year, "new")
    parts = ("price_level", "momentum_3y", "predicted_cagr", "position")
    return old.join(new, ["horizon_years", "city_norm"], "full_outer").select(
        "horizon_years", "city_norm", *(f"{age}_{part}" for part in parts for age in ("old", "new"))
    )


def monthly_forecast_update(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Merge the value releases, rewrite what they change, and show how each city's forecast and position moved.

    ``year`` is the year forecast from, the latest one by default. The stored models are used as they are.
    """
    tables = stored_panel(spark, data_dir)
    tables.merge(inputs.table(spark, data_dir, "value_revisions"))
    tables.follow()
    versions = tables.annual.versions()
    year = year or max(versions, default=0)
    needed = [year, year - features.MOMENTUM_YEARS]
    scorers = training.model_scorers(spark, data_dir)
    store = inputs.store(spark, data_dir)
    models = {h: store.current(model.model_stage(training.PRICE_MODEL, h, model.BoostParams())) for h in scorers}
    made_from = {h: f"{year}|{'|'.join(str(versions.get(y)) for y in needed)}|{m}" for h, m in models.items()}
    if tables.forecasts.stale(made_from):
        before = inputs.annual(spark, data_dir).where(F.col("year").isin(needed))
        moves = forecast_moves(before, tables.annual.read(needed), scorers, year).checkpoint()
        tables.forecasts.update(moves, "city_norm", made_from)
    return tables.forecasts.read()
