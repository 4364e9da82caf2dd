"""Jobs that write stages to a stage store.

Each stage is written as a new version and switched to atomically (see
``sources.stages``), so re-running a job replaces every stage it writes and
a run stopped part-way leaves the previous versions in use. Later stages
read the stored earlier ones, so each stored stage equals what its own job
returns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators import education, eligibility, features, mapping, model, panel, revisions, scoring
from hearthcast.session import checkpoint_dir
from hearthcast.sources.stages import StageStore

log = logging.getLogger(__name__)

MATRIX_COLUMNS = ["city_norm", "snapshot_year", "price_level", "price_momentum_3y"]


def read_matrix(store: StageStore, h: int) -> DataFrame:
    """A stored matrix with its columns in table order (the partition column comes last on read)."""
    return store.read(f"matrix_{h}y").select(*MATRIX_COLUMNS, features.label_column(h))


def _report(spark: SparkSession, store: StageStore, counts: dict[str, int]) -> None:
    for stage, rows in counts.items():
        log.info("stage %s: %d rows", stage, rows)
    store.write("run_report", spark.createDataFrame(sorted(counts.items()), "stage string, rows bigint"))


def write_matrices(store: StageStore, panel_rows: DataFrame, horizons=features.HORIZONS) -> dict[str, int]:
    """Write one matrix per horizon, partitioned by snapshot year, from a panel."""
    return write_annual_matrices(store, panel.annual_last(panel_rows), horizons)


def write_annual_matrices(store: StageStore, annual: DataFrame, horizons=features.HORIZONS) -> dict[str, int]:
    """Write the same matrices from the annual series, which is computed once for all horizons."""
    checkpoint_dir(store.spark)
    feats = features.annual_features(annual.checkpoint(), horizons)
    return {
        f"matrix_{h}y": store.write(f"matrix_{h}y", features.snapshot_rows(feats, h), partition_by=["snapshot_year"])
        for h in horizons
    }


def prices_to_models(spark: SparkSession, wide: DataFrame, store: StageStore,
                     params: model.BoostParams | None = None) -> DataFrame:
    """Raw wide table -> eligible table -> panel -> matrices -> models -> metrics summary.

    Writes the stages ``eligible_wide`` (all input columns), ``panel``,
    ``matrix_5y`` and ``matrix_10y`` (partitioned by snapshot year), one model
    per horizon, ``metrics`` and a ``run_report`` of row counts.
    """
    from hearthcast.plans.training import PRICE_MODEL, train_all

    counts = {}
    eligible = eligibility.eligible_places(wide).select(*wide.columns)
    counts["eligible_wide"] = store.write("eligible_wide", eligible)
    counts["panel"] = store.write("panel", panel.build_panel(store.read("eligible_wide")))
    # One row per place and year instead of one per month; the panel gives the same series.
    counts.update(write_annual_matrices(store, panel.annual_from_wide(store.read("eligible_wide"))))
    matrices = {h: read_matrix(store, h) for h in features.HORIZONS}
    metrics = train_all(spark, matrices, store, PRICE_MODEL, params, reuse=False)
    counts["metrics"] = store.write("metrics", metrics)
    _report(spark, store, counts)
    return store.read("metrics")


def education_refresh(spark: SparkSession, frames: dict[str, DataFrame], store: StageStore) -> DataFrame:
    """Write the school index and, beside it, the rows it could not use."""
    rows = education.standardized_rows(frames)
    counts = {
        "education_index": store.write("education_index", education.education_index(rows)),
        "education_quarantine": store.write("education_quarantine", education.quarantine(rows)),
    }
    _report(spark, store, counts)
    return store.read("education_index")


def price_quarantine_refresh(spark: SparkSession, wide: DataFrame, store: StageStore) -> DataFrame:
    """Write the NaN and non-positive price cells of eligible places to their own table."""
    store.write("price_quarantine", panel.price_cell_quarantine(eligibility.eligible_places(wide)))
    return store.read("price_quarantine")


def export_csv(spark: SparkSession, stages: dict[str, DataFrame], store: StageStore) -> DataFrame:
    """Write stages as headed CSV files for other tools, and report what was written.

    Training matrices ascend by city and year through their files in name
    order. Each run writes new versions and then switches to them. Returns a
    row per stage: its header, its rows, and a matrix's first and last city.
    """
    report = []
    for name, df in stages.items():
        key = MATRIX_COLUMNS[:2]
        is_matrix = set(key) <= set(df.columns)
        rows = store.write(name, df.orderBy(*key) if is_matrix else df, fmt="csv")
        ends = store.read(name, "csv").agg(F.min(key[0]), F.max(key[0])).first() if is_matrix else (None, None)
        report.append((name, ",".join(df.columns), rows, *ends))
    return spark.createDataFrame(report, "stage string, header string, rows bigint, first_city string, last_city string")


def apply_revisions(spark: SparkSession, feed: DataFrame, store: StageStore) -> DataFrame:
    """Merge a release feed into the stored panel and replace the stored matrices.

    The panel stage is replaced by its upserted version (applying the same
    feed again gives the same panel). Releases for places missing from the
    panel are written to ``unknown_revisions``. Price models fitted on the old
    matrices are no longer current. Returns the matrix changes.
    """
    from hearthcast.plans.training import PRICE_MODEL

    old_panel = store.read("panel")
    old = features.stacked_matrices({h: read_matrix(store, h) for h in features.HORIZONS})
    counts = {
        "unknown_revisions": store.write("unknown_revisions", revisions.unknown_place_revisions(old_panel, feed)),
        "panel": store.write("panel", revisions.upsert_panel(old_panel, feed).select(*old_panel.columns)),
    }
    # Keep the old matrices readable for the comparison while new ones are written.
    old_versions = {h: store.current(f"matrix_{h}y") for h in features.HORIZONS}
    old = features.stacked_matrices(
        {h: spark.read.parquet(old_versions[h]).select(*MATRIX_COLUMNS, features.label_column(h)) for h in features.HORIZONS}
    )
    counts.update(write_matrices(store, store.read("panel")))
    for h in features.HORIZONS:
        store.retire(model.model_stage(PRICE_MODEL, h))
    new = features.stacked_matrices({h: read_matrix(store, h) for h in features.HORIZONS})
    counts["matrix_changes"] = store.write("matrix_changes", revisions.matrix_changes(old, new))
    _report(spark, store, counts)
    return store.read("matrix_changes")


def write_scored_rows(scored: DataFrame, store: StageStore, stage: str = "scored_rows") -> int:
    """Write scored matrix rows partitioned by horizon and snapshot year."""
    return store.write(stage, scored, partition_by=["horizon_years", "snapshot_year"])


def write_map_layers(layer: DataFrame, store: StageStore, stage: str = "map_layers") -> int:
    """Write precomputed map layers partitioned by horizon and year."""
    return store.write(stage, layer, partition_by=["horizon_years", "year"])


#: A ranking answer as the service returns it.
RECORD = (
    "struct<city: string, year: int, horizon_years: int, predicted_cagr: double, "
    "features: struct<price_level: double, price_momentum_3y: double>>"
)


def write_prediction_records(records: DataFrame, store: StageStore, stage: str = "prediction_records") -> int:
    """Write ranking answers as JSON lines, one new file set per run."""
    out = records.select("request_id", "position", F.from_json("record", RECORD).alias("record"))
    return store.write(stage, out, fmt="json")


def publish_serving_tables(spark: SparkSession, scored: DataFrame, layer: DataFrame,
                           records: DataFrame, store: StageStore) -> dict[str, int]:
    """Write the tables a serving layer reads: scored matrix rows, map layers of every year, ranking records."""
    counts = {
        "scored_rows": write_scored_rows(scored, store),
        "map_layers": write_map_layers(layer, store),
        "prediction_records": write_prediction_records(records, store),
    }
    _report(spark, store, counts)
    return counts
