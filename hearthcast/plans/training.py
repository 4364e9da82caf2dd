"""Model jobs: split, train, evaluate, store, and score with stored models.

Models live in the stage store of the input folder (see ``inputs.store``),
one per horizon under its own name. A job that needs a model loads the
stored one and fits it only when none has been stored for this input yet;
fitting is deterministic (fixed seed), so reuse gives the same model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators import education, features, model, scoring
from hearthcast.operators.features import label_column
from hearthcast.plans import inputs
from hearthcast.sources.stages import StageStore

PRICE_MODEL = "growth"
EDUCATION_MODEL = "growth_with_education"
METRIC_SCHEMA = (
    "horizon_years int, train_years int, validation_years int, train_rows bigint, "
    "validation_rows bigint, rmse double, mae double"
)


def _metrics_frame(spark: SparkSession, rows: list[dict], schema: str = METRIC_SCHEMA) -> DataFrame:
    names = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _train(spark: SparkSession, data_dir: str, h: int, params: model.BoostParams | None = None,
           reuse: bool = True) -> model.TrainResult:
    store = inputs.store(spark, data_dir)
    matrix = inputs.matrix(spark, data_dir, h)
    return model.train_horizon(matrix, h, label_column(h), params or model.BoostParams(), store, PRICE_MODEL, reuse)


def stored_or_trained(spark: SparkSession, data_dir: str, h: int):
    """The stored price model of a horizon, fitted first if this input has none yet."""
    store = inputs.store(spark, data_dir)
    if store.current(model.model_stage(PRICE_MODEL, h, model.BoostParams())) is None:
        _train(spark, data_dir, h)
    return model.load_model(store, PRICE_MODEL, h)


def model_scorers(spark: SparkSession, data_dir: str) -> dict[int, scoring.Scorer]:
    inputs.matrices(spark, data_dir)  # stored once, before both fits need what lies behind them
    # Fitting is many short jobs, so the horizons run side by side.
    with ThreadPoolExecutor(len(features.HORIZONS)) as pool:
        fitted = pool.map(lambda h: stored_or_trained(spark, data_dir, h), features.HORIZONS)
        return {h: model.model_scorer(m, list(scoring.FEATURES)) for h, m in zip(features.HORIZONS, fitted)}


def model_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_stacked(inputs.stacked(spark, data_dir), model_scorers(spark, data_dir))


# ---------------------------------------------------------------------- jobs


def chronological_year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or validation role of every snapshot year of each horizon."""
    ms = inputs.matrices(spark, data_dir)
    parts = [
        model.year_roles(model.complete_rows(ms[h])).select(
            F.lit(h).alias("horizon_years"), "snapshot_year", "role", "rows"
        )
        for h in features.HORIZONS
    ]
    return parts[0].unionByName(parts[1])


def stand_in_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and MAE of the closed-form scorer on the validation years."""
    ms = inputs.matrices(spark, data_dir)
    parts = []
    for h in features.HORIZONS:
        rows = model.complete_rows(ms[h])
        valid = model.split_by_year(rows, model.year_roles(rows)).filter(F.col("role") == "validation")
        scored = scoring.stand_in_scorer(valid)
        m = model.regression_metrics(scored, label_column(h))
        parts.append(m.select(F.lit(h).alias("horizon_years"), "rows", "rmse", "mae"))
    return parts[0].unionByName(parts[1])


def train_growth_model_5y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and store the 5-year growth model."""
    return _metrics_frame(spark, [_train(spark, data_dir, 5).metrics])


def train_growth_model_10y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and store the 10-year growth model."""
    return _metrics_frame(spark, [_train(spark, data_dir, 10).metrics])


def train_all(spark: SparkSession, matrices: dict[int, DataFrame], store, name: str = PRICE_MODEL,
              params: model.BoostParams | None = None, reuse: bool = True) -> DataFrame:
    """Train every horizon; a failing horizon is reported with its error and does not stop the others."""

    def train(h: int) -> tuple:
        try:
            res = model.train_horizon(matrices[h], h, label_column(h), params or model.BoostParams(), store, name, reuse)
            return h, res.metrics["rmse"], res.metrics["mae"], None
        except Exception as exc:  # one horizon's failure is part of the result
            return h, None, None, str(exc).strip() or type(exc).__name__

    # Fitting is many short jobs, so the horizons run side by side.
    with ThreadPoolExecutor(len(matrices)) as pool:
        rows = list(pool.map(train, sorted(matrices)))
    return spark.createDataFrame(rows, "horizon_years int, rmse double, mae double, error string")


def train_all_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 5- and 10-year models and summarise their holdout errors."""
    return train_all(spark, inputs.matrices(spark, data_dir), inputs.store(spark, data_dir))


def model_vs_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each horizon's holdout RMSE against predicting the training-mean growth."""
    inputs.matrices(spark, data_dir)  # stored once, before both fits need what lies behind them

    def compare(h: int) -> tuple:
        res = _train(spark, data_dir, h)
        rows = model.complete_rows(inputs.matrix(spark, data_dir, h))
        split = model.split_by_year(rows, model.year_roles(rows))
        b = model.mean_baseline(split, label_column(h)).first()
        base = b["baseline_rmse"]
        rmse = res.metrics["rmse"]
        ratio = rmse / base if (rmse is not None and base) else None
        return h, int(b["rows"]), base, rmse, ratio

    # Fitting is many short jobs, so the horizons run side by side.
    with ThreadPoolExecutor(len(features.HORIZONS)) as pool:
        out = list(pool.map(compare, features.HORIZONS))
    return spark.createDataFrame(
        out, "horizon_years int, rows bigint, baseline_rmse double, model_rmse double, ratio double"
    )


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored and rows whose prediction changes after a save and load of each model."""
    store = inputs.store(spark, data_dir)
    inputs.matrices(spark, data_dir)  # stored once, before both fits need what lies behind them

    def compare(h: int) -> DataFrame:
        fitted = _train(spark, data_dir, h, reuse=False).model
        model.save_model(store, "roundtrip", h, fitted)
        loaded = model.load_model(store, "roundtrip", h)
        feats = list(scoring.FEATURES)
        rows = inputs.matrix(spark, data_dir, h).select("city_norm", "snapshot_year", *feats)
        a = model.model_scorer(fitted, feats)(rows).withColumnRenamed("predicted_cagr", "_a")
        b = model.model_scorer(loaded, feats)(rows).select("city_norm", "snapshot_year", F.col("predicted_cagr").alias("_b"))
        return a.join(b, ["city_norm", "snapshot_year"], "inner").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col("_a").eqNullSafe(F.col("_b"))).alias("differing"),
        ).select(F.lit(h).alias("horizon_years"), "rows", "differing")

    # Fitting is many short jobs, so the horizons run side by side.
    with ThreadPoolExecutor(len(features.HORIZONS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(compare, features.HORIZONS))


def score_matrix_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix row scored by the stored models, with its realised label and split role."""
    scored = model_scored(spark, data_dir)
    ms = inputs.matrices(spark, data_dir)
    roles = [
        model.year_roles(model.complete_rows(ms[h])).select(F.lit(h).alias("horizon_years"), "snapshot_year", "role")
        for h in features.HORIZONS
    ]
    role_table = F.broadcast(roles[0].unionByName(roles[1]))
    complete = (
        F.col("price_level").isNotNull() & F.col("price_momentum_3y").isNotNull() & F.col("label").isNotNull()
    )
    out = scored.join(role_table, ["horizon_years", "snapshot_year"], "left").select(
        "horizon_years", "city_norm", "snapshot_year", "label", "predicted_cagr",
        F.when(complete, F.col("role")).alias("role"),
    )
    return inputs.published(spark, data_dir, "scored_matrix", out, partition_by=["horizon_years", "snapshot_year"])


def rank_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking requests answered with the stored models."""
    return scoring.rank(inputs.requests(spark, data_dir), model_scored(spark, data_dir))


def latest_year_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from every city-year, including recent years without a realised label."""
    momentum = features.trailing_momentum(inputs.annual(spark, data_dir))
    keys = inputs.stacked(spark, data_dir).select(
        "horizon_years", "city_norm", F.col("snapshot_year").alias("year"), F.lit(True).alias("has_label")
    )
    scorers = model_scorers(spark, data_dir)
    parts = [
        scorers[h](momentum.withColumn("horizon_years", F.lit(h))) for h in features.HORIZONS
    ]
    scored = parts[0].unionByName(parts[1])
    out = scored.join(keys, ["horizon_years", "city_norm", "year"], "left")
    return out.select(
        "city_norm", "year", "horizon_years", "price_level", "price_momentum_3y", "predicted_cagr",
        F.coalesce("has_label", F.lit(False)).alias("has_label"),
    )


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast with a 90% range, calibrated on the validation years of its model."""
    forecasts, parts = latest_year_forecasts(spark, data_dir), []
    for h, matrix in inputs.matrices(spark, data_dir).items():
        complete = model.complete_rows(matrix)
        split = model.split_by_year(complete, model.year_roles(complete)).where("role = 'validation'")
        held_out = split.select("city_norm", "snapshot_year", F.lit(True).alias("calibration"))
        known = matrix.join(held_out, ["city_norm", "snapshot_year"], "left")
        parts.append(known.select(
            F.lit(h).alias("horizon_years"), "city_norm", F.col("snapshot_year").alias("year"),
            F.col(label_column(h)).alias("realised_cagr"), "calibration",
        ))
    outcomes = parts[0].unionByName(parts[1])
    joined = forecasts.join(outcomes, ["horizon_years", "city_norm", "year"], "left")
    return scoring.with_ranges(joined.withColumn("calibration", F.coalesce("calibration", F.lit(False))))


# ----------------------------------------------------------- with education


def panel_with_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both snapshot matrices with the school index joined by city and year."""
    from hearthcast.plans.jobs import city_year_education_index

    index = city_year_education_index(spark, data_dir)
    return features.join_covariates(inputs.stacked(spark, data_dir), index)


def education_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matrix rows with a school index entry per snapshot year and horizon."""
    joined = panel_with_education(spark, data_dir)
    return joined.groupBy("horizon_years", "snapshot_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count("edu_index").alias("with_index")
    ).withColumn("share", F.col("with_index") / F.col("rows"))


EDU_METRIC_SCHEMA = METRIC_SCHEMA + ", error string"


def train_growth_model_with_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth models with the school index as extra features, one per horizon."""
    joined = panel_with_education(spark, data_dir)
    store = inputs.store(spark, data_dir, ("home_values", "campus_results", "district_results"))

    def train(h: int) -> dict:
        m = joined.filter(F.col("horizon_years") == F.lit(h)).select(
            "city_norm", "snapshot_year", "price_level", "price_momentum_3y",
            "edu_index", "staar_meets", "staar_masters", "enrollment", F.col("label").alias(label_column(h)),
        )
        try:
            res = model.train_horizon(m, h, label_column(h), model.BoostParams(), store, EDUCATION_MODEL)
            return {**res.metrics, "error": None}
        except Exception as exc:  # reported per horizon
            return {"horizon_years": h, "error": str(exc).strip() or type(exc).__name__}

    # Fitting is many short jobs, so the horizons run side by side.
    with ThreadPoolExecutor(len(features.HORIZONS)) as pool:
        rows = list(pool.map(train, features.HORIZONS))
    return _metrics_frame(spark, rows, EDU_METRIC_SCHEMA)


def _candidates(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Per horizon, every city-year with its features, and its label where the outcome is known."""
    feats = features.annual_features(inputs.annual(spark, data_dir))
    return {h: features.snapshot_rows(feats, h, require_label=False) for h in features.HORIZONS}


def point_in_time_backtest(spark: SparkSession, data_dir: str, year: int = 2015, top: int = 50,
                           params: model.BoostParams | None = None) -> DataFrame:
    """The cities a model fitted on outcomes known in ``year`` would have picked then, and how they and all cities grew."""
    rows = _candidates(spark, data_dir)

    def picks(h: int) -> DataFrame:
        return model.backtest(rows[h], h, label_column(h), year, top, params or model.BoostParams())

    # Fitting is many short jobs, so the horizons run side by side.
    with ThreadPoolExecutor(len(rows)) as pool:
        return reduce(DataFrame.unionByName, pool.map(picks, rows))


def growth_model_tuning(spark: SparkSession, data_dir: str, trees=(100, 300), depths=(2, 4)) -> DataFrame:
    """Holdout value of the tree count and depth that do best on later training years, per horizon."""
    def tuned(found: tuple[int, DataFrame]) -> list[tuple]:
        h, matrix = found
        return [(h, *r) for r in model.tune(matrix, label_column(h), trees, depths)]

    matrices = inputs.matrices(spark, data_dir)
    # Fitting is many short jobs, so the horizons run side by side.
    with ThreadPoolExecutor(len(matrices)) as pool:
        rows = [row for found in pool.map(tuned, matrices.items()) for row in found]
    return spark.createDataFrame(
        rows, "horizon_years int, trees int, depth int, fit_rows bigint, check_rows bigint, check_rmse double, "
              "chosen boolean, holdout_rmse double"
    )


def prices_to_models_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain from the raw wide table to stored matrices, models and a metrics summary."""
    from hearthcast.plans.refresh import prices_to_models

    return prices_to_models(spark, inputs.wide(spark, data_dir), inputs.refreshed_store(spark, data_dir))


def answer_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the whole request log from the matrices and models of the last refresh."""
    from hearthcast.plans.serving import answer_requests

    return answer_requests(inputs.requests(spark, data_dir), inputs.refreshed_store(spark, data_dir))


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stage as headed CSV files, the training matrices sorted by city and year."""
    from hearthcast.plans import jobs
    from hearthcast.plans.refresh import export_csv

    wide = inputs.wide(spark, data_dir)
    stages = {
        "zhvi_tx_metros": inputs.eligible(spark, data_dir).select(*wide.columns),
        "panel_tx_city_year": jobs.city_month_panel(spark, data_dir),
        "train_matrix_5y": jobs.snapshot_matrix_5y(spark, data_dir),
        "train_matrix_10y": jobs.snapshot_matrix_10y(spark, data_dir),
        "education_tx_city_year": jobs.city_year_education_index(spark, data_dir),
    }
    store = inputs.store(spark, data_dir, ("home_values", "campus_results", "district_results"))
    return export_csv(spark, stages, StageStore(spark, store.path("csv")))


def publish_serving_tables(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Write scored rows (by horizon and year), map layers (by horizon and year) and ranking records (JSON lines)."""
    from hearthcast.plans import jobs
    from hearthcast.plans.refresh import publish_serving_tables as publish

    return publish(
        spark,
        score_matrix_all_rows(spark, data_dir),
        jobs.map_layer_all_years(spark, data_dir),
        jobs.prediction_records_json(spark, data_dir),
        inputs.store(spark, data_dir),
    )


def metro_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model forecasts against realised growth per horizon, metro and snapshot year."""
    from hearthcast.operators import reports

    metros = reports.city_metros(inputs.eligible(spark, data_dir))
    return reports.metro_forecast_summary(model_scored(spark, data_dir), metros)


def metro_investment_report(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Metros ranked by the growth forecast from the prices of ``year`` (the latest by default), to show where to invest next."""
    from hearthcast.operators import reports
    from hearthcast.plans.jobs import latest_known_education

    year = year or inputs.calendar_years(spark, data_dir).agg(F.max("year")).first()[0]
    return reports.metro_investment_report(
        latest_year_forecasts(spark, data_dir).where(F.col("year") == year),
        reports.city_metros(inputs.eligible(spark, data_dir)),
        latest_known_education(spark, data_dir).where(F.col("year") == year),
    )
