"""Chronological split, boosted-tree fitting, evaluation and model storage.

One model per horizon. The split is by distinct snapshot year: the earliest
``floor(n * 0.7)`` years train and the rest validate, computed in double
precision (90 years give 62). Training labels reach ``h`` years into the
validation period and no gap is left, so holdout errors are optimistic;
that matches the documented method and is kept on purpose.

Model: MLlib gradient-boosted regression trees with 300 trees of depth 4,
row and feature sampling 0.8 and seed 42. MLlib's squared-error boosting
fits each tree to twice the residual (the loss gradient is ``2 (y - f)``),
so a step size of 0.025 moves the ensemble by the same amount per tree as a
0.05 shrinkage applied to plain residuals.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.scoring import all_positions, impute_zero, top_positions
from hearthcast.session import checkpoint_dir
from hearthcast.sources.stages import StageStore

TRAIN_FRACTION = 0.7
KEY_COLUMNS = ("city_norm", "snapshot_year")

#: Number of training rows that a point stands for.
ROWS = "_rows"


@dataclass(frozen=True)
class BoostParams:
    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    bins: int = 256
    partitions: int = 16

    def tag(self) -> str:
        return "t{trees}-d{depth}-lr{learning_rate}-rs{row_sample}-fs{feature_sample}-s{seed}-b{bins}-p{partitions}".format(**asdict(self))


def feature_columns(df: DataFrame, label: str) -> list[str]:
    """Every column except the key, the snapshot year and the label, in table order."""
    return [c for c in df.columns if c not in (*KEY_COLUMNS, label)]


def complete_rows(df: DataFrame) -> DataFrame:
    return df.dropna(how="any")


def year_roles(df: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Role ('train' or 'validation') and row count of each distinct snapshot year.

    Fewer than two distinct years is an error raised when the plan runs.
    """
    years = df.groupBy("snapshot_year").agg(F.count(F.lit(1)).alias("rows"))
    # One entry per calendar year; the list exists, and is checked, even when there are no rows.
    listed = years.agg(F.sort_array(F.collect_list(F.struct("snapshot_year", "rows"))).alias("years"))
    n = F.size("years")
    checked = F.when(n < 2, F.raise_error(F.lit("fewer than two distinct snapshot years to split"))).otherwise(F.col("years"))
    cut = F.floor(n.cast("double") * F.lit(float(fraction)))
    placed = listed.select(cut.alias("cut"), F.posexplode(checked).alias("place", "year"))
    role = F.when(F.col("place") < F.col("cut"), F.lit("train")).otherwise(F.lit("validation"))
    return placed.select("year.snapshot_year", role.alias("role"), "year.rows")


def split_by_year(df: DataFrame, roles: DataFrame) -> DataFrame:
    """Rows with their year's role; the year table is bounded by the calendar, so it is broadcast."""
    return df.join(F.broadcast(roles.select("snapshot_year", "role")), "snapshot_year", "inner")


def gbt_pipeline(features: list[str], label: str, params: BoostParams, placed: Bucketizer) -> Pipeline:
    """Boosted trees on the numbers of the steps that ``placed`` puts the features in, so that trees part rows where steps end."""
    steps = placed.getOutputCols()
    # A bucketizer marks its numbers as categories; a sum is a plain number again, whose order counts.
    plain = SQLTransformer(statement=f"SELECT *, {', '.join(f'{c} + 0D AS {c}_number' for c in steps)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"{c}_number" for c in steps], outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol=label,
        weightCol=ROWS,
        predictionCol="predicted_cagr",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate / 2.0,
        subsamplingRate=params.row_sample,
        featureSubsetStrategy=str(params.feature_sample),
        seed=params.seed,
        maxBins=params.bins,
        checkpointInterval=10,
    )
    return Pipeline(stages=[placed, plain, assembler, gbt])


def _steps(rows: DataFrame, features: list[str], steps: int) -> list[list[float]]:
    """Per feature, the ends of ``steps`` steps that hold equally many rows, as splits of a ``Bucketizer``.

    All features are ranked exactly, over ranges of their order, so none is sorted in one task.
    """
    values = F.posexplode(F.array(*(F.col(f).cast("double") for f in features))).alias("horizon_years", "predicted_cagr")
    ranked = all_positions(rows.select("city_norm", F.lit(0).alias("snapshot_year"), values))
    step = [F.floor(place * F.lit(steps) / F.lit(rows.count())) for place in (F.col("position") - 1, F.col("position"))]
    cuts = [set() for _ in features]
    for i, value in ranked.where(step[0] < step[1]).select("horizon_years", "predicted_cagr").collect():
        cuts[i].add(value)
    return [[-math.inf, *sorted(c for c in found if math.isfinite(c)), math.inf] for found in cuts]


def bins(rows: DataFrame, features: list[str], steps: int) -> Bucketizer:
    """Places every feature in one of ``steps`` steps that hold equally many of ``rows``; the columns are ``_step0`` and so on."""
    splits = [found if len(found) > 2 else [-math.inf, 0.0, math.inf] for found in _steps(rows, features, steps)]
    names = [f"_step{i}" for i in range(len(features))]
    return Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=names, handleInvalid="keep")


def training_points(rows: DataFrame, features: list[str], label: str, steps: int, placed: Bucketizer | None = None) -> DataFrame:
    """Training rows as weighted points: one for all rows whose features lie in the same of ``steps`` steps.

    Trees see features only through their steps, and the best split of a step's rows follows from the number of
    rows and their mean label. So few points stand for any number of rows: for two features at most ``steps`` squared.
    A point has the key and features of its first row. A row alone in its steps stays as it is. Means don't depend on the
    order of the rows, as labels are added up as decimals (but for growth above a billion). ``placed`` holds the steps if they are known.
    """
    placed = placed or bins(rows, features, steps)
    y, count = F.col(label), F.count(F.lit(1))
    small = F.abs(y) < 1e9
    exact = F.sum(F.when(small, y).cast("decimal(28,18)")).cast("double") / count
    mean = F.when(count == 1, F.min(y)).when(F.every(small), exact).otherwise(F.avg(y))
    points = placed.transform(rows).groupBy(*placed.getOutputCols()).agg(
        F.min(F.struct(*KEY_COLUMNS, *features)).alias("first"), mean.alias(label), count.cast("double").alias(ROWS)
    )
    return points.select("first.*", label, ROWS)


def fit(train: DataFrame, features: list[str], label: str, params: BoostParams) -> PipelineModel:
    """Fit the boosted-tree pipeline on training rows.

    Rows are first merged to points (see ``training_points``), in the steps that are the trees' bins.
    Points are sampled per partition, so the same points always go to the same one
    of ``params.partitions`` partitions, in the same order: the model depends
    on the rows and the parameters, not on how the input was split.

    Boosting makes hundreds of passes over its input, so the arranged input is
    written to the checkpoint folder: each pass then reads a short lineage that
    survives a lost executor, instead of re-planning the chain from the wide table.
    """
    columns = [*KEY_COLUMNS, *features, label]
    checkpoint_dir(train.sparkSession)
    rows = train.select(*columns).checkpoint()
    placed = bins(rows, features, params.bins)
    points = training_points(rows, features, label, params.bins, placed)
    arranged = points.repartition(params.partitions, *KEY_COLUMNS).sortWithinPartitions(*columns)
    data = arranged.select(*features, label, ROWS).checkpoint(eager=True)
    return gbt_pipeline(features, label, params, placed).fit(data)


#: Up to so many combinations of steps are scored ahead of the rows: those of two features in 256 bins and their ends.
MAX_COMBINATIONS = 1 << 17


def _forecasts(model: PipelineModel) -> tuple[Column, DataFrame] | None:
    """The forecast of every combination of steps and a row's place in that table, or None if there are too many.

    A combination is numbered from 0, the first feature's step counting least.
    """
    placed, *trees = model.stages
    place, names, number, combinations = F.col("_place"), placed.getOutputCols(), F.lit(0), 1
    steps = {}
    for name, splits in zip(names, placed.getSplitsArray()):
        # NaN has a step of its own after the last one, so there are as many steps as splits.
        steps[name] = F.floor(place / F.lit(combinations)) % F.lit(len(splits))
        number = number + F.col(name) * F.lit(combinations)
        combinations *= len(splits)
    if combinations > MAX_COMBINATIONS:
        return None
    spark = SparkSession.active()
    checkpoint_dir(spark)
    every = spark.range(combinations).toDF("_place").withColumns({n: s.cast("double") for n, s in steps.items()})
    return number.cast("bigint"), PipelineModel(trees).transform(every).select("_place", "predicted_cagr").checkpoint()


def model_scorer(model: PipelineModel, features: list[str]):
    """Scorer for stacked or per-horizon rows: missing features count as 0.

    Trees see features only through their steps, so rows in the same steps have the same forecast. Where the
    steps have few combinations, each is scored once and rows look their forecast up, however many rows there are.
    """
    known = _forecasts(model)

    def forecast(df: DataFrame) -> DataFrame:
        if known is None:
            return model.transform(df).drop("features", *[f"_step{i}_number" for i in range(len(features))])
        number, forecasts = known
        placed = model.stages[0].transform(df).withColumn("_place", number)
        return placed.join(F.broadcast(forecasts), "_place", "left").drop("_place")

    def score(df: DataFrame) -> DataFrame:
        scored = forecast(impute_zero(df.withColumns({f"_f_{f}": F.col(f) for f in features}), features))
        # Show the original (unimputed) features again after scoring.
        restored = scored.withColumns({f: F.col(f"_f_{f}") for f in features})
        return restored.drop(*[f"_step{i}" for i in range(len(features))], *[f"_f_{f}" for f in features])

    return score


def regression_metrics(scored: DataFrame, label: str, prediction: str = "predicted_cagr") -> DataFrame:
    """RMSE and MAE over the given rows."""
    e = F.col(prediction) - F.col(label)
    return scored.agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), F.count(F.lit(1)).alias("rows")
    )


# ------------------------------------------------------------------- storage


def model_stage(name: str, h: int, params: BoostParams | None = None) -> str:
    """Store location of a named model; models fitted with other parameters live apart."""
    base = f"models/{name}_{h}y"
    return base if params is None else f"{base}/{params.tag()}"


def save_model(store: StageStore, name: str, h: int, model: PipelineModel, params: BoostParams | None = None) -> None:
    stage = model_stage(name, h, params or BoostParams())
    version, folder = store.new_version(stage)
    model.write().save(folder)
    store.commit(stage, version)


def load_model(store: StageStore, name: str, h: int, params: BoostParams | None = None) -> PipelineModel:
    """Load the stored model of a horizon; a model never stored is an error."""
    folder = store.current(model_stage(name, h, params or BoostParams()))
    if folder is None:
        raise FileNotFoundError(f"no stored model '{name}' for horizon {h} under {store.root}")
    return PipelineModel.load(folder)


# ------------------------------------------------------------------ training


@dataclass
class TrainResult:
    horizon: int
    model: PipelineModel | None
    metrics: dict
    error: str | None = None


def train_horizon(
    matrix: DataFrame,
    h: int,
    label: str,
    params: BoostParams,
    store: StageStore | None = None,
    name: str = "growth",
    reuse: bool = True,
) -> TrainResult:
    """Split, fit on training years, evaluate on validation years and store the model.

    When ``reuse`` is set and the store already holds a model of this name
    and horizon (fitted by the same parameters on the same input, which the
    store's location encodes), that model is loaded instead of fitted again:
    the fit is deterministic, so the result is the same.
    """
    rows = complete_rows(matrix)
    features = feature_columns(rows, label)
    roles = year_roles(rows).persist()
    try:
        counts = roles.groupBy("role").agg(F.count(F.lit(1)).alias("years"), F.sum("rows").alias("rows")).collect()
        by_role = {r["role"]: (r["years"], r["rows"]) for r in counts}
        if not by_role:
            raise ValueError(f"no complete rows to train the {h}-year model")
        if "train" not in by_role:
            raise ValueError(f"no training years for the {h}-year model")
        split = split_by_year(rows, roles)
        model = None
        if reuse and store is not None and store.current(model_stage(name, h, params)) is not None:
            model = load_model(store, name, h, params)
        if model is None:
            model = fit(split.filter(F.col("role") == "train"), features, label, params)
            if store is not None:
                save_model(store, name, h, model, params)
        valid = split.filter(F.col("role") == "validation")
        m = regression_metrics(model_scorer(model, features)(valid), label).first()
        metrics = {
            "horizon_years": h,
            "train_years": int(by_role.get("train", (0, 0))[0]),
            "validation_years": int(by_role.get("validation", (0, 0))[0]),
            "train_rows": int(by_role.get("train", (0, 0))[1]),
            "validation_rows": int(by_role.get("validation", (0, 0))[1]),
            "rmse": None if m["rmse"] is None else float(m["rmse"]),
            "mae": None if m["mae"] is None else float(m["mae"]),
        }
        return TrainResult(h, model, metrics)
    finally:
        roles.unpersist()


def mean_baseline(rows: DataFrame, label: str) -> DataFrame:
    """RMSE on validation rows of predicting the mean training label (rows carry ``role``).

    Uses ``mean((y - mu)^2) = var_pop(y) + (mean(y) - mu)^2`` over the
    validation rows, so one aggregate pass gives it without joining the
    training mean back to the rows.
    """
    y = F.col(label)
    is_train = F.col("role") == "train"
    is_valid = F.col("role") == "validation"
    agg = rows.agg(
        F.avg(F.when(is_train, y)).alias("_mu"),
        F.avg(F.when(is_valid, y)).alias("_mv"),
        F.var_pop(F.when(is_valid, y)).alias("_vv"),
        F.count_if(is_valid).alias("rows"),
    )
    return agg.select(
        "rows",
        F.sqrt(F.col("_vv") + (F.col("_mv") - F.col("_mu")) * (F.col("_mv") - F.col("_mu"))).alias("baseline_rmse"),
    )


# ---------------------------------------------------------------- evaluation


def backtest(rows: DataFrame, h: int, label: str, year: int, top: int, params: BoostParams) -> DataFrame:
    """The ``top`` cities of ``year`` by a model fitted only on outcomes known by then.

    ``rows`` holds every city-year, with a null label where the outcome is
    unknown. ``market_cagr`` is the mean known growth of all cities of ``year``.
    """
    features = feature_columns(rows, label)
    known = complete_rows(rows).filter(F.col("snapshot_year") + F.lit(h) <= F.lit(year))
    if known.isEmpty():
        raise ValueError(f"no {h}-year growth was known in {year}")
    fitted = fit(known, features, label, params)
    candidates = rows.filter(F.col("snapshot_year") == F.lit(year)).withColumn("horizon_years", F.lit(h))
    market = candidates.agg(F.avg(label)).first()[0]
    return top_positions(model_scorer(fitted, features)(candidates), top).select(
        "horizon_years",
        "position",
        F.col("city_norm").alias("city"),
        "predicted_cagr",
        F.col(label).alias("realised_cagr"),
        F.lit(market).cast("double").alias("market_cagr"),
    )


def errors_by_trees(fitted: PipelineModel, rows: DataFrame) -> list[float]:
    """RMSE on ``rows`` of the ensemble's first tree, its first two trees, and so on."""
    *prepare, trees = fitted.stages
    ready = PipelineModel(prepare).transform(rows.withColumn(ROWS, F.lit(1.0)))
    return [math.sqrt(e) for e in trees.evaluateEachIteration(ready, "squared")]


def tune(matrix: DataFrame, label: str, trees, depths) -> list[tuple]:
    """Choose tree count and depth on the training years alone.

    The earlier training years fit and the later ones check. An ensemble's
    first trees are the smaller ensemble, so each depth is fitted once, at the
    largest count. Returns (trees, depth, fit_rows, check_rows, check_rmse,
    chosen, holdout_rmse) for each setting; the last is the error of the chosen
    one, fitted on all training years, on the validation years. The fits are
    many short jobs, so they run side by side.
    """
    rows = complete_rows(matrix)
    features = feature_columns(rows, label)
    checkpoint_dir(rows.sparkSession)
    split = split_by_year(rows, year_roles(rows)).checkpoint()
    train, holdout = (split.filter(F.col("role") == r).drop("role") for r in ("train", "validation"))
    inner = split_by_year(train, year_roles(train))
    earlier, later = (inner.filter(F.col("role") == r).drop("role") for r in ("train", "validation"))
    fit_rows, check_rows = earlier.count(), later.count()

    def errors(depth: int) -> list[float]:
        found = errors_by_trees(fit(earlier, features, label, BoostParams(trees=max(trees), depth=depth)), later)
        # Partial sums merge in any order; their last digits must not decide between equal settings.
        return [round(e, 12) for e in found]

    with ThreadPoolExecutor(len(depths)) as pool:
        by_depth = dict(zip(depths, pool.map(errors, depths)))
    best = min((by_depth[d][t - 1], t, d) for t in trees for d in depths)
    chosen = fit(train, features, label, BoostParams(trees=best[1], depth=best[2]))
    value = errors_by_trees(chosen, holdout)[-1]
    return [
        (t, d, fit_rows, check_rows, by_depth[d][t - 1], (t, d) == best[1:], value if (t, d) == best[1:] else None)
        for t in trees for d in depths
    ]
