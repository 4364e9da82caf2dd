"""Model mechanics on a planted signal: beats the mean, survives save and load, stores per horizon."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthcast.operators import features, model, panel, scoring
from hearthcast.sources.stages import StageStore

# A short ensemble keeps this test fast; the library default stays at 300 trees.
FAST = model.BoostParams(trees=25)


@pytest.fixture(scope="module")
def planted_matrix(spark):
    # Made-up cities, each growing at its own fixed rate between 1% and 9% a year.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(200):
        rate = 0.01 + 0.08 * i / 199
        level = float(rng.uniform(80_000, 400_000))
        for y in range(2000, 2026):
            rows.append((i, f"CITY {i}", f"{y}-12-31", y, level * (1 + rate) ** (y - 2000)))
    pnl = spark.createDataFrame(rows, "RegionID long, city_norm string, date string, year int, zhvi double")
    return features.snapshot_matrix(panel.annual_last(pnl), 5).cache()


def test_model_beats_mean_and_round_trips(spark, planted_matrix, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    res = model.train_horizon(planted_matrix, 5, "y_cagr_5y", FAST, store, "planted")
    rows = model.complete_rows(planted_matrix)
    split = model.split_by_year(rows, model.year_roles(rows))
    base = model.mean_baseline(split, "y_cagr_5y").first().baseline_rmse
    assert res.metrics["rmse"] < 0.5 * base

    loaded = model.load_model(store, "planted", 5, FAST)
    feats = ["price_level", "price_momentum_3y"]
    a = model.model_scorer(res.model, feats)(planted_matrix).select("city_norm", "snapshot_year", F.col("predicted_cagr").alias("a"))
    b = model.model_scorer(loaded, feats)(planted_matrix).select("city_norm", "snapshot_year", F.col("predicted_cagr").alias("b"))
    diff = a.join(b, ["city_norm", "snapshot_year"]).filter(~F.col("a").eqNullSafe(F.col("b"))).count()
    assert diff == 0

    with pytest.raises(FileNotFoundError):
        model.load_model(store, "planted", 10, FAST)


def test_split_counts_are_exact(spark, planted_matrix):
    rows = model.complete_rows(planted_matrix)
    roles = model.year_roles(rows).collect()
    n = len(roles)
    assert sum(r.role == "train" for r in roles) == int(np.floor(n * 0.7))


def test_points_stand_for_any_number_of_rows(spark):
    # Made-up rows: the second feature has few values, the third only one.
    rows = spark.range(20_000).select(
        F.concat(F.lit("CITY "), "id").alias("city_norm"), F.lit(2000).alias("snapshot_year"),
        F.rand(1).alias("a"), (F.col("id") % 3).cast("double").alias("b"), F.lit(1.0).alias("c"), F.randn(2).alias("y"),
    ).checkpoint()
    points = model.training_points(rows, ["a", "b", "c"], "y", 16).collect()
    assert len(points) <= 17 * 3
    assert sum(p._rows for p in points) == 20_000
    want = rows.groupBy("b").agg(F.sum("y").alias("total")).collect()
    for b, total in want:
        assert sum(p.y * p._rows for p in points if p.b == b) == pytest.approx(total)
    shuffled = model.training_points(rows.repartition(7, F.rand(3)), ["a", "b", "c"], "y", 16).collect()
    assert sorted(points) == sorted(shuffled)


def test_rows_alone_in_their_steps_stay_as_they_are(spark):
    rows = spark.range(200).select(
        F.col("id").cast("string").alias("city_norm"), F.lit(2000).alias("snapshot_year"), F.randn(1).alias("a"), F.randn(2).alias("y")
    ).checkpoint()
    assert sorted(model.training_points(rows, ["a"], "y", 512).collect()) == sorted((*r, 1.0) for r in rows.collect())


def test_trees_part_rows_where_steps_end(spark):
    # Made-up rows: growth jumps where the feature passes 0.5, which is where the second of four steps ends.
    rows = spark.range(1, 4001).select(
        F.concat(F.lit("CITY "), "id").alias("city_norm"), F.lit(2000).alias("snapshot_year"), (F.col("id") / 4000).alias("a"),
    ).withColumn("y", F.when(F.col("a") > 0.5, 1.0).otherwise(0.0)).checkpoint()
    fitted = model.fit(rows, ["a"], "y", model.BoostParams(trees=1, depth=1, row_sample=1.0, feature_sample=1.0, bins=4))
    scored = model.model_scorer(fitted, ["a"])(rows)
    assert scored.columns == [*rows.columns, "predicted_cagr"]
    assert scored.where("abs(predicted_cagr - y) > 0.01").count() <= 1


def test_rows_in_the_same_steps_are_scored_once(spark, planted_matrix):
    features = list(scoring.FEATURES)
    fitted = model.fit(model.complete_rows(planted_matrix), features, "y_cagr_5y", model.BoostParams(trees=3))
    # Made-up features that no city has, so that every kind of step is met.
    odd = [("A", None, 0.1), ("B", float("nan"), float("nan")), ("C", -1e300, float("inf")), ("D", 1e300, None)]
    rows = planted_matrix.select("city_norm", *features).union(spark.createDataFrame(odd, "city_norm string, a double, b double"))
    scored = model.model_scorer(fitted, features)(rows)
    # Rows don't pass through the trees: their forecasts are looked up.
    assert "BroadcastHashJoin" in scored._jdf.queryExecution().executedPlan().toString()
    want = fitted.transform(scoring.impute_zero(rows)).select("city_norm", "predicted_cagr")
    assert sorted(scored.select("city_norm", "predicted_cagr").collect()) == sorted(want.collect())
