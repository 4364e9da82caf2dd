"""The model jobs end to end with short ensembles: how they split, store, score and report."""

import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from hearthcast.operators import model
from hearthcast.plans import jobs, training


@pytest.fixture(autouse=True)
def short_ensembles(monkeypatch):
    # Stored models are kept by their parameters, so these never stand in for full-size ones.
    monkeypatch.setattr(model, "BoostParams", partial(model.BoostParams, trees=3))


def _rmse(pairs):
    return math.sqrt(sum((p - y) ** 2 for p, y in pairs) / len(pairs))


def test_every_report_of_a_model_agrees_with_its_scored_rows(spark, small_dir):
    trained = {5: training.train_growth_model_5y(spark, small_dir).first(),
               10: training.train_growth_model_10y(spark, small_dir).first()}
    summary = {r.horizon_years: r for r in training.train_all_horizons(spark, small_dir).collect()}
    baseline = {r.horizon_years: r for r in training.model_vs_mean_baseline(spark, small_dir).collect()}
    scored = training.score_matrix_all_rows(spark, small_dir).collect()
    for h, metrics in trained.items():
        by_role = {role: [(r.predicted_cagr, r.label) for r in scored if (r.horizon_years, r.role) == (h, role)]
                   for role in ("train", "validation")}
        assert (metrics.train_rows, metrics.validation_rows) == tuple(len(v) for v in by_role.values())
        assert metrics.rmse == pytest.approx(_rmse(by_role["validation"]), rel=1e-9)
        assert (summary[h].rmse, summary[h].error) == (pytest.approx(metrics.rmse), None)
        mean = sum(y for _, y in by_role["train"]) / len(by_role["train"])
        assert baseline[h].baseline_rmse == pytest.approx(_rmse([(mean, y) for _, y in by_role["validation"]]))
        assert baseline[h].ratio == pytest.approx(metrics.rmse / baseline[h].baseline_rmse)


def test_forecasts_and_rankings_carry_the_scores_of_their_matrix_rows(spark, small_dir):
    scored = {(r.horizon_years, r.city_norm, r.snapshot_year): r.predicted_cagr
              for r in training.score_matrix_all_rows(spark, small_dir).collect()}
    forecasts = training.latest_year_forecasts(spark, small_dir).collect()
    assert len(forecasts) == 2 * jobs.trailing_momentum_3y(spark, small_dir).count()
    assert {(r.horizon_years, r.city_norm, r.year): r.predicted_cagr for r in forecasts if r.has_label} == scored
    ranked = training.rank_with_trained_model(spark, small_dir).orderBy("request_id", "position").collect()
    for before, r in zip([None, *ranked], ranked):
        assert r.predicted_cagr == scored[r.horizon_years, r.city, r.year]
        if before and before.request_id == r.request_id:
            assert (-before.predicted_cagr, before.city) < (-r.predicted_cagr, r.city)
    by_request = [{(r.request_id, r.position) for r in rows} for rows in (ranked, jobs.rank_requests(spark, small_dir).collect())]
    assert by_request[0] == by_request[1]


def test_saved_models_predict_as_before(spark, small_dir):
    got = {r.horizon_years: (r.rows, r.differing) for r in training.model_save_load_roundtrip(spark, small_dir).collect()}
    assert got == {5: (jobs.snapshot_matrix_5y(spark, small_dir).count(), 0),
                   10: (jobs.snapshot_matrix_10y(spark, small_dir).count(), 0)}


def test_education_model_counts_complete_rows_only(spark, small_dir):
    complete = {r.horizon_years: r["count"] for r in
                training.panel_with_education(spark, small_dir).dropna().groupBy("horizon_years").count().collect()}
    for r in training.train_growth_model_with_education(spark, small_dir).collect():
        assert r.error or r.train_rows + r.validation_rows == complete[r.horizon_years]


def test_growth_quantiles_lie_near_their_ranks(spark, small_dir):
    labels = {}
    for r in jobs.snapshot_matrix_5y(spark, small_dir).filter(F.col("y_cagr_5y").isNotNull()).collect():
        labels.setdefault(r.snapshot_year, []).append(r.y_cagr_5y)
    for r in jobs.growth_quantiles_by_year(spark, small_dir).collect():
        values = sorted(labels.pop(r.snapshot_year))
        assert r.rows == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert abs(values.index(v) + 1 - q * len(values)) <= 1 + 0.01 * len(values)
    assert not labels


def test_small_metros_are_counted_exactly(spark, small_dir):
    names = {}
    for r in spark.read.parquet(f"{small_dir}/home_values.parquet").select("Metro", "RegionName").collect():
        names.setdefault(r.Metro, []).append(r.RegionName)
    got = {r.Metro: (r.approx_members, r.rows) for r in jobs.approx_metro_city_counts(spark, small_dir).collect()}
    assert got.keys() == names.keys()
    for metro, members in names.items():
        exact = len(set(members) - {None})
        assert got[metro][1] == len(members)
        assert got[metro][0] == exact if exact < 20 else abs(got[metro][0] - exact) <= 0.1 * exact
