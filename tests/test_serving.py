"""Rankings of any length, and the request log answered from stores; requests and rows are made up."""

import json

import pytest

from hearthcast.operators import model, scoring
from hearthcast.plans import inputs, jobs, refresh, serving, training
from hearthcast.sources.stages import StageStore

REQUEST = "request_id bigint, kind string, city string, cities array<string>, year int, h int, top int, received_at timestamp"


def test_rankings_beyond_a_thousand_cities_keep_exact_positions(spark):
    rows = [(5, f"C{i:04d}", 2015 + i % 2, 1.0, None, (i * 7919 % 50) / 100) for i in range(5000)]
    scored = spark.createDataFrame(
        rows, "horizon_years int, city_norm string, snapshot_year int, price_level double, "
              "price_momentum_3y double, predicted_cagr double").repartition(6)
    requests = spark.createDataFrame(
        [(i, "rank", None, None, 2015, None, top, None) for i, top in enumerate([1700, 100, 101, 0, 2**31 - 1, None])], REQUEST)
    best = [r[1] for r in sorted(rows, key=lambda r: (-r[5], r[1])) if r[2] == 2015]
    got = {}
    for r in scoring.rank(requests, scored).collect():
        got.setdefault(r.request_id, {})[r.position] = r.city
    assert {i: len(g) for i, g in got.items()} == {0: 1700, 1: 100, 2: 101, 4: 2500, 5: 50}
    for found in got.values():
        assert [found[p] for p in sorted(found)] == best[: len(found)] and max(found) == len(found)


@pytest.fixture(scope="module")
def store(spark, small_dir, tmp_path_factory):
    """Stored matrices, and short ensembles under the names of the full-size models."""
    found = StageStore(spark, str(tmp_path_factory.mktemp("serving") / "store"))
    for h, matrix in inputs.matrices(spark, small_dir).items():
        found.write(f"matrix_{h}y", matrix, partition_by=["snapshot_year"])
        fitted = model.fit(model.complete_rows(matrix), list(scoring.FEATURES), f"y_cagr_{h}y", model.BoostParams(trees=3))
        model.save_model(found, training.PRICE_MODEL, h, fitted)
    return found


def test_request_log_is_answered_from_stores(spark, small_dir, store):
    city = refresh.read_matrix(store, 5).filter("snapshot_year = 2015").first().city_norm
    requests = spark.createDataFrame([
        (1, "predict", city.lower(), None, 2015, None, None, None),
        (2, "predict", "no such place", None, 2015, None, None, None),
        (3, "rank", None, None, 2015, 5, 2, None),
        (4, "rank", None, None, 2015, 5, 0, None),
        (5, "batch", None, [city, "no such place", city], 2015, 5, None, None),
        (6, "batch", None, [], 2015, 5, None, None),
        (7, "rank", None, None, None, 5, 2, None),
    ], REQUEST)
    rows = {r.request_id: r for r in serving.answer_requests(requests, store).collect()}
    assert {i: (r.status, r.results, r.failed) for i, r in rows.items()} == {
        1: (200, 1, 0), 2: (404, None, None), 3: (200, 2, 0), 4: (200, 0, 0), 5: (200, 3, 1), 6: (200, 0, 0), 7: (422, None, None),
    }
    single, ranked, batch = (json.loads(rows[i].response) for i in (1, 3, 5))
    assert single["city"] == city and set(single["used_features"]) == {"price_level", "price_momentum_3y"}
    assert ranked[0]["predicted_cagr"] >= ranked[1]["predicted_cagr"] and set(ranked[0]["features"]) == set(single["used_features"])
    assert [b.get("predicted_cagr") for b in batch] == [single["predicted_cagr"], None, single["predicted_cagr"]]
    assert batch[1]["error"] == scoring.NO_FEATURES and "error" not in batch[0]
    assert rows[4].response == rows[6].response == "[]" and rows[2].response is None


def test_missing_stores_are_named(spark, store, tmp_path):
    requests = spark.createDataFrame([], REQUEST)
    empty = StageStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError, match="matrix_5y"):
        serving.answer_requests(requests, empty)
    for h in (5, 10):
        empty.write(f"matrix_{h}y", refresh.read_matrix(store, h))
    with pytest.raises(FileNotFoundError, match="horizon 5"):
        serving.answer_requests(requests, empty)


def test_backtest_uses_only_what_was_known(spark):
    rows = [(f"C{c}", y, float(c), (c % 5) / 10 if y + 5 <= 2020 else None) for c in range(40) for y in range(2000, 2021)]
    schema = "city_norm string, snapshot_year int, price_level double, y double"
    later = [(c, y, p, v + 1 if v is not None and y + 5 > 2012 else v) for c, y, p, v in rows]
    params = model.BoostParams(trees=3)
    before, after = (
        model.backtest(spark.createDataFrame(r, schema), 5, "y", 2012, 10, params).orderBy("position").collect()
        for r in (rows, later)
    )
    assert [(r.city, r.predicted_cagr) for r in before] == [(r.city, r.predicted_cagr) for r in after]
    assert [r.position for r in before] == list(range(1, 11))
    assert before[0].market_cagr == pytest.approx(0.2) and after[0].market_cagr == pytest.approx(1.2)
    with pytest.raises(ValueError, match="no 5-year growth was known in 2004"):
        model.backtest(spark.createDataFrame(rows, schema), 5, "y", 2004, 10, params)


def test_first_trees_are_the_smaller_ensemble(spark, small_dir):
    matrix = model.complete_rows(jobs.snapshot_matrix_5y(spark, small_dir)).checkpoint()
    small, large = (model.fit(matrix, list(scoring.FEATURES), "y_cagr_5y", model.BoostParams(trees=t)) for t in (2, 4))
    assert model.errors_by_trees(large, matrix)[:2] == pytest.approx(model.errors_by_trees(small, matrix))


def test_tuning_ignores_validation_labels_but_for_the_holdout_error(spark, small_dir):
    matrix = model.complete_rows(jobs.snapshot_matrix_5y(spark, small_dir)).checkpoint()
    last = matrix.agg({"snapshot_year": "max"}).first()[0]
    moved = matrix.selectExpr("city_norm", "snapshot_year", "price_level", "price_momentum_3y",
                              f"if(snapshot_year = {last}, y_cagr_5y + 1, y_cagr_5y) AS y_cagr_5y")
    a, b = (model.tune(m, "y_cagr_5y", (1, 3), (1, 2)) for m in (matrix, moved))
    assert [(*r[:4], r[5]) for r in a] == [(*r[:4], r[5]) for r in b]
    assert [r[4] for r in a] == pytest.approx([r[4] for r in b], abs=1e-9)
    assert sum(r[5] for r in a) == 1 and [r[6] is not None for r in a] == [r[5] for r in a]
    assert max(r[6] or 0 for r in b) > max(r[6] or 0 for r in a)
