"""Cities near each other on the map or in how their prices move, and the metro report. All figures are made up."""

import math
import random

import numpy as np
import pytest

from hearthcast.operators import features, reports, scoring, similar
from hearthcast.plans import jobs, training


def kilometres(a, b):
    """By the angle between the two directions from the centre of the sphere."""
    def direction(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])

    a, b = direction(*a), direction(*b)
    return 6371 * math.atan2(np.linalg.norm(np.cross(a, b)), a @ b)


def nearest(rows, k=5):
    """Sorted distances from every row to all others."""
    names, values = [r[0] for r in rows], np.array([r[1] for r in rows])
    apart = np.sqrt(((values[:, None] - values[None]) ** 2).mean(axis=2))
    return {n: {m: d for m, d in zip(names, apart[i]) if m != n} for i, n in enumerate(names)}


@pytest.mark.parametrize("leaf", [2000, 150])
def test_comparable_cities_match_all_pairs(spark, leaf):
    rng = np.random.default_rng(2)
    rows = [(f"C{i:04}", (rng.normal(0.04, 0.03) + rng.normal(0, 0.02, 10)).tolist()) for i in range(1200)]
    rows += [(f"SAME{i}", [0.25] * 10) for i in range(9)] + [("TWIN", rows[0][1])]
    got = similar.comparable_cities(spark.createDataFrame(rows, "city_norm string, growths array<double>"), leaf=leaf).collect()
    want, lists = nearest(rows), {}
    for r in sorted(got):
        lists.setdefault(r.city_norm, []).append(r)
    assert len(got) == 5 * len(rows)
    right = 0
    for city, listed in lists.items():
        fifth = sorted(want[city].values())[4]
        assert [r.position for r in listed] == [1, 2, 3, 4, 5] and len({r.similar_city for r in listed}) == 5
        assert [(r.distance, r.similar_city) for r in listed] == sorted((r.distance, r.similar_city) for r in listed)
        assert all(r.distance == pytest.approx(want[city][r.similar_city], abs=1e-12) for r in listed)
        right += sum(r.distance <= fifth + 1e-12 for r in listed)
    assert right == len(got) if leaf == 2000 else right >= 0.97 * len(got)
    assert [r.similar_city for r in lists["SAME0"]] == ["SAME1", "SAME2", "SAME3", "SAME4", "SAME5"]
    assert lists["TWIN"][0].similar_city == "C0000" and lists["C0000"][0].similar_city == "TWIN"


def test_growths_need_every_year(spark):
    rows = [("A", y, 100.0 * 2 ** (y - 2015)) for y in range(2014, 2026)] + [("B", y, 1.0) for y in range(2015, 2025)]
    rows += [("C", y, 0.0 if y == 2020 else 1.0) for y in range(2015, 2026)]
    annual = spark.createDataFrame(rows, "city_norm string, year int, price double")
    growths = similar.yearly_growths(annual, 2025)
    assert [tuple(r) for r in growths.collect()] == [("A", [1.0] * 10)]
    assert similar.comparable_cities(growths).count() == similar.comparable_cities(growths.where("false")).count() == 0


def test_metro_investment_report(spark):
    columns = "horizon_years int, city_norm string, price_level double, price_momentum_3y double, predicted_cagr double"
    forecasts = [
        (5, "A", 100.0, 0.1, 0.05), (5, "B", 300.0, None, 0.05), (5, "C", 900.0, None, 0.09), (5, "D", 10.0, 0.2, 0.05), (5, "X", 1.0, 1.0, 1.0),
        (10, "A", 100.0, 0.1, 0.01), (10, "B", 300.0, None, 0.03),
    ]
    metros = [("A", "East"), ("B", "East"), ("C", "West"), ("D", "South")]
    schools = [("A", 50.0, 10.0), ("B", 80.0, 20.0), ("C", None, None)]
    got = reports.metro_investment_report(
        spark.createDataFrame(forecasts, columns), spark.createDataFrame(metros, "city_norm string, metro string"),
        spark.createDataFrame(schools, "city_norm string, edu_index double, enrollment double"),
    )
    found = {(r.horizon_years, r.position): tuple(r)[1:2] + tuple(r)[3:] for r in got.collect()}
    assert found == {
        (5, 1): ("West", 1, 900.0, None, None, 0.09, "C"), (5, 2): ("East", 2, 200.0, 0.1, 70.0, 0.05, "A"),
        (5, 3): ("South", 1, 10.0, 0.2, None, 0.05, "D"), (10, 1): ("East", 2, 200.0, 0.1, 70.0, 0.02, "B"),
    }


def test_metro_report_covers_every_city_of_the_latest_year(spark, small_dir, monkeypatch):
    # The closed-form scorer stands in for the models, which take minutes to fit.
    monkeypatch.setattr(training, "model_scorers", lambda *_: {h: scoring.stand_in_scorer for h in features.HORIZONS})
    rows = training.metro_investment_report(spark, small_dir).collect()
    by_horizon = {h: sorted((r for r in rows if r.horizon_years == h), key=lambda r: r.position) for h in (5, 10)}
    priced = jobs.trailing_momentum_3y(spark, small_dir).where("year = 2025").count()
    for listed in by_horizon.values():
        assert sum(r.cities for r in listed) == priced > 0
        assert [r.position for r in listed] == list(range(1, len(listed) + 1))
        assert [r.mean_forecast for r in listed] == sorted((r.mean_forecast for r in listed), reverse=True)
    shared = [sorted((r.metro, r.cities, r.median_price) for r in listed) for listed in by_horizon.values()]
    assert shared[0] == shared[1]


def test_pairs_are_measured_where_their_rows_meet(spark):
    # Made-up rows: a chain of links.
    nodes = spark.createDataFrame([(n, [float(i), 0.0]) for i, n in enumerate("pqrs")], "node string, growths array<double>")
    links = spark.createDataFrame([("p", "q", 1.0), ("q", "r", 1.0), ("r", "q", 1.0), ("r", "s", 1.0)], "a string, b string, distance double")
    found = similar._beyond(links, nodes)
    assert sorted((r.a, r.b) for r in found.collect()) == [("p", "r"), ("q", "s")]
    assert all(r.distance == pytest.approx(2 / 2**0.5) for r in found.collect())
    # No pair is sent on: the join that makes them is the last step that moves rows.
    last = found._jdf.queryExecution().sparkPlan().toString().split("Join")[1]
    assert "NOT (a" in last
