"""Phases, latest known schools, map tiles and forecast ranges by hand-worked and brute-force cases. All figures are made up."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hearthcast.operators import features, mapping, phases, reports, scoring


def best_split(growths, least=3, price=0.005):
    """Every allowed split tried; the cheapest, then the one with fewer and earlier phases."""
    n, found = len(growths), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if any(b - a < least for a, b in zip(edges, edges[1:])):
                continue
            cost = price * (k + 1)
            for a, b in zip(edges, edges[1:]):
                mean = sum(growths[a:b]) / (b - a)
                cost += sum((g - mean) ** 2 for g in growths[a:b])
            found.append((cost, k + 1, edges[:-1]))
    least_cost = min(found)[0]
    return min((k, starts) for cost, k, starts in found if cost <= least_cost + 1e-12)[1]


def test_phases_match_all_splits():
    rng = random.Random(6)
    for _ in range(120):
        n = rng.randrange(3, 13)
        growths = [rng.choice([0.0, 0.1, -0.1]) + rng.random() * rng.choice([0, 0.05, 0.1]) for _ in range(n)]
        assert phases.phase_starts(growths) == best_split(growths)
    assert phases.phase_starts([0.1, 0.2]) == [] and phases.phase_starts([0.05] * 20) == [0]


def test_planted_turn_is_found_at_its_year(spark):
    prices, rows = 100.0, []
    for year in range(2000, 2020):
        rows.append(("TURN", year, prices))
        prices *= 1.10 if year < 2009 else 0.95
    rows += [("FLAT", y, 100.0 * 1.03 ** (y - 2000)) for y in range(2000, 2020) if y != 2010]
    rows += [("SHORT", y, 1.0) for y in range(3)] + [("BAD", y, 0.0 if y % 2 else 5.0) for y in range(9)]
    got = sorted(map(tuple, phases.growth_phases(spark.createDataFrame(rows, "city_norm string, year int, price double")).collect()))
    assert [r[:5] for r in got] == [("FLAT", 1, 2001, 2019, 17), ("TURN", 1, 2001, 2009, 9), ("TURN", 2, 2010, 2019, 10)]
    assert [r[5] for r in got] == pytest.approx([0.03, 0.10, -0.05])


def test_latest_known_entry(spark):
    rows = spark.createDataFrame([(c, y) for c in "AB" for y in range(2010, 2020)], "city_norm string, year int")
    entry = "city_norm string, year int, edu_index double, staar_meets double, staar_masters double, enrollment double"
    index = [("A", 2011, 1.0, None, 3.0, 4.0), ("A", 2012, 2.0, 2.0, 2.0, 2.0), ("A", 2019, 9.0, 9.0, 9.0, 9.0), ("C", 2012, 1.0, 1.0, 1.0, 1.0)]
    got = {(r.city_norm, r.year): tuple(r)[2:] for r in features.latest_known(rows, spark.createDataFrame(index, entry)).collect()}
    nothing = (None,) * 6
    assert len(got) == 20 and all(got["B", y] == nothing for y in range(2010, 2020))
    assert got["A", 2010] == nothing and got["A", 2011] == (2011, 0, 1.0, None, 3.0, 4.0)
    assert [got["A", y][:2] for y in (2012, 2015)] == [(2012, 0), (2012, 3)]
    assert got["A", 2016] == nothing and got["A", 2019][:2] == (2019, 0)


def test_map_cells_agree_with_direct_assignment_at_each_zoom(spark):
    rng = random.Random(8)
    points = [(f"C{i}", rng.uniform(-85, 85), rng.uniform(-180, 180)) for i in range(200)]
    points += [("C1", 10.0, 10.0), ("NAN", float("nan"), 1.0), ("POLE", 89.0, 1.0), ("EDGE", 1.0, 180.0)]
    growth = {name: rng.choice([0.1, 0.2]) for name, *_ in points}
    scored = spark.createDataFrame([(5, 2015, c, g) for c, g in growth.items()], "horizon_years int, snapshot_year int, city_norm string, predicted_cagr double")
    cells = mapping.map_cells(scored, spark.createDataFrame(points, "geo_key string, lat double, lon double")).collect()
    want = {}
    for name, lat, lon in points[:201]:
        for zoom in range(6, 11):
            n = 2**zoom
            y = math.floor(n * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2)
            want.setdefault((zoom, math.floor(n * (lon + 180) / 360), y), []).append((-growth[name], name, lat))
    assert {(r.zoom, r.x, r.y): (r.markers, r.top_city) for r in cells} == {k: (len(v), min(v)[1]) for k, v in want.items()}
    assert all(r.lat == pytest.approx(sum(m[2] for m in want[r.zoom, r.x, r.y]) / r.markers) for r in cells)


def test_ranges_hold_the_promised_share_and_need_enough_rows(spark):
    rng = random.Random(5)
    schema = "city_norm string, year int, horizon_years int, predicted_cagr double, realised_cagr double, calibration boolean"
    rows = [(f"C{i}", 2015 + i % 2, 5, 0.04, 0.04 + rng.gauss(0, 0.02), i < 1000) for i in range(3000)]
    rows += [(f"C{i}", 2015, 10, 0.04, 0.05, i < 8) for i in range(20)] + [("NEW", 2025, 5, 0.1, None, False)]
    got = scoring.with_ranges(spark.createDataFrame(rows, schema)).collect()
    errors = sorted(abs(r[4] - r[3]) for r in rows if r[5] and r[2] == 5)
    assert all(r.upper - r.predicted_cagr == pytest.approx(errors[900], abs=1e-12) for r in got if r.horizon_years == 5)
    inside = [r.lower <= r.realised_cagr <= r.upper for r in got if r.horizon_years == 5 and r.realised_cagr and not r.calibration]
    assert 0.87 <= sum(inside) / len(inside) <= 0.93
    assert all(r.lower is r.upper is None for r in got if r.horizon_years == 10) and len(got) == len(rows)


def test_metro_index_ignores_places_that_enter_or_leave(spark):
    prices = {1: [100.0, 110.0, 121.0, None, 50.0], 2: [None, 999.0, 1098.9, None, None], 3: [None, None, 5.0, 0.0, 5.0]}
    rows = [(" Metro\u2003", i, f"2020-{m + 1:02d}-28", 2020, p) for i, own in prices.items() for m, p in enumerate([*own, None])]
    got = reports.metro_price_index(spark.createDataFrame(rows, "Metro string, RegionID long, date string, year int, zhvi double"))
    got = got.orderBy("date").collect()
    assert [(r.metro, r.date[5:7], r.places) for r in got] == [("Metro", f"{m:02d}", n) for m, n in zip(range(1, 6), (0, 1, 2, 0, 0))]
    assert [r.price_index for r in got] == pytest.approx([100, 110, 121, 121, 121])


def test_ranges_of_forecasts_stacked_by_horizon(spark):
    # Made-up forecasts that miss by 0 to 19 thousandths, stacked as the models' forecasts are.
    rows = spark.range(20).select(
        F.concat(F.lit("CITY "), "id").alias("city_norm"), F.lit(2010).alias("year"), F.lit(0.05).alias("predicted_cagr"),
        (F.lit(0.05) + F.col("id") / 1000).alias("realised_cagr"), F.lit(True).alias("calibration"),
    )
    stacked = rows.withColumn("horizon_years", F.lit(5)).unionByName(rows.withColumn("horizon_years", F.lit(10)))
    found = scoring.with_ranges(stacked).collect()
    assert len(found) == 40
    assert {(r.horizon_years, round(r.upper - r.predicted_cagr, 9)) for r in found} == {(5, 0.018), (10, 0.018)}
