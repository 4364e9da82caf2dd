"""Hand-computed cases for the operators, on small frames built here (odd rows included)."""

import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from hearthcast.operators import education, eligibility, features, mapping, model, panel, revisions, scoring
from hearthcast.sources import assessments
from hearthcast.sources.stages import StageStore

PANEL = "RegionID long, city_norm string, date string, year int, zhvi double"


def _annual(spark, rows):
    return panel.annual_last(spark.createDataFrame(rows, PANEL))


def test_annual_price_is_last_observed_month(spark):
    rows = [(1, "A", "2000-01-31", 2000, 100.0), (1, "A", "2000-11-30", 2000, 110.0), (1, "A", "2000-12-31", 2000, None)]
    got = _annual(spark, rows).collect()
    assert [(r.price, r.last_date) for r in got] == [(110.0, "2000-11-30")]


def test_merged_names_take_larger_region_on_same_month(spark):
    rows = [(1, "RENO", "2000-12-31", 2000, 100.0), (2, "RENO", "2000-12-31", 2000, 200.0), (3, "", "2000-12-31", 2000, 5.0)]
    got = _annual(spark, rows).collect()
    assert [(r.city_norm, r.price, r.source_region) for r in got] == [("RENO", 200.0, 2)]


def _yearly(spark, prices):
    rows = [(1, "C", f"{y}-12-31", y, p) for y, p in prices.items()]
    return _annual(spark, rows)


def test_momentum_uses_calendar_years(spark):
    annual = _yearly(spark, {2000: 100.0, 2001: 150.0, 2003: 800.0, 2005: 900.0})
    got = {r.year: r.price_momentum_3y for r in features.trailing_momentum(annual).collect()}
    assert got[2000] is None and got[2001] is None and got[2005] is None
    assert abs(got[2003] - 1.0) < 1e-12


def test_forward_label_needs_the_future_year(spark):
    annual = _yearly(spark, {2000: 100.0, 2001: 100.0, 2002: 100.0, 2005: 3200.0, 2006: 0.0})
    got = {r.snapshot_year: r.y_cagr_5y for r in features.snapshot_matrix(annual, 5).collect()}
    assert set(got) == {2000, 2001}
    assert abs(got[2000] - 1.0) < 1e-12 and got[2001] is None


def test_changing_later_prices_keeps_earlier_features(spark):
    a = _yearly(spark, {y: 100.0 + y - 2000 for y in range(2000, 2012)})
    b = _yearly(spark, {y: (100.0 + y - 2000) * (3.0 if y > 2005 else 1.0) for y in range(2000, 2012)})
    fa = {r.year: r.price_momentum_3y for r in features.trailing_momentum(a).collect()}
    fb = {r.year: r.price_momentum_3y for r in features.trailing_momentum(b).collect()}
    assert all(fa[y] == fb[y] for y in range(2000, 2006))


@pytest.mark.parametrize("n,train", [(2, 1), (10, 7), (19, 13), (90, 62)])
def test_split_takes_floor_of_seventy_percent(spark, n, train):
    df = spark.createDataFrame([(1990 + i,) for i in range(n)], "snapshot_year int")
    roles = model.year_roles(df).orderBy("snapshot_year").collect()
    assert sum(r.role == "train" for r in roles) == train
    first_valid = min(r.snapshot_year for r in roles if r.role == "validation")
    assert all(r.snapshot_year < first_valid for r in roles if r.role == "train")


def test_split_of_one_year_fails(spark):
    df = spark.createDataFrame([(2000,), (2000,)], "snapshot_year int")
    with pytest.raises(Exception, match="fewer than two"):
        model.year_roles(df).collect()


def test_regression_metrics(spark):
    df = spark.createDataFrame([(0.03, 0.0), (-0.04, 0.0)], "predicted_cagr double, y double")
    m = model.regression_metrics(df, "y").first()
    assert abs(m.rmse - 0.0353553) < 1e-6 and abs(m.mae - 0.035) < 1e-12


def test_mean_baseline_matches_direct_formula(spark):
    rows = [(0.1, "train"), (0.3, "train"), (0.0, "validation"), (0.5, "validation")]
    df = spark.createDataFrame(rows, "y double, role string")
    got = model.mean_baseline(df, "y").first().baseline_rmse
    assert abs(got - math.sqrt(((0.0 - 0.2) ** 2 + (0.5 - 0.2) ** 2) / 2)) < 1e-12


def test_weighted_index(spark):
    # Made-up assessment rows (enrollment, meets, masters): the zero weight and the masked value are left out.
    rows = [("Town", "100", "50", "20"), ("town ", "300", "70", "40"), ("TOWN", "0", "99", "99"), ("Town", "50", "*", "10")]
    df = spark.createDataFrame(
        [(c, e, m, s, "2019", "staar_2019_campus.csv") for c, e, m, s in rows],
        "city string, total_students string, pct_meets_grade_level string, pct_masters_grade_level string, year string, source_file string",
    )
    idx = education.education_index(education.standardized_rows({"campus": df})).collect()
    assert len(idx) == 1
    r = idx[0]
    assert (r.city_norm, r.year) == ("TOWN", 2019)
    assert abs(r.edu_index - 50) < 1e-9 and abs(r.staar_meets - 65) < 1e-9
    assert abs(r.staar_masters - 35) < 1e-9 and r.enrollment == 400


def test_header_rules():
    got = [assessments.standard_header(h) for h in
           [" City ", "Total Students", "% Meets Grade Level", "Students Masters", "Did Not Meet Grade Level", "school_year"]]
    assert got == ["city", "enrollment", "pct_meets", "pct_masters", "Did Not Meet Grade Level", "school_year"]
    with pytest.raises(ValueError):
        assessments.header_mapping(["city", "City"])


def test_year_from_file_name(spark):
    df = spark.createDataFrame([("staar_2019_district (1).csv",), ("district_summary_2018_rev2.csv",)], "source_file string")
    assert [r.year for r in assessments.resolve_year(df).collect()] == [2019, 2018]
    bad = spark.createDataFrame([("staar_1999.csv",)], "source_file string")
    with pytest.raises(Exception, match="no year in file name"):
        assessments.resolve_year(bad).collect()


def _wide(spark, rows, months):
    cols = ", ".join(f"m_{2000 + i // 12}_{i % 12 + 1:02d}_28 double" for i in range(months))
    return spark.createDataFrame(rows, f"RegionID long, RegionName string, State string, Metro string, {cols}")


def test_eligibility_rules_in_order(spark):
    # Made-up places: three pass, the others each fail one rule.
    months = 60
    full = [1.0] * months
    short = [None] + [1.0] * (months - 1)
    rows = [
        (1, "a", "TX", "M", *full), (2, "b", "TX", "M", *full), (3, "c", "TX", "M", *full),
        (4, "d", "TX", None, *full), (5, "e", "TX", "\t", *full), (6, "f", "TX", "", *full),
        (7, "g", "tx", "M", *full),
        (8, "h", "TX", "N", *full), (9, "i", "TX", "N", *full), (10, "j", "TX", "N", *short),
        (1, "a", "TX", "M", *full),
    ]
    wide = _wide(spark, rows, months)
    got = sorted(r.RegionID for r in eligibility.eligible_places(wide).collect())
    assert got == [1, 2, 3]
    audit = {r.RegionID: r.reason for r in eligibility.eligibility_audit(wide).collect()}
    assert audit == {1: "eligible", 2: "eligible", 3: "eligible", 4: "metro_blank", 5: "metro_blank",
                     6: "metro_blank", 7: "state", 8: "small_metro", 9: "small_metro", 10: "short_history"}


def test_duplicate_rows_agree_with_nan_and_null(spark):
    nan = float("nan")
    wide = _wide(spark, [(1, "a", "TX", "M", nan, None), (1, "a", "TX", "M", nan, None),
                         (2, "b", "TX", "M", 1.0, None), (2, "b", "TX", "M", 2.0, None), (3, "c", "TX", "M", 1.0, 1.0)], 2)
    got = {r.RegionID: (r.copies, r.identical) for r in eligibility.duplicate_region_rows(wide).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def _scored(spark):
    rows = [(5, "AUSTIN", 2015, 1.0, 0.1, 0.05), (5, "WACO", 2015, 2.0, None, 0.02)]
    df = spark.createDataFrame(rows, "horizon_years int, city_norm string, snapshot_year int, price_level double, price_momentum_3y double, label double")
    return scoring.score_stacked(df, {5: scoring.stand_in_scorer})


def test_batch_answers_keep_order_and_repeats(spark):
    # Made-up requests for the test.
    req = spark.createDataFrame(
        [(1, "batch", None, ["Austin", "Nowhere", " austin ", None], 2015, None, None)],
        "request_id long, kind string, city string, cities array<string>, year int, h int, top int",
    )
    got = scoring.predict_batch(req, _scored(spark)).orderBy("position").collect()
    assert [r.position for r in got] == [1, 2, 3, 4]
    assert [r.city for r in got] == ["AUSTIN", "NOWHERE", "AUSTIN", ""]
    assert [r.error is None for r in got] == [True, False, True, False]
    assert abs(got[0].predicted_cagr - 0.045) < 1e-12


def test_predict_imputes_and_rank_shows_null(spark):
    req = spark.createDataFrame(
        [(1, "predict", "waco", None, 2015, None, None), (2, "rank", None, None, 2015, 5, 1),
         (3, "rank", None, None, 2015, 5, -1), (4, "rank", None, None, 1990, 5, None)],
        "request_id long, kind string, city string, cities array<string>, year int, h int, top int",
    )
    p = scoring.predict_city(req, _scored(spark)).collect()
    assert [(r.request_id, r.used_momentum_3y) for r in p] == [(1, 0.0)]
    ranked = scoring.rank(req, _scored(spark)).collect()
    assert [(r.request_id, r.position, r.city) for r in ranked] == [(2, 1, "AUSTIN")]
    stacked = _scored(spark).drop("predicted_cagr")
    errs = {r.request_id: (r.status, r.detail) for r in scoring.validation_errors(req, stacked).collect()}
    assert errs == {3: (400, "top must not be negative"), 4: (404, "No data found for snapshot_year=1990")}


def test_heat_intensity_scale(spark):
    a = spark.createDataFrame([(1, 1, 0.06)], "request_id long, position int, predicted_cagr double")
    assert mapping.per_request_intensity(a).first().intensity == pytest.approx(0.5)
    b = spark.createDataFrame([(1, 1, 0.24), (1, 2, 0.06), (1, 3, None)], "request_id long, position int, predicted_cagr double")
    got = {r.position: r.intensity for r in mapping.per_request_intensity(b).collect()}
    assert got == pytest.approx({1: 1.0, 2: 0.25, 3: 0.0})


def test_bounds_padding(spark):
    pts = spark.createDataFrame([(5, 30.0, -100.0), (5, 35.0, -90.0)], "horizon_years int, lat double, lon double")
    r = mapping.bounds(pts, ["horizon_years"]).first()
    assert (r.lat_min, r.lat_max, r.lon_min, r.lon_max, r.points) == pytest.approx((29.0, 36.0, -102.0, -88.0, 2))
    assert mapping.bounds(pts.filter("false"), ["horizon_years"]).count() == 0


def test_revisions_upsert_is_idempotent_and_withdraws(spark):
    # Made-up panel rows and releases; place 9 is unknown to the panel.
    pnl = spark.createDataFrame([(1, "2024-01-31", 10.0, "A", 2024), (1, "2024-02-29", 11.0, "A", 2024)],
                                "RegionID long, date string, zhvi double, city_norm string, year int")
    feed = spark.createDataFrame(
        [(1, "2024-01-31", 12.0, "2024-02-10 00:00:00", "2024-02-10 00:00:00"),
         (1, "2024-01-31", None, "2024-03-10 00:00:00", "2024-03-11 00:00:00"),
         (1, "2024-01-31", 12.0, "2024-02-10 00:00:00", "2024-02-10 00:00:00"),
         (9, "2024-01-31", 5.0, "2024-02-10 00:00:00", "2024-02-10 00:00:00")],
        "RegionID long, date string, zhvi double, released_at string, ingested_at string",
    ).select("RegionID", "date", "zhvi", F.to_timestamp("released_at").alias("released_at"),
             F.to_timestamp("ingested_at").alias("ingested_at"))
    once = revisions.upsert_panel(pnl, feed)
    twice = revisions.upsert_panel(once, feed)
    got = {r.date: r.zhvi for r in twice.collect()}
    assert got == {"2024-01-31": None, "2024-02-29": 11.0}
    assert revisions.unknown_place_revisions(pnl, feed).count() == 1
    sizes = revisions.revision_sizes(feed).filter("RegionID = 1").first()
    assert (sizes.versions, sizes.first_zhvi, sizes.final_zhvi, sizes.withdrawn) == (2, 12.0, None, True)


def test_stage_store_switches_versions(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    assert not store.exists("t")
    assert store.write("t", spark.range(3)) == 3
    assert store.write("t", spark.range(5)) == 5
    assert store.read("t").count() == 5
    with pytest.raises(FileNotFoundError):
        store.read("missing")


def test_year_slice_matches_city_by_key(spark):
    rows = [(5, "SAN MARCOS", 2015, 1.0, None, 0.1), (10, "SAN MARCOS", 2015, 1.0, None, 0.2), (5, "WACO", 2015, 2.0, 0.1, 0.0),
            (5, "SAN MARCOS", 2016, 1.0, 0.1, 0.0)]
    stacked = spark.createDataFrame(rows, "horizon_years int, city_norm string, snapshot_year int, price_level double, price_momentum_3y double, label double")
    got = features.snapshot_year_slice(stacked, 2015, " san  Marcos. ").collect()
    assert sorted((r.horizon_years, r.label) for r in got) == [(5, 0.1), (10, 0.2)]


def test_metro_forecast_summary_matches_brute_force(spark):
    from hearthcast.operators import reports

    rows = [(5, "A", 2015, 0.10, 0.05), (5, "B", 2015, 0.00, None), (5, "C", 2015, 0.02, 0.04), (10, "A", 2015, 0.03, 0.01)]
    scored = spark.createDataFrame(rows, "horizon_years int, city_norm string, snapshot_year int, predicted_cagr double, label double")
    metros = spark.createDataFrame([("A", "North"), ("B", "North"), ("C", "South")], "city_norm string, metro string")
    got = {(r.horizon_years, r.metro): r for r in reports.metro_forecast_summary(scored, metros).collect()}
    north = got[(5, "North")]
    assert north.cities == 2
    assert north.mean_predicted == pytest.approx(0.05)
    assert north.mean_realized == pytest.approx(0.05)
    assert north.mean_abs_error == pytest.approx(0.05)
    assert got[(5, "South")].mean_abs_error == pytest.approx(0.02)
    assert got[(10, "North")].cities == 1


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_exact_median_matches_brute_force(spark, accuracy):
    from hearthcast.operators import reports

    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("big", 2001), ("even", 10), ("ties", 9), ("one", 1)):
        vals = rng.normal(size=n) if g != "ties" else np.array([1.0, 1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 3.0])
        rows += [(g, float(v)) for v in vals]
    rows.append(("even", None))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.median for r in reports.exact_median(df, ["g"], "x", accuracy).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        want[g] = float(np.median([v for k, v in rows if k == g and v is not None]))
    assert got == pytest.approx(want)


def test_places_with_an_id_of_their_own_stay_in_their_partition(spark):
    # Made-up places in four partitions of ten; the last one comes twice, as do places without an id.
    places = spark.range(0, 40, 1, 4).withColumn("RegionID", F.when(F.col("id") < 38, F.col("id")))
    wide = places.union(places.where("id = 37")).select(
        "RegionID", F.concat(F.lit("City "), F.col("id")).alias("RegionName"), F.lit("TX").alias("State"),
        F.lit("Metro").alias("Metro"), F.lit(1.0).alias("m_2020_01_31"),
    )
    found = eligibility.eligible_places(wide, min_months=1)
    assert found.columns == [*wide.columns, "months_observed"]
    rows = found.select("RegionID", F.spark_partition_id().alias("part")).collect()
    assert sorted(-1 if r.RegionID is None else r.RegionID for r in rows) == list(range(-1, 38))
    assert all(r.part == r.RegionID // 10 for r in rows if r.RegionID is not None and r.RegionID < 37)
