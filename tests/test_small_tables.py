"""Whole jobs over three made-up cities, one of which doubles in price every year, with results worked out by hand."""

import datetime as dt
import json

import pytest

from hearthcast.plans import jobs

YEARS = range(2010, 2021)


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    months = [(y, f"m_{y}_{m:02d}_28") for y in YEARS for m in range(1, 13)]
    cities = [(1, "Aa", lambda y: 1000.0), (2, "Bb", lambda y: 1000.0 * 2 ** (y - 2010)), (3, "Cc", lambda y: 500.0)]
    tables = {
        "home_values": (
            [(i, name, "TX", "Made-up Metro, TX", *(price(y) for y, _ in months)) for i, name, price in cities],
            "RegionID bigint, RegionName string, State string, Metro string, " + ", ".join(f"{m} double" for _, m in months),
        ),
        "forecast_requests": (
            [(1, "rank", None, None, 2013, 5, 2, dt.datetime(2024, 1, 1)), (2, "rank", None, None, 2011, 5, 1, dt.datetime(2024, 1, 1))],
            "request_id bigint, kind string, city string, cities array<string>, year int, h int, top int, received_at timestamp",
        ),
        "value_revisions": (
            [(1, "2018-12-28", 2000.0, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
            "RegionID bigint, date string, zhvi double, released_at timestamp, ingested_at timestamp",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_ranking_records_are_json_with_null_for_missing_momentum(spark, tiny_dir):
    got = {(r.request_id, r.position): json.loads(r.record) for r in jobs.prediction_records_json(spark, tiny_dir).collect()}
    assert {k: (r["city"], r["year"], r["horizon_years"], r["features"]) for k, r in got.items()} == {
        (1, 1): ("BB", 2013, 5, {"price_level": 8000.0, "price_momentum_3y": pytest.approx(1.0)}),
        (1, 2): ("AA", 2013, 5, {"price_level": 1000.0, "price_momentum_3y": pytest.approx(0.0)}),
        (2, 1): ("AA", 2011, 5, {"price_level": 1000.0, "price_momentum_3y": None}),
    }
    assert got[1, 1]["predicted_cagr"] == pytest.approx(0.27)


def test_ranking_report_formats_numbers(spark, tiny_dir):
    got = {tuple(r) for r in jobs.formatted_rank_report(spark, tiny_dir).collect()}
    assert got == {
        (1, 1, "BB", "27.00%", "8,000", "100.00%"),
        (1, 2, "AA", "2.00%", "1,000", "0.00%"),
        (2, 1, "AA", "2.00%", "1,000", "N/A"),
    }


def test_a_revised_price_changes_the_label_five_years_before(spark, tiny_dir):
    [row] = jobs.matrix_refresh_after_revisions(spark, tiny_dir).collect()
    assert (row.horizon_years, row.city_norm, row.snapshot_year, row.change) == (5, "AA", 2013, "updated")
    assert (row.old_label, row.new_label) == pytest.approx((0.0, 2 ** (1 / 5) - 1))
