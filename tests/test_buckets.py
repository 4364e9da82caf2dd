"""Stages in buckets of their join keys; all requests and forecasts are made up."""

import pytest

from hearthcast.operators import scoring
from hearthcast.sources.buckets import read_buckets, write_buckets
from hearthcast.sources.stages import StageStore

KEYS = ["horizon_years", "city_norm", "snapshot_year"]
SCORED = "horizon_years int, city_norm string, snapshot_year int, price_level double, price_momentum_3y double, predicted_cagr double"
REQUESTS = "request_id long, kind string, city string, cities array<string>, year int, h int"


@pytest.fixture
def shuffled_joins(spark):
    """Joins of small tables plan as those of large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_requests_are_joined_without_moving_the_matrix(spark, tmp_path, shuffled_joins):
    store = StageStore(spark, str(tmp_path / "it's a store"))
    rows = [(h, f"TOWN {i}", y, float(i), None, i / 100) for h in (5, 10) for i in range(50) for y in (2014, 2015)]
    write_buckets(store, "scored", spark.createDataFrame(rows, SCORED), KEYS)
    scored = read_buckets(store, "scored", SCORED, KEYS)
    assert sorted(map(tuple, scored.collect())) == sorted(rows)
    requests = spark.createDataFrame(
        [(i, "predict", "Town 7", None, 2015, None) for i in range(40)]
        + [(50, "batch", None, ["town 7", "Town 7!", "Nowhere", None], 2015, 5), (51, "batch", None, None, 2015, 5)]
        + [(52, "predict", "Town 7", None, None, 5), (53, "predict", "Town 7", None, 2015, 7), (54, "rank", None, None, 2015, 5)],
        REQUESTS,
    )
    demand = scoring.city_demand(requests, scored)
    for joined in (demand, scoring.predict_city(requests, scored), scoring.predict_batch(requests, scored)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange") == 1, plan
    assert sorted((r.city, r.times_asked, r.predicted_cagr) for r in demand.collect()) == [
        ("", 1, None), ("NOWHERE", 1, None), ("TOWN 7", 42, 0.07)]


def test_new_versions_replace_the_stage_and_any_session_reads_its_buckets(spark, tmp_path, shuffled_joins):
    store = StageStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        read_buckets(store, "scored", SCORED, KEYS)
    for growth in (0.1, 0.2):
        write_buckets(store, "scored", spark.createDataFrame([(5, "A", 2015, 1.0, None, growth)], SCORED), KEYS, buckets=16)
    name = read_buckets(store, "scored", SCORED, KEYS)._jdf.queryExecution().analyzed().toString().split("buckets_")[1][:16]
    spark.sql(f"DROP TABLE buckets_{name}")  # as in a new session; the files stay
    again = read_buckets(store, "scored", SCORED, KEYS)
    assert [r.predicted_cagr for r in again.collect()] == [0.2]
    write_buckets(store, "scored", again.where("false"), KEYS)
    assert read_buckets(store, "scored", SCORED, KEYS).count() == 0
