"""The stored panel is updated in place: only years with changed rows are written. All prices are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthcast.operators import features, panel, revisions, scoring
from hearthcast.plans import monthly
from hearthcast.sources.partitions import PartitionedStage
from hearthcast.sources.stages import StageStore

FEED = "RegionID long, date string, zhvi double, released_at timestamp, ingested_at timestamp"


def release(place, date, value, day):
    at = dt.datetime(2026, 1, day)
    return (place, date, value, at, at)


@pytest.fixture
def tables(spark, tmp_path):
    found = monthly.StoredPanel(StageStore(spark, str(tmp_path / "store")))
    months = spark.range(2010, 2026).select(F.explode(F.array(*(F.format_string(f"%d-{m:02d}-28", "id") for m in (6, 12)))).alias("date"))
    places = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "RegionID long, city_norm string")
    rows = places.crossJoin(months).withColumn("year", F.substring("date", 1, 4).cast("int"))
    rows = rows.withColumn("zhvi", (F.col("RegionID") * 100 + F.col("year") - 2000).cast("double"))
    found.panel.update(rows.select(*monthly.VALUES), "RegionID")
    found.follow()
    return found


def files(tables):
    everything = [tables.panel, tables.annual, *tables.matrices.values()]
    return [dict(t.versions()) for t in everything]


def test_one_changed_year_rewrites_it_and_what_looks_at_it(spark, tables):
    before = files(tables)
    feed = spark.createDataFrame(
        [release(1, "2018-12-28", 50.0, 2), release(1, "2018-12-28", 60.0, 3), release(9, "2018-12-28", 1.0, 2)], FEED
    )
    written = tables.merge(feed) | tables.follow()
    assert written == {
        "panel": [2018], "annual": [2018], "unknown_releases": [2018],
        "matrix_5y": [2013, 2018], "matrix_10y": [],
    }
    after = files(tables)
    assert [{y for y in a if a[y] != b.get(y)} for a, b in zip(after, before)] == [{2018}, {2018}, {2013, 2018}, set()]
    assert tables.panel.read([2018]).where("RegionID = 1 AND date = '2018-12-28'").first().zhvi == 60.0
    assert [r.RegionID for r in tables.unknown.read().collect()] == [9]
    # The same releases again, in another order and delivered twice, write nothing.
    again = tables.merge(feed.union(feed).orderBy("released_at")) | tables.follow()
    assert not any(again.values()) and files(tables) == after


def test_tables_equal_those_made_from_the_merged_panel(spark, tables):
    whole = tables.panel.read().checkpoint()
    feed = spark.createDataFrame(
        [release(1, "2016-12-28", None, 2), release(2, "2012-06-28", 5.0, 2), release(3, "2020-12-28", 999.0, 4)], FEED
    )
    written = tables.merge(feed) | tables.follow()
    # A mid-year value isn't the year's last one, so no annual price of 2012 changes.
    assert written["panel"] == [2012, 2016, 2020] and written["annual"] == [2016, 2020]
    merged = revisions.upsert_panel(whole, feed)
    annual = panel.annual_last(merged)
    pairs = [(tables.panel.read(), merged), (tables.annual.read(), annual)]
    pairs += [(m.read(), features.snapshot_matrix(annual, h)) for h, m in tables.matrices.items()]
    for stored, fresh in pairs:
        assert stored.count() == fresh.count()
        assert stored.exceptAll(fresh.select(*stored.columns)).count() == 0


def test_a_stopped_update_is_finished_by_the_next_one(spark, tables):
    feed = spark.createDataFrame([release(1, "2018-12-28", 50.0, 2)], FEED)
    changes = revisions.changed_values(tables.panel.read(), feed)
    tables.panel.update(revisions.with_changes(tables.panel.read([2018]), changes), "RegionID")  # and no further
    written = tables.merge(feed) | tables.follow()
    assert written["panel"] == [] and written["annual"] == [2018] and written["matrix_5y"] == [2013, 2018]


def test_parts_can_vanish_and_repeated_rows_count(spark, tmp_path):
    stage = PartitionedStage(StageStore(spark, str(tmp_path / "store")), "t", "year")
    with pytest.raises(FileNotFoundError):
        stage.read()
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "year int, x string")
    assert stage.update(rows, "x") == [1, 2] and stage.update(rows, "x") == []
    assert stage.update(rows.union(rows.where("year = 1")).union(rows.where("year = 1")), "x") == [1]
    assert stage.update(rows.where("false"), "x", {1: "gone"}) == [1]
    assert [tuple(r) for r in stage.read().collect()] == [(2, "b")]
    assert stage.read([1]).count() == 0


def test_forecast_moves(spark, tables):
    old = tables.annual.read().checkpoint()
    tables.merge(spark.createDataFrame([release(1, "2025-12-28", 900.0, 2), release(2, "2025-12-28", None, 2), release(2, "2025-06-28", None, 2)], FEED))
    tables.follow()
    scorers = dict.fromkeys(features.HORIZONS, scoring.stand_in_scorer)
    moves = {(r.horizon_years, r.city_norm): r for r in monthly.forecast_moves(old, tables.annual.read(), scorers, 2025).collect()}
    assert len(moves) == 6
    a, b, c = (moves[5, x] for x in "ABC")
    assert (a.old_price_level, a.new_price_level) == (125.0, 900.0)
    assert b.old_price_level == 225.0 and b.new_price_level is b.new_position is b.new_predicted_cagr is None
    assert (c.old_predicted_cagr, c.old_momentum_3y) == (c.new_predicted_cagr, c.new_momentum_3y)
    assert sorted(moves[5, x].old_position for x in "ABC") == [1, 2, 3] and {a.new_position, c.new_position} == {1, 2}
