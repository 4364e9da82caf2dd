"""Streaming jobs over landing folders: restarts neither lose nor double-count rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthcast.streaming import jobs as stream_jobs
from hearthcast.streaming.sink import compact, read_log, unseen

FEED = "RegionID long, date string, zhvi double, released_at timestamp, ingested_at timestamp"


def _ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


@pytest.mark.parametrize("compacted", [False, True])
def test_latest_values_survive_restarts_late_rows_and_compaction(spark, tmp_path, compacted):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    waves = [
        [(1, "2024-01-31", 10.0, _ts(1), _ts(1)), (2, "2024-01-31", 20.0, _ts(1), _ts(1))],
        # A copy of an earlier release, a revision and a withdrawal.
        [(1, "2024-01-31", 10.0, _ts(1), _ts(5)), (1, "2024-01-31", 11.0, _ts(3), _ts(3)),
         (2, "2024-01-31", None, _ts(4), _ts(4))],
        # A release arriving long after a later one was seen: it must not win.
        [(1, "2024-01-31", 9.0, _ts(2), _ts(28))],
    ]
    schema = spark.createDataFrame([], FEED).schema
    for rows in waves:
        spark.createDataFrame(rows, FEED).write.mode("append").parquet(landing)
        stream_jobs.run_latest_values(spark, landing, schema, out, ckpt)
        if compacted:
            assert compact(spark, out, ["RegionID", "date"]) == 2 == read_log(spark, out).count()
    got = {r.RegionID: (r.zhvi, r.versions) for r in stream_jobs.read_latest_values(spark, out).collect()}
    assert got == {1: (11.0, 3), 2: (None, 2)}


@pytest.mark.parametrize("compacted", [False, True])
def test_a_copy_is_recognised_in_any_later_batch_and_a_replay_is_not_a_copy(spark, tmp_path, compacted):
    seen = str(tmp_path / "ids")

    def ids(batch_id, *rows):
        batch = spark.createDataFrame(rows, "id long, day int")
        return sorted(r.id for r in unseen(batch, batch_id, "id", F.col("day"), seen).collect())

    assert ids(0, (1, 10), (1, 10), (2, None)) == [1, 2]
    for batch_id in range(1, 5):
        assert ids(batch_id, (10 + batch_id, 10 + batch_id)) == [10 + batch_id]
    if compacted:
        compact(spark, seen, partition_by=["day"])
    assert ids(5, (1, 10), (2, None), (3, 10)) == [3]
    assert ids(5, (1, 10), (2, None), (3, 10)) == [3]
    assert ids(6, (3, 10)) == []


@pytest.mark.parametrize("compacted", [False, True])
def test_request_counts_count_each_id_once_in_its_sent_day(spark, tmp_path, compacted):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema_str = ("request_id long, kind string, city string, cities array<string>, year int, h int, top int, "
                  "sent_at timestamp, received_at timestamp")
    # Made-up requests; the second wave repeats request 1 and brings a late one.
    waves = [
        [(1, "predict", "Austin", None, 2015, None, None, _ts(1), _ts(1)),
         (2, "batch", None, ["a", None, "a"], 2015, None, None, _ts(1), _ts(1))],
        [(1, "predict", "Austin", None, 2015, None, None, _ts(1), _ts(1)),
         (3, "predict", None, None, 2015, None, None, _ts(1), _ts(3))],
    ]
    schema = spark.createDataFrame([], schema_str).schema
    for rows in waves:
        spark.createDataFrame(rows, schema_str).write.mode("append").parquet(landing)
        query = stream_jobs.run_request_counts(spark, landing, schema, out, ckpt)
        assert not query.lastProgress["stateOperators"]
        if compacted:
            compact(spark, out)
    got = {(r.day.isoformat(), r.kind): (r.requests, r.late_requests, r.named_cities)
           for r in stream_jobs.read_request_counts(spark, out).collect()}
    assert got == {("2024-03-01", "predict"): (2, 1, 1), ("2024-03-01", "batch"): (1, 0, 2)}
