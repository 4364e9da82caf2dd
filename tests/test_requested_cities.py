"""Distinct names over time from stored sketches; all requests are made up."""

import datetime as dt
import random

from hearthcast.plans import audience
from hearthcast.sources.partitions import PartitionedStage
from hearthcast.sources.stages import StageStore

SCHEMA = "request_id long, kind string, city string, cities array<string>, received_at timestamp"


def requests(spark, rows):
    return spark.createDataFrame([(i, k, c, cs, dt.datetime(2025, m, d, 23, 59, tzinfo=dt.timezone.utc)) for i, k, c, cs, m, d in rows], SCHEMA)


def test_months_added_one_at_a_time_give_the_totals_of_one_run(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "predict", f"Town {rng.randrange(4000)}", None, 1 + i // 3000, 1 + i % 28) for i in range(9000)]
    rows += [(9001, "batch", None, ["Town 1", " town 1 ", None, "?", "New"], 4, 30), (9002, "rank", None, None, 5, 1), (0, *rows[0][1:])]
    stored = PartitionedStage(StageStore(spark, str(tmp_path / "s")), "names", "month")
    for month in range(1, 6):
        arrived = [r for r in rows if r[4] <= month]
        assert audience.add_requests(stored, requests(spark, arrived)) == [202500 + month]
    assert audience.add_requests(stored, requests(spark, rows)) == []
    got = audience.to_date(stored.read()).orderBy("month").collect()
    assert [r.month for r in got] == [dt.date(2025, m, 1) for m in range(1, 6)]
    assert [r.names for r in got] == [3000, 3000, 3000, 3, 0]
    seen = set()
    for r in got[:3]:
        own = {x[2] for x in rows[:9000] if x[4] == r.month.month}
        seen |= own
        assert abs(r.month_cities / len(own) - 1) < 0.03 and abs(r.cities_to_date / len(seen) - 1) < 0.03
    assert [r.month_cities for r in got[3:]] == [2, 0] and got[4].cities_to_date == got[3].cities_to_date


def test_late_part_of_a_month_is_added_from_that_month_on(spark, tmp_path):
    stored = PartitionedStage(StageStore(spark, str(tmp_path / "s")), "names", "month")
    first = [(1, "predict", "A", None, 1, 5), (2, "predict", "B", None, 2, 5)]
    audience.add_requests(stored, requests(spark, first))
    # Without the requests of January, whose sketch is stored.
    assert audience.add_requests(stored, requests(spark, [first[1], (3, "predict", "C", None, 2, 20)])) == [202502]
    assert [tuple(r)[1:] for r in audience.to_date(stored.read()).orderBy("month").collect()] == [(1, 1, 1), (2, 2, 3)]
