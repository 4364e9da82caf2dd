"""Index changes after re-downloads, nearest city names and release delays on small rows made up for these tests."""

from datetime import datetime, timedelta, timezone

from hearthcast.operators import education, revisions, suggestions

CAMPUS = "city string, value string, source_file string"


def test_latest_download_replaces_its_file_whole(spark):
    rows = spark.createDataFrame([("A", "1", "old.csv"), ("B", "1", "old.csv"), ("C", "1", "kept.csv"), ("C", "1", "kept.csv")], CAMPUS)
    downloads = spark.createDataFrame(
        [("A", "2", "old.csv", 1), ("A", "3", "old.csv", 2), ("A", "3", "old.csv", 2), ("D", "1", "new.csv", 1)],
        CAMPUS + ", downloaded_at int",
    )
    got = sorted(tuple(r) for r in education.replace_files(rows, downloads).collect())
    assert got == [("A", "3", "old.csv"), ("A", "3", "old.csv"), ("C", "1", "kept.csv"), ("C", "1", "kept.csv"), ("D", "1", "new.csv")]


def test_index_changes_name_added_removed_and_updated_city_years(spark):
    schema = "city_norm string, year int, edu_index double, staar_meets double, staar_masters double, enrollment double"
    same, gone, old = ("A", 2020, 5.0, 6.0, 4.0, 10.0), ("", 2020, 5.0, 6.0, 4.0, 10.0), ("C", 2020, 5.0, 6.0, 4.0, 10.0)
    fresh, new = ("D", 2020, 5.0, 6.0, 4.0, 10.0), ("C", 2020, 5.0, 6.0, 4.0, 11.0)
    rounding = ("A", 2020, 5.0 + 1e-12, 6.0, 4.0, 10.0)
    changes = education.index_changes(
        spark.createDataFrame([same, gone, old], schema), spark.createDataFrame([rounding, fresh, new], schema)
    )
    got = {r.city_norm: (r.change, r.old_enrollment, r.new_enrollment) for r in changes.collect()}
    assert got == {"": ("removed", 10.0, None), "C": ("updated", 10.0, 11.0), "D": ("added", None, 10.0)}


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_nearest_known_city_equals_comparing_every_pair(spark):
    known = ["A", "AB", "WACO", "TYLER", "TAYLOR", "ROUND ROCK", "SAN ANTONIO", "SAN ANGELO", "EL PASO"]
    names = ["B", "ABC", "ABCD", "WAC", "WAXO", "TYLOR", "TALER", "ROUNDROCK", "RUOND ROCK", "XXROUND ROCK",
             "SAN ANTONI", "AN ANTONIOS", "EL PASO TX", "PASO", "L PAS", "HOUSTON"]
    got = suggestions.nearest_known(
        spark.createDataFrame([(n,) for n in names], "name string"),
        spark.createDataFrame([(k,) for k in known], "city string"),
    )
    best = {n: min((_distance(n, k), k) for k in known) for n in names}
    assert {r.name: (r.distance, r.suggestion) for r in got.collect()} == {n: b for n, b in best.items() if b[0] <= 2}


def test_release_delays_fall_in_the_utc_week_of_release(spark):
    monday = datetime(2025, 3, 3, tzinfo=timezone.utc)
    week = timedelta(days=7)
    delays = [timedelta(seconds=s + 0.5) for s in range(98)] + [week, week + timedelta(microseconds=1)]
    rows = [(i, "2025-01-31", 1.0, monday, monday + d) for i, d in enumerate(delays)]
    rows += rows[:3] + [(1, "2025-01-31", None, monday - timedelta(seconds=1), monday)]
    feed = spark.createDataFrame(rows, "RegionID int, date string, zhvi double, released_at timestamp, ingested_at timestamp")
    got = sorted(tuple(r) for r in revisions.lateness_by_release_week(feed).collect())
    assert got == [
        (datetime(2025, 2, 24).date(), 1, 1, 1, 1, 1, 0),
        (monday.date(), 100, 49, 89, 604800, 604800, 1),
    ]
