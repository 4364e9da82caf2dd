"""Training doesn't depend on input partitions, stored models follow their inputs, and written files keep every field."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from hearthcast.operators import model, revisions
from hearthcast.plans import inputs, refresh
from hearthcast.sources.assessments import read_csv_directory
from hearthcast.sources.stages import StageStore
from hearthcast.sources.wide import read_wide_csv

FAST = model.BoostParams(trees=6, partitions=4)


def test_same_rows_give_the_same_model_however_they_are_partitioned(spark):
    rows = spark.range(3000).select(
        F.concat(F.lit("CITY "), F.col("id") % 150).alias("city_norm"),
        (2000 + F.floor(F.col("id") / 150)).cast("int").alias("snapshot_year"),
        (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("price_level"),
    ).withColumn("y", F.col("price_level") * F.col("price_level"))
    predictions = []
    for parts in (1, 7):
        fitted = model.fit(rows.repartition(parts, F.rand(parts)), ["price_level"], "y", FAST)
        scored = model.model_scorer(fitted, ["price_level"])(rows).orderBy("snapshot_year", "city_norm")
        predictions.append([r.predicted_cagr for r in scored.select("predicted_cagr").collect()])
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize("years", [0, 1])
def test_too_few_years_to_split_are_an_error(spark, years):
    rows = spark.range(years).select(F.col("id").cast("int").alias("snapshot_year"))
    with pytest.raises(Exception, match="fewer than two distinct snapshot years"):
        model.year_roles(rows).collect()


def test_store_follows_each_of_its_tables(spark, small_dir, tmp_path):
    for table in ("home_values", "campus_results"):
        shutil.copyfile(f"{small_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    both = ("home_values", "campus_results")
    prices, education = inputs.store(spark, str(tmp_path)).root, inputs.store(spark, str(tmp_path), both).root
    assert inputs.store(spark, str(tmp_path), both).root == education
    spark.range(3).toPandas().to_parquet(tmp_path / "campus_results.parquet")
    assert inputs.store(spark, str(tmp_path)).root == prices
    assert inputs.store(spark, str(tmp_path), both).root != education


def test_retired_stage_has_no_current_version(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    store.write("models/growth_5y/small", spark.range(2))
    store.write("models/growth_10y/small", spark.range(2))
    store.retire("models/growth_5y")
    assert not store.exists("models/growth_5y/small") and store.exists("models/growth_10y/small")
    store.write("models/growth_5y/small", spark.range(1))
    assert store.read("models/growth_5y/small").count() == 1


def test_csv_stage_has_a_header_and_json_keeps_nulls(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    store.write("export", spark.range(2).coalesce(1), fmt="csv")
    [part] = (tmp_path / "store").glob("export/v*/part-*.csv")
    assert part.read_text().split() == ["id", "0", "1"] and store.read("export", "csv").columns == ["id"]
    record = '{"city":"A","year":2015,"horizon_years":5,"predicted_cagr":0.1,"features":{"price_level":1.0,"price_momentum_3y":null}}'
    records = spark.createDataFrame([(1, 1, record)], "request_id long, position int, record string")
    refresh.write_prediction_records(records, store)
    [part] = [p for p in (tmp_path / "store").glob("prediction_records/v*/part-*.json") if p.stat().st_size]
    assert json.loads(part.read_text())["record"]["features"] == {"price_level": 1.0, "price_momentum_3y": None}


def test_as_of_is_utc_in_any_session_time_zone(spark):
    feed = spark.createDataFrame([(1, "2025-01-31", 5.0, 1_700_000_000, 1_700_000_000)], "RegionID long, date string, zhvi double, r long, i long")
    feed = feed.select("RegionID", "date", "zhvi", F.timestamp_seconds("r").alias("released_at"), F.timestamp_seconds("i").alias("ingested_at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            counts = [revisions.values_as_of(feed, t).count() for t in ("2023-11-14 22:13:19", "2023-11-14 22:13:20")]
            assert counts == [0, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_files_are_checked_one_by_one(spark, tmp_path):
    (tmp_path / "staar_2019.csv").write_text("city,total_students,pct_meets,pct_masters\nA,1,2,3\n")
    assert read_csv_directory(spark, str(tmp_path)).count() == 1
    (tmp_path / "staar_2021.csv").write_text("city,total_students,pct_meets\nA,1,2\n")
    with pytest.raises(ValueError, match="pct_masters: .*staar_2021.csv"):
        read_csv_directory(spark, str(tmp_path))


def test_wide_csv_takes_plain_numbers_only(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("RegionID,2020-01-31,2020-02-29,2020-03-31\n1,12d,12.5,NaN\n")
    row = read_wide_csv(spark, str(tmp_path / "wide.csv")).first()
    assert list(row)[1:] == [None, 12.5, None]
