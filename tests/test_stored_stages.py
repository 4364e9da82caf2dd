"""Stages stored once per state of the input files; rows are made up."""

import shutil

import pytest

from hearthcast.operators import eligibility
from hearthcast.plans import inputs, jobs


@pytest.fixture
def own_dir(small_dir, tmp_path):
    """A copy of the tables that a test may change."""
    for name in ("home_values", "forecast_requests", "geo_points"):
        source = f"{small_dir}/{name}.parquet"
        try:
            shutil.copytree(source, tmp_path / f"{name}.parquet")
        except NotADirectoryError:
            shutil.copyfile(source, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_jobs_read_stored_stages_instead_of_raw_prices(spark, own_dir):
    jobs.snapshot_matrix_5y(spark, own_dir)
    jobs.snapshot_matrix_10y(spark, own_dir)
    for job in (jobs.rank_requests, jobs.predict_city_requests, jobs.map_layer_all_years, jobs.realized_growth_leaders):
        assert not [f for f in job(spark, own_dir).inputFiles() if "home_values" in f]


def test_changed_prices_get_new_stages(spark, own_dir):
    before = jobs.snapshot_matrix_5y(spark, own_dir).count()
    half = spark.read.parquet(f"{own_dir}/home_values.parquet").filter("State <> 'TX'").toPandas()
    half.to_parquet(f"{own_dir}/more.parquet")
    spark.read.parquet(f"{own_dir}/more.parquet").write.mode("overwrite").parquet(f"{own_dir}/home_values.parquet")
    # No place qualifies now, and empty stages can be read like others.
    assert before > 0 and jobs.snapshot_matrix_5y(spark, own_dir).collect() == []
    assert inputs.stacked(spark, own_dir).count() == 0


def test_copies_of_a_place_agree_only_if_all_columns_do(spark):
    rows = [(1, "A", None), (1, "A", None), (2, "B", 1.0), (2, "B", None), (3, "C", 2.0), (None, "D", 1.0), (None, "D", 1.0)]
    wide = spark.createDataFrame(rows, "RegionID bigint, RegionName string, m_2020_01_31 double")
    got = {r.RegionID: (r.copies, r.identical) for r in eligibility.duplicate_region_rows(wide).collect()}
    assert got == {1: (2, True), 2: (2, False), None: (2, True)}
