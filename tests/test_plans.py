"""Plan shape: no Python UDF, no Cartesian product, filters and columns pushed to the scan."""

import pytest

from hearthcast.operators import eligibility, features, panel
from hearthcast.plans import inputs, jobs
from hearthcast.sources.stages import StageStore

JOBS = [
    "eligible_metro_cities", "city_month_panel", "snapshot_matrix_5y", "city_year_education_index",
    "rank_requests", "predict_batch_requests", "request_validation_errors", "growth_map_layer",
    "value_revision_upsert", "late_revision_audit", "metro_growth_summary",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SLOW = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [bad for bad in SLOW if bad in plan]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.request_dedup(spark, small_dir))
    assert "sent_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_year_filter_reaches_scan_of_stored_matrix(spark, tmp_path, small_dir):
    store = StageStore(spark, str(tmp_path / "s"))
    store.write("m5", inputs.matrix(spark, small_dir, 5), partition_by=["snapshot_year"])
    plan = _plan(store.read("m5").filter("snapshot_year = 2015"))
    assert "PartitionFilters: [isnotnull(snapshot_year" in plan


def test_stored_stages_are_built_from_a_filtered_scan(spark, small_dir):
    eligible = eligibility.eligible_places(inputs.wide(spark, small_dir))
    for stage in (eligible, features.snapshot_matrix(panel.annual_from_wide(eligible), 5)):
        plan = _plan(stage)
        assert "EqualTo(State,TX)" in plan and "IsNotNull(Metro)" in plan
        assert not [bad for bad in SLOW if bad in plan]


def test_month_cells_are_counted_without_a_call_per_cell(spark, small_dir):
    assert "lambdafunction" not in _plan(eligibility.eligible_places(inputs.wide(spark, small_dir)))


@pytest.mark.parametrize("series", [panel.build_panel, panel.annual_from_wide])
def test_city_keys_are_made_before_places_become_many_rows(spark, small_dir, series):
    plan = _plan(series(inputs.wide(spark, small_dir)))
    assert "regexp_replace" not in plan[:plan.index("Generate")]
