"""Stage-writing jobs: stored stages equal the jobs' results, and a re-run replaces them."""

from hearthcast.operators import model, panel
from hearthcast.plans import inputs, jobs, refresh
from hearthcast.sources.stages import StageStore
from hearthcast.testing import normalise

# A short ensemble keeps this test fast; the library default stays at 300 trees.
FAST = model.BoostParams(trees=10)


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_prices_to_models_writes_every_stage(spark, small_dir, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    metrics = refresh.prices_to_models(spark, inputs.wide(spark, small_dir), store, FAST)
    assert sorted(r.horizon_years for r in metrics.collect()) == [5, 10]
    assert _rows(store.read("panel").select("RegionID", "RegionName", "State", "Metro", "date", "year", "zhvi", "city_norm")) \
        == _rows(jobs.city_month_panel(spark, small_dir))
    assert _rows(refresh.read_matrix(store, 5)) == _rows(jobs.snapshot_matrix_5y(spark, small_dir))
    assert _rows(refresh.read_matrix(store, 10)) == _rows(jobs.snapshot_matrix_10y(spark, small_dir))
    report = {r.stage: r.rows for r in store.read("run_report").collect()}
    assert report["panel"] == jobs.city_month_panel(spark, small_dir).count()
    first = store.current("panel")
    refresh.prices_to_models(spark, inputs.wide(spark, small_dir), store, FAST)
    assert store.current("panel") != first
    assert _rows(store.read("panel")) == _rows(spark.read.parquet(first))


def test_revisions_replace_stored_panel_idempotently(spark, small_dir, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    store.write("panel", jobs.city_month_panel(spark, small_dir))
    refresh.write_matrices(store, store.read("panel"))
    feed = inputs.table(spark, small_dir, "value_revisions")
    refresh.apply_revisions(spark, feed, store)
    once = _rows(store.read("panel"))
    assert once == _rows(jobs.value_revision_upsert(spark, small_dir).join(
        jobs.city_month_panel(spark, small_dir).select("RegionID", "date", "RegionName", "State", "Metro"),
        ["RegionID", "date"]).select(*store.read("panel").columns))
    refresh.apply_revisions(spark, feed, store)
    assert _rows(store.read("panel")) == once
    assert store.read("matrix_changes").count() == 0


def test_education_refresh_writes_index_and_quarantine(spark, small_dir, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    frames = {s: inputs.table(spark, small_dir, s) for s in ("campus_results", "district_results")}
    refresh.education_refresh(spark, frames, store)
    assert _rows(store.read("education_index")) == _rows(jobs.city_year_education_index(spark, small_dir))
    assert store.read("education_quarantine").count() == jobs.assessment_row_quarantine(spark, small_dir).count()


def test_matrices_are_the_same_from_places_and_from_the_panel(spark, tmp_path):
    stores = [StageStore(spark, str(tmp_path / name)) for name in ("places", "panel")]
    # Made-up places: two share a name, one has none; cells are empty, NaN, zero and negative.
    months = [f"m_{year}_{month}" for year in range(2000, 2014) for month in ("06_30", "12_31")]
    cells = [[float(100 + 7 * i * place) for i in range(len(months))] for place in range(1, 6)]
    cells[0][5::7], cells[1][3::4], cells[2][8], cells[3][9] = [None] * 4, [float("nan")] * 7, 0.0, -5.0
    names = ["Oak Hill", "OAK  HILL", "Elm-Town", "Ash", None]
    rows = [(i, name, "TX", "Made-up Metro", *row) for i, (name, row) in enumerate(zip(names, cells))]
    columns = "RegionID long, RegionName string, State string, Metro string, " + ", ".join(f"{m} double" for m in months)
    eligible = spark.createDataFrame(rows, columns)
    counts = [refresh.write_annual_matrices(stores[0], panel.annual_from_wide(eligible)),
              refresh.write_matrices(stores[1], panel.build_panel(eligible))]
    assert counts[0] == counts[1]
    for h in (5, 10):
        assert _rows(refresh.read_matrix(stores[0], h)) == _rows(refresh.read_matrix(stores[1], h))
