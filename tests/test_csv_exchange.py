"""CSV stages give back what was written, and CSV folders are checked file by file; all rows are made up."""

import glob

import pytest

from hearthcast.plans import jobs, refresh
from hearthcast.sources.stages import StageStore

TEXTS = ['a,b', 'say "x"', "tab\tinside", "  spaces  ", "two\nlines", "back\\slash", "cr\r\nlf", None]


def test_exported_texts_and_numbers_read_back_unchanged(spark, tmp_path):
    rows = [(i, t, 0.1 + i / 3) for i, t in enumerate(TEXTS)]
    stage = spark.createDataFrame(rows, "id int, text string, x double")
    store = StageStore(spark, str(tmp_path / "no" / "such" / "parent"))
    report = refresh.export_csv(spark, {"stage": stage, "empty": stage.limit(0)}, store)
    assert [tuple(r) for r in report.collect()] == [("stage", "id,text,x", 8, None, None), ("empty", "id,text,x", 0, None, None)]
    back = sorted((int(r.id), r.text, float(r.x)) for r in store.read("stage", "csv").collect())
    assert back == rows
    assert store.read("empty", "csv").columns == ["id", "text", "x"]
    for file in glob.glob(f"{store.root}/*/v*/part-*"):
        assert open(file, encoding="utf-8").readline() == "id,text,x\n"


def test_exported_matrix_ascends_through_its_files(spark, tmp_path):
    rows = [(f"C{i % 70:02d}", 2000 + i // 70, float(i)) for i in range(700)]
    matrix = spark.createDataFrame(rows, "city_norm string, snapshot_year int, price_level double").repartition(5)
    store = StageStore(spark, str(tmp_path / "store"))
    first = refresh.export_csv(spark, {"matrix": matrix}, store).first()
    assert (first.rows, first.first_city, first.last_city) == (700, "C00", "C69")
    lines = [line.split(",") for file in sorted(glob.glob(f"{store.current('matrix')}/part-*"))
             for line in open(file, encoding="utf-8").read().splitlines()[1:]]
    assert [(c, int(y)) for c, y, _ in lines] == sorted((c, y) for c, y, _ in rows)


def test_each_file_of_a_folder_is_judged_by_its_own_header(spark, tmp_path):
    (tmp_path / "full_2019.csv").write_text(
        'city,enrollment,meets,masters\n"Austin, TX",10,50,20\n"Two\nlines",10,50,20\n"Two\nlines",10,50,20\n')
    (tmp_path / "again (1) 2021.csv").write_text("city,enrollment,meets,masters\nAustin,10,50,20\n")
    (tmp_path / "no_masters.csv").write_text("city,enrollment,meets\nAustin,10,50\n")
    (tmp_path / "header only (1) 2020.csv").write_text("city,enrollment,meets,masters\n")
    report = jobs.assessment_folder_report(spark, {"files": str(tmp_path)})
    assert sorted(tuple(r) for r in report.collect()) == [
        ("files", "again (1) 2021.csv", 1, []),
        ("files", "full_2019.csv", 3, []),
        ("files", "header only (1) 2020.csv", 0, []),
        ("files", "no_masters.csv", 1, ["pct_masters", "year"]),
    ]
    with pytest.raises(ValueError, match="pct_masters, year: no_masters.csv"):
        jobs.education_index_from_folders(spark, {"files": str(tmp_path)})


def test_index_of_complete_folders(spark, tmp_path):
    # In a URI this name reads "x%202019+a.csv", which seems to hold the year 2020.
    (tmp_path / "x 2019+a.csv").write_text("city,enrollment,meets,masters\nAustin,10,50,20\nAustin,30,70,40\n")
    row = jobs.education_index_from_folders(spark, {"files": str(tmp_path)}).first()
    assert (row.city_norm, row.year, row.staar_meets, row.enrollment) == ("AUSTIN", 2019, 65.0, 40.0)
    with pytest.raises(FileNotFoundError):
        jobs.education_index_from_folders(spark, {"files": str(tmp_path / "missing")})
