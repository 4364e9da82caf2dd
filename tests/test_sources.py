"""CSV readers: mixed header layouts by name, and the wide table with junk cells."""

import pytest

from hearthcast.operators import education
from hearthcast.sources import assessments, wide


def _write(path, text):
    path.write_text(text, encoding="utf-8")


def test_csv_folder_matches_columns_by_name(spark, tmp_path):
    folder = tmp_path / "staar"
    folder.mkdir()
    # Two made-up layouts with different column orders; only the campus layout has a year column.
    _write(folder / "staar_2019_campus.csv",
           "campus,City,Total Students,% Meets Grade Level,pct_masters_grade_level,year\n"
           "1,Austin,100,50,20,2018\n1,Austin,300,70,40,2018\n")
    _write(folder / "staar_2019_district.csv",
           "students_masters_grade_level,students_meets_grade_level,total_enrollment,city,district\n"
           "10,*,50,Austin,9\n20,60,100,\"Round Rock\",8\n")
    df = assessments.read_csv_directory(spark, str(folder))
    rows = {(r.source_file, r.city, r.year) for r in df.select("source_file", "city", "year").collect()}
    assert ("staar_2019_campus.csv", "Austin", 2018) in rows
    assert ("staar_2019_district.csv", "Round Rock", 2019) in rows
    idx = {(r.city_norm, r.year): r for r in education.education_index(
        education.standardized_rows({"files": df})).collect()}
    assert idx[("AUSTIN", 2018)].staar_meets == pytest.approx(65.0)
    assert idx[("ROUND ROCK", 2019)].staar_masters == pytest.approx(20.0)


def test_csv_folder_without_files_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        assessments.read_csv_directory(spark, str(tmp_path))


def test_wide_csv_types_months_and_nulls_junk(spark, tmp_path):
    path = tmp_path / "wide.csv"
    _write(path, "RegionID,RegionName,State,Metro,2000-01,2000-02\n1,\"Reno, West\",TX,M,100,N/A\n2,X,TX,M,abc,5\n")
    df = wide.read_wide_csv(spark, str(path))
    assert dict(df.dtypes)["2000-01"] == "double"
    rows = {r.RegionID: (r.RegionName, r["2000-01"], r["2000-02"]) for r in df.collect()}
    assert rows == {1: ("Reno, West", 100.0, None), 2: ("X", None, 5.0)}
    labels = [m.label for m in wide.month_columns(df.columns)]
    assert labels == ["2000-01", "2000-02"]


def test_no_month_column_is_an_error():
    with pytest.raises(ValueError):
        wide.month_columns(["RegionID", "RegionName"])
