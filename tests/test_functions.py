"""Hand-computed cases for the column expressions."""

from pyspark.sql import functions as F

from hearthcast.functions import keys, numbers, symbols


def _col(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_city_key_deletes_other_characters(spark):
    # Made-up place names with punctuation, accents, tabs and nulls.
    got = _col(spark, ["  St. Mary's  Park ", "Bruceville-Eddy", "Cañon", "a\tb", None, ""], keys.city_key)
    assert got == ["ST MARYS PARK", "BRUCEVILLEEDDY", "CAON", "AB", "", ""]


def test_geo_key_replaces_other_characters(spark):
    got = _col(spark, ["  St. Mary's  Park ", "Bruceville-Eddy", "Cañon", "a\tb", None], keys.geo_key)
    assert got == ["ST MARY S PARK", "BRUCEVILLE EDDY", "CA ON", "A B", ""]


def test_keys_are_idempotent(spark):
    raw = ["  St. Mary's  Park ", "Bruceville-Eddy", "x--y", " a  b ", "Ünïcode Town"]
    once = _col(spark, raw, keys.city_key)
    assert _col(spark, once, keys.city_key) == once
    g = _col(spark, raw, keys.geo_key)
    assert _col(spark, g, keys.geo_key) == g


def test_parse_decimal_accepts_only_plain_numbers(spark):
    got = _col(spark, [" 12 ", "1e3", "45.5", "-3", "1,234", "45%", "*", "NaN", "12d", "<5", "", None], numbers.parse_decimal)
    assert got == [12.0, 1000.0, 45.5, -3.0] + [None] * 8


def test_cagr_cases(spark):
    df = spark.createDataFrame(
        [(100.0, 121.0, 2), (100.0, 800.0, 3), (0.0, 5.0, 3), (5.0, -1.0, 3), (5.0, 5.0, 0)], "a double, b double, n int"
    )
    got = [r[0] for r in df.select(numbers.cagr("a", "b", F.col("n"))).collect()]
    assert abs(got[0] - 0.1) < 1e-12 and abs(got[1] - 1.0) < 1e-12
    assert got[2:] == [None, None, None]


def test_bands_stops_and_radii(spark):
    df = spark.createDataFrame([(-0.06,), (-0.05,), (0.0,), (0.08,), (None,)], "x double")
    assert [r[0] for r in df.select(symbols.growth_band("x")).collect()] == [1, 2, 3, 7, 3]
    df2 = spark.createDataFrame([(-0.01,), (0.03,), (0.2,)], "x double")
    rows = df2.select(symbols.growth_stop("x"), symbols.marker_radius("x"), symbols.stop_color("x")).collect()
    assert [r[0] for r in rows] == [0.0, 0.03, 0.12]
    assert [r[1] for r in rows] == [6.0, 12.0, 30.0]
    assert [r[2] for r in rows] == ["#4575b4", "#91bfdb", "#d73027"]


def test_report_formats(spark):
    df = spark.createDataFrame([(0.0425, 250000.5, None), (-0.0123, 1234567.49, 0.1)], "p double, price double, m double")
    rows = df.select(
        symbols.percent_text("p"), symbols.whole_number_text("price"), symbols.percent_text("m")
    ).collect()
    assert tuple(rows[0]) == ("4.25%", "250,001", "N/A")
    assert tuple(rows[1]) == ("-1.23%", "1,234,567", "10.00%")
