"""Enrollment-weighted city-year school index.

Campus and district rows are standardised by header name, typed, and folded
into per-city-year weighted sums in one hash aggregate: partial sums are
combined map-side, so a city holding a large share of the rows costs one
row per partition in the shuffle, not one per assessment row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key
from hearthcast.functions.numbers import parse_decimal
from hearthcast.sources.assessments import header_mapping, resolve_year, standardize_columns

INDEX_COLUMNS = ["city_norm", "year", "edu_index", "staar_meets", "staar_masters", "enrollment"]


def standardized_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """All assessment rows of every source as one typed table, repeats kept.

    Columns: source, source_file, grade, city, city_norm, year, year_origin,
    enrollment, pct_meets, pct_masters (doubles), and the raw texts
    raw_enrollment, raw_meets, raw_masters.
    """
    parts = []
    for source, df in frames.items():
        std = resolve_year(standardize_columns(df))
        grade = F.col("grade") if "grade" in std.columns else F.lit(None).cast("string")
        parts.append(
            std.select(
                F.lit(source).alias("source"),
                "source_file",
                grade.alias("grade"),
                "city",
                city_key("city").alias("city_norm"),
                "year",
                "year_origin",
                parse_decimal("enrollment").alias("enrollment"),
                parse_decimal("pct_meets").alias("pct_meets"),
                parse_decimal("pct_masters").alias("pct_masters"),
                F.col("enrollment").alias("raw_enrollment"),
                F.col("pct_meets").alias("raw_meets"),
                F.col("pct_masters").alias("raw_masters"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def usable(rows: DataFrame) -> DataFrame:
    return rows.filter(
        F.col("year").isNotNull()
        & (F.col("enrollment") > 0)
        & F.col("pct_meets").isNotNull()
        & F.col("pct_masters").isNotNull()
    )


def education_index(rows: DataFrame) -> DataFrame:
    """Per (city_norm, year): weighted mean composite, meets and masters, and the total weight.

    The empty key '' is a group like any other.
    """
    w, m, s = F.col("enrollment"), F.col("pct_meets"), F.col("pct_masters")
    agg = usable(rows).groupBy("city_norm", "year").agg(
        F.sum(w).alias("_w"),
        F.sum(w * (m + s) / F.lit(2.0)).alias("_wc"),
        F.sum(w * m).alias("_wm"),
        F.sum(w * s).alias("_ws"),
    )
    return agg.select(
        "city_norm",
        "year",
        (F.col("_wc") / F.col("_w")).alias("edu_index"),
        (F.col("_wm") / F.col("_w")).alias("staar_meets"),
        (F.col("_ws") / F.col("_w")).alias("staar_masters"),
        F.col("_w").alias("enrollment"),
    )


def quarantine(rows: DataFrame) -> DataFrame:
    """Rows the index cannot use, with the first failing check."""
    reason = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("enrollment").isNull(), "bad_enrollment")
        .when(F.col("enrollment") <= 0, "non_positive_enrollment")
        .when(F.col("pct_meets").isNull() | F.col("pct_masters").isNull(), "bad_metric")
    )
    return (
        rows.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("source", "source_file", "city", "raw_enrollment", "raw_meets", "raw_masters", "reason")
    )


def year_resolution(rows: DataFrame) -> DataFrame:
    """Distinct (source, source_file, year) with the origin of the year and the row count."""
    return rows.groupBy("source", "source_file", "year").agg(
        F.first("year_origin").alias("origin"), F.count(F.lit(1)).alias("rows")
    )


def header_table(frames: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """(source, header, standard) for every header of every source."""
    return [(src, h, std) for src, df in frames.items() for h, std in header_mapping(df.columns)]


def replace_files(rows: DataFrame, downloads: DataFrame) -> DataFrame:
    """``rows`` with each file in ``downloads`` replaced whole by its latest download; unknown files are added."""
    latest = downloads.groupBy("source_file").agg(F.max("downloaded_at").alias("downloaded_at"))
    newest = downloads.join(latest, ["source_file", "downloaded_at"], "left_semi").select(*rows.columns)
    return rows.join(latest, "source_file", "left_anti").select(*rows.columns).unionByName(newest)


def index_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """City-years that two runs of the index don't share, or whose values differ by more than ``tolerance`` (relative)."""
    key, values = INDEX_COLUMNS[:2], INDEX_COLUMNS[2:]
    o = old.select(*key, *[F.col(c).alias(f"old_{c}") for c in values])
    n = new.select(*key, *[F.col(c).alias(f"new_{c}") for c in values])
    differs = F.lit(False)
    for c in values:
        a, b = F.col(f"old_{c}"), F.col(f"new_{c}")
        differs = differs | (F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b)))
    change = (
        F.when(F.col("old_enrollment").isNull(), "added")
        .when(F.col("new_enrollment").isNull(), "removed")
        .when(differs, "updated")
    )
    return o.join(n, key, "full_outer").withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *key, "change", *[f"{run}_{c}" for c in values for run in ("old", "new")]
    )


def missing_years(index: DataFrame, requested: DataFrame) -> DataFrame:
    """Requested years (column ``year``) with no index row at all."""
    return requested.join(index.select("year").distinct(), "year", "left_anti")


def duplicate_files(frames: dict[str, DataFrame]) -> DataFrame:
    """Pairs of files of one source whose sets of distinct rows (file name left out) are equal.

    Each file gets an order-independent fingerprint of its distinct rows
    (row count, XOR and sum of two row hashes). Only files with equal
    fingerprints become candidate pairs, and each candidate pair is then
    confirmed exactly by joining its rows on every column. No file is
    compared with every other file.
    """
    out = None
    for source, df in frames.items():
        cols = [c for c in df.columns if c != "source_file"]
        rows = df.select("source_file", *cols).distinct()
        fp = rows.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.bit_xor(F.xxhash64(*cols)).alias("_x"),
            F.sum(F.hash(*cols).cast("bigint")).alias("_s"),
        )
        a, b = fp.alias("a"), fp.alias("b")
        cand = a.join(
            b,
            (F.col("a.rows") == F.col("b.rows")) & (F.col("a._x") == F.col("b._x")) & (F.col("a._s") == F.col("b._s"))
            & (F.col("a.source_file") > F.col("b.source_file")),
        ).select(F.col("a.source_file").alias("file_a"), F.col("b.source_file").alias("file_b"), F.col("a.rows").alias("rows"))
        ra = rows.withColumnRenamed("source_file", "file_a")
        rb = rows.withColumnRenamed("source_file", "file_b")
        left = ra.join(cand, "file_a")
        cond = [left["file_b"] == rb["file_b"]] + [left[c].eqNullSafe(rb[c]) for c in cols]
        matched = left.join(rb, cond).groupBy(left["file_a"], left["file_b"], left["rows"]).agg(F.count(F.lit(1)).alias("_m"))
        confirmed = matched.filter(F.col("_m") == F.col("rows")).select(
            F.lit(source).alias("source"),
            F.col("file_a").alias("source_file"),
            F.col("file_b").alias("same_as"),
            "rows",
        )
        out = confirmed if out is None else out.unionByName(confirmed)
    return out
