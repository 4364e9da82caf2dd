"""Assessment files: header mapping, year resolution and a CSV folder reader.

Campus and district files name the same measures differently. Headers are
mapped to four standard names by rules on the header text, always by name
and never by position. The assessment year comes from a ``year`` column when
the layout has one, otherwise from the first ``20dd`` in the file name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

STANDARD_NAMES = ("city", "enrollment", "pct_meets", "pct_masters")
ENROLLMENT_HEADERS = ("enrollment", "total_enrollment", "total_students")
_MEETS_PREFIX = re.compile(r"^(pct_|students_)?meets")
_MASTERS_PREFIX = re.compile(r"^(pct_|students_)?masters")
YEAR_IN_NAME = r"(20[0-9]{2})"


def _header_key(header: str) -> str:
    return re.sub(r"\s", "_", header.strip().lower())


def standard_header(header: str) -> str:
    """Standard name of one header, or the header itself when no rule matches.

    Rules, first match wins, on the lower-cased trimmed header with white
    space read as '_': exactly 'city'; one of the enrollment spellings;
    'meets' after an optional 'pct_' or 'students_', or containing
    'meets_grade_level'; the same for 'masters'.
    """
    h = _header_key(header)
    if h == "city":
        return "city"
    if h in ENROLLMENT_HEADERS:
        return "enrollment"
    if _MEETS_PREFIX.match(h) or "meets_grade_level" in h:
        return "pct_meets"
    if "masters_grade_level" in h or _MASTERS_PREFIX.match(h):
        return "pct_masters"
    return header


def header_mapping(columns: list[str]) -> list[tuple[str, str]]:
    """(header, standard) for every header; raises when two headers map to one name."""
    pairs = [(c, standard_header(c)) for c in columns]
    seen: dict[str, str] = {}
    for header, std in pairs:
        if std in seen:
            raise ValueError(f"headers '{seen[std]}' and '{header}' both map to '{std}'")
        seen[std] = header
    return pairs


def has_year_column(columns: list[str]) -> bool:
    """Only a header exactly 'year' is a year column ('Year' or 'school_year' are not)."""
    return "year" in columns


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename mapped headers to their standard names; other columns pass through.

    A stray ``Year`` is renamed away so that Spark's case-insensitive
    resolution cannot mistake it for the year column.
    """
    pairs = header_mapping(df.columns)
    names = []
    for header, std in pairs:
        if std == header and header.lower() == "year" and header != "year":
            std = f"_{header}_unused"
        names.append(std)
    return df.toDF(*names)


def read_file_name() -> Column:
    """Name of the file a row was read from; Spark gives it as part of a URI, with a space as ``%20``."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def file_stem(c: Column) -> Column:
    """File name without folders and without its extension."""
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def resolve_year(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``year`` (int) and ``year_origin`` to standardised rows.

    A layout with a year column uses its trimmed value; otherwise the first
    ``20dd`` in the file name is used and a file without one fails the job.
    """
    if has_year_column(df.columns):
        return df.withColumns(
            {"year": F.trim(F.col("year")).try_cast("int"), "year_origin": F.lit("column")}
        )
    found = F.regexp_extract(file_stem(F.col(file_col)), YEAR_IN_NAME, 1)
    year = F.when(found == "", F.raise_error(F.concat(F.lit("no year in file name: "), F.col(file_col)))).otherwise(
        found.cast("int")
    )
    return df.withColumns({"year": year.cast("int"), "year_origin": F.lit("file_name")})


def _hadoop_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"no such folder: {folder}")
    files = [s.getPath().toString() for s in fs.listStatus(path) if s.isFile()]
    return sorted(f for f in files if f.lower().endswith(suffix))


def _header_lines(spark: SparkSession, folder: str) -> dict[str, str]:
    """The first line of each CSV file by its name, found by tasks over the files."""
    lines = spark.read.option("pathGlobFilter", "*.[cC][sS][vV]").text(folder)
    # A task reads its part of a file in order, and the part at 0 holds the header.
    first = lines.where("_metadata.file_block_start = 0").select(
        read_file_name().alias("name"), "value", F.monotonically_increasing_id().alias("at")
    )
    found = first.groupBy("name").agg(F.min_by("value", "at")).collect()
    return {name: line.lstrip("\ufeff") for name, line in found}


def _layouts(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of a folder by their header; the driver lists the files but opens none."""
    files = _hadoop_files(spark, folder, ".csv")
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    lines, by_line = _header_lines(spark, folder), {}
    for f in files:
        by_line.setdefault(lines.get(f.rsplit("/", 1)[-1], ""), []).append(f)
    return {tuple(_csv(spark).load(paths[0]).columns): paths for paths in by_line.values()}


def _csv(spark: SparkSession):
    return spark.read.format("csv").option("header", True).option("escape", '"').option("multiLine", True)


def _read_layout(spark: SparkSession, header: tuple[str, ...], paths: list[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType(), True) for c in header])
    return _csv(spark).schema(schema).load(paths).withColumn("source_file", read_file_name())


def missing_columns(header: tuple[str, ...], file_name: str) -> list[str]:
    """Required columns that a file lacks, ascending; the year may come from its name instead."""
    present = {standard for _, standard in header_mapping(list(header))}
    if re.search(YEAR_IN_NAME, file_name.rsplit(".", 1)[0]):
        present.add("year")
    return sorted({*STANDARD_NAMES, "year"} - present)


def _incomplete(layouts: dict[tuple[str, ...], list[str]]) -> dict[str, list[str]]:
    """Missing columns by file name, for every file; the list of a complete file is empty."""
    names = ((header, path.rsplit("/", 1)[-1]) for header, paths in layouts.items() for path in paths)
    return {name: missing_columns(header, name) for header, name in names}


def folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file of a folder: its data rows, and the required columns it lacks."""
    layouts = _layouts(spark, folder)
    files = spark.createDataFrame(list(_incomplete(layouts).items()), "source_file string, missing array<string>")
    rows = None
    for header, paths in layouts.items():
        part = _read_layout(spark, header, paths).select("source_file")
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "source_file", "left").select(
        "source_file", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "missing"
    )


def read_csv_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.csv`` of a folder, each by its own header, as one standardised table.

    Spark assigns CSV columns by position within one scan, so files are
    grouped by their header line, which tasks find,
    and each layout is scanned once with an all-text schema. The layouts
    are standardised and unioned by name; ``source_file`` is the file name.
    A folder with a file that lacks a required column is refused.
    """
    layouts = _layouts(spark, folder)
    faults = [f"{', '.join(missing)}: {name}" for name, missing in _incomplete(layouts).items() if missing]
    if faults:
        raise ValueError(f"assessment files lack columns: {'; '.join(faults)}")
    frames = [resolve_year(standardize_columns(_read_layout(spark, h, paths))) for h, paths in layouts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
