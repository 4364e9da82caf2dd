"""The wide monthly price table: one row per place, one double column per month.

Month columns are found from the header, never from the data. Two header
styles are recognised: ``m_YYYY_MM_DD`` (the default layout) and the plain
``YYYY-MM-DD`` or ``YYYY-MM`` labels of published CSV downloads. Every month
column is typed double on read, so junk text in a CSV cell becomes null
instead of counting as an observed month.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearthcast.functions.numbers import parse_decimal

_PREFIXED = re.compile(r"^m_(\d{4})_(\d{2})_(\d{2})$")
_PLAIN = re.compile(r"^(\d{4})-(\d{2})(?:-(\d{2}))?$")

# Text tokens that mean "missing" in published CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "-NaN", "#N/A", "None", "<NA>")


@dataclass(frozen=True)
class MonthColumn:
    """A month column of the wide table and the month label it carries."""

    name: str
    label: str
    position: int
    year: int
    month: int


def month_columns(columns: list[str]) -> list[MonthColumn]:
    """Month columns in table order.

    Columns named ``m_YYYY_MM_DD`` are used when present; otherwise columns
    named ``YYYY-MM`` or ``YYYY-MM-DD``. Raises ``ValueError`` when there is none.
    """
    found: list[tuple[str, str, int, int]] = []
    for name in columns:
        m = _PREFIXED.match(name)
        if m and 1 <= int(m.group(2)) <= 12:
            found.append((name, f"{m.group(1)}-{m.group(2)}-{m.group(3)}", int(m.group(1)), int(m.group(2))))
    if not found:
        for name in columns:
            m = _PLAIN.match(name)
            if m and 1 <= int(m.group(2)) <= 12:
                found.append((name, name, int(m.group(1)), int(m.group(2))))
    if not found:
        raise ValueError("the wide table has no month column (expected m_YYYY_MM_DD or YYYY-MM[-DD])")
    return [MonthColumn(n, lab, i + 1, y, mo) for i, (n, lab, y, mo) in enumerate(found)]


def month_columns_frame(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """The month columns of a wide table as rows (label, position, year, month)."""
    rows = [(m.label, m.position, m.year, m.month) for m in month_columns(wide.columns)]
    return spark.createDataFrame(rows, "label string, position int, year int, month int")


def quote(name: str) -> str:
    """Back-quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def type_months(wide: DataFrame) -> DataFrame:
    """Cast every month column that is not already double to double.

    The projection is built as one SQL text so a table with hundreds of
    month columns costs one call to the planner, not one per column.
    """
    months = {m.name for m in month_columns(wide.columns)}
    types = dict(wide.dtypes)
    if all(types[c] == "double" for c in months):
        return wide
    exprs = [
        f"try_cast({quote(c)} AS double) AS {quote(c)}" if c in months and types[c] != "double" else quote(c)
        for c in wide.columns
    ]
    return wide.selectExpr(*exprs)


def read_wide_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide table stored as Parquet, with month columns typed double."""
    return type_months(spark.read.parquet(path))


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with any number of month columns.

    The header is read first so that every column can be declared as text;
    month columns are then read as plain decimal numbers, anything else being
    null. No schema inference pass over the data.
    """
    header = spark.read.option("header", True).csv(path).columns
    schema = StructType([StructField(c, StringType(), True) for c in header])
    raw = spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)
    months = {m.name for m in month_columns(header)}
    cols = []
    for c in header:
        ref = F.col(f"`{c}`")
        if c in months:
            clean = F.when(F.trim(ref).isin(*MISSING_TOKENS), None).otherwise(F.trim(ref))
            cols.append(parse_decimal(clean).alias(c))
        elif c in ("RegionID", "SizeRank"):
            cols.append(ref.try_cast("bigint" if c == "RegionID" else "int").alias(c))
        else:
            cols.append(ref)
    return raw.select(*cols)
