"""Turns raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the
columns of ``docs``; the last one adds ``copies``. ``run`` writes every
stage as Parquet under the shared checkpoint folder, so that a later stage
never computes an earlier one again, and a lost executor costs only its tasks.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.decontaminate import benchmark_passages
from hearthcast.llm.language_id import drop_unknown_languages, train_language_model
from hearthcast.llm.line_dedup import drop_repeated_lines
from hearthcast.llm.mixing import mix_sources
from hearthcast.llm.near_dedup import near_copies
from hearthcast.session import checkpoint_dir


def _new_column(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number per row, as ids may repeat, and the column's name.

    Documents are read from Parquet, so each read gives a row the same number.
    """
    row = _new_column(docs, "row_number")
    return docs.withColumn(row, F.monotonically_increasing_id()), row


def _without(docs: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``docs`` without the rows whose numbers are in ``dropped``, and without the numbers."""
    return docs.join(dropped.select(row), row, "left_anti").drop(row)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts near enough to a language that the labelled documents teach."""
    return drop_unknown_languages(docs, train_language_model(docs, F.lit(True)))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many of them share; a text may become empty."""
    report = _new_column(docs, "line_report")
    kept = drop_repeated_lines(docs, report=report).drop(report)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    docs, row = _numbered(docs)
    return _without(docs, near_copies(docs, row).where(F.col(row) != F.col("component_id")), row)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    docs, row = _numbered(docs)
    return _without(docs, benchmark_passages(docs, benchmark, row).where(F.size("hit") > 0), row)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, and in how many ``copies``, which replaces a column of that name."""
    docs, row = _numbered(docs.drop("copies"))
    taken = mix_sources(docs, row_cols=(row,)).where("copies > 0").select(row, "copies")
    return docs.join(taken, row).drop(row)


STAGES = [
    ("known languages", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``data_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
