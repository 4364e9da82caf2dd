"""Streaming jobs over landing folders.

Each job starts (or resumes) one streaming query from its checkpoint,
processes what has landed, and stops; calling it again after more files
land continues where it left off. State lives in the checkpoint folder, and the ids
of requests seen so far in a stored table, so a stopped job loses nothing and counts nothing twice. Files already
processed are recorded by the file source and skipped after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthcast.functions.keys import city_key
from hearthcast.functions.numbers import parse_decimal
from hearthcast.operators import scoring
from hearthcast.sources.assessments import header_mapping, read_file_name, resolve_year
from hearthcast.streaming.sink import batch_writer, read_latest, read_log, unseen

LATE_AFTER_SECONDS = 3600


def _run(query_writer, checkpoint: str, max_files: int | None = None):
    q = query_writer.option("checkpointLocation", checkpoint).start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return q


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int | None, fmt: str = "parquet"):
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.load(folder)


# ------------------------------------------------------------- release feed


def run_latest_values(spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str,
                      max_files: int | None = None):
    """Keep the latest published value of every (RegionID, date) as releases land.

    Releases are de-duplicated on (RegionID, date, released_at) in state, so
    a copy delivered later is ignored; the aggregate keeps, per key, the
    release with the greatest ``released_at`` and the number of releases.
    No watermark drops rows: a release arriving weeks late still counts.
    Each batch upserts its changed keys into ``output``.
    """
    feed = _source(spark, source, schema, max_files)
    latest = (
        feed.dropDuplicates(["RegionID", "date", "released_at"])
        .groupBy("RegionID", "date")
        .agg(
            F.max_by(F.struct("zhvi", "released_at"), "released_at").alias("_l"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("RegionID", "date", F.col("_l.zhvi").alias("zhvi"), F.col("_l.released_at").alias("released_at"), "versions")
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    return _run(writer, checkpoint)


def read_latest_values(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["RegionID", "date"]).select("RegionID", "date", "zhvi", "released_at", "versions")


# -------------------------------------------------------------- request log


def _sent_day() -> Column:
    """UTC day of ``sent_at``, in days since 1970."""
    return F.floor(F.unix_seconds("sent_at") / 86_400).cast("int")


def _new_requests(batch: DataFrame, batch_id: int, output: str) -> DataFrame:
    return unseen(batch, batch_id, "request_id", _sent_day(), f"{output.rstrip('/')}-ids")


def run_request_counts(spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str,
                       max_files: int | None = None):
    """Requests per sent day and kind, late arrivals counted in the day they were sent.

    Each batch stores what its new requests add to their days. Ids of counted requests
    are stored too (under ``<output>-ids``), so the stream itself holds no state.
    """
    late = (F.unix_micros("received_at") - F.unix_micros("sent_at")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    named = F.when(F.col("kind") == "predict", F.when(F.col("city").isNotNull(), 1).otherwise(0)).otherwise(0) + F.when(
        (F.col("kind") == "batch") & F.col("cities").isNotNull(), F.size(F.filter(F.col("cities"), lambda x: x.isNotNull()))
    ).otherwise(0)
    write = batch_writer(output)

    def count(batch: DataFrame, batch_id: int) -> None:
        added = _new_requests(batch, batch_id, output).groupBy(F.date_from_unix_date(_sent_day()).alias("day"), "kind").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(late).alias("late_requests"),
            F.sum(named.cast("bigint")).alias("named_cities"),
        )
        write(added, batch_id)

    writer = _source(spark, source, schema, max_files).writeStream.outputMode("append").foreachBatch(count)
    return _run(writer, checkpoint)


def read_request_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, output).groupBy("day", "kind").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("requests", "late_requests", "named_cities"))
    )


ANSWER_COLUMNS = ["request_id", "position", "city", "year", "horizon_years", "predicted_cagr", "error"]


def answers(requests: DataFrame, scored: DataFrame, stacked: DataFrame) -> DataFrame:
    """Answers to single-city and batch requests plus one row per refused request."""
    single = scoring.predict_city(requests, scored).select(
        "request_id", F.lit(1).alias("position"), "city", "year", "horizon_years", "predicted_cagr",
        F.lit(None).cast("string").alias("error"),
    )
    batch = scoring.predict_batch(requests, scored).select(*ANSWER_COLUMNS)
    refused = scoring.validation_errors(requests, stacked).join(
        requests.select("request_id", "city", "year", "h"), "request_id"
    ).select(
        "request_id",
        F.lit(1).alias("position"),
        F.when(F.col("kind") == "predict", city_key("city")).alias("city"),
        "year",
        F.coalesce(F.col("h"), F.lit(scoring.DEFAULT_HORIZON)).cast("int").alias("horizon_years"),
        F.lit(None).cast("double").alias("predicted_cagr"),
        F.col("detail").alias("error"),
    )
    return single.unionByName(batch).unionByName(refused)


def run_request_scoring(spark: SparkSession, source: str, schema: StructType, scored: DataFrame, stacked: DataFrame,
                        output: str, checkpoint: str, max_files: int | None = None):
    """Answer requests as they arrive against stored scored matrices, appending answers.

    Ids of answered requests are stored (under ``<output>-ids``), so a copy arriving
    in any later micro-batch is not answered again, and the stream holds no state. Each
    micro-batch is answered with the same batch operators as the request jobs.
    """
    write = batch_writer(output)

    def answer(batch: DataFrame, batch_id: int) -> None:
        # The answers use the batch several times; without this, each use would read and de-duplicate it again.
        new = _new_requests(batch, batch_id, output).persist()
        try:
            write(answers(new, scored, stacked), batch_id)
        finally:
            new.unpersist()

    writer = _source(spark, source, schema, max_files).writeStream.outputMode("append").foreachBatch(answer)
    return _run(writer, checkpoint)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, output).select(*ANSWER_COLUMNS)


# --------------------------------------------------------- assessment files


def _assessment_stream(spark: SparkSession, folder: str, schema: StructType, source: str, max_files: int | None):
    df = _source(spark, folder, schema, max_files, fmt="csv")
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", read_file_name())
    mapping = dict(header_mapping([c for c in df.columns if c != "source_file"]))
    std = df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])
    std = resolve_year(std)
    return std.select(
        F.lit(source).alias("source"),
        city_key("city").alias("city_norm"),
        "year",
        parse_decimal("enrollment").alias("w"),
        parse_decimal("pct_meets").alias("m"),
        parse_decimal("pct_masters").alias("s"),
    )


def run_education_index(spark: SparkSession, folders: dict[str, tuple[str, StructType]], output: str,
                        checkpoint: str, max_files: int | None = None):
    """Keep per-city-year weighted sums as assessment files land, and upsert the index.

    Every landing folder is one layout (one header). The file source records
    processed files in the checkpoint, so a restart skips them; a new file
    with the same rows under another name is a new file and counts.
    """
    streams = [_assessment_stream(spark, f, sch, src, max_files) for src, (f, sch) in folders.items()]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    usable = rows.filter(F.col("year").isNotNull() & (F.col("w") > 0) & F.col("m").isNotNull() & F.col("s").isNotNull())
    sums = usable.groupBy("city_norm", "year").agg(
        F.sum("w").alias("sum_w"),
        F.sum(F.col("w") * (F.col("m") + F.col("s")) / F.lit(2.0)).alias("sum_wc"),
        F.sum(F.col("w") * F.col("m")).alias("sum_wm"),
        F.sum(F.col("w") * F.col("s")).alias("sum_ws"),
    )
    writer = sums.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    return _run(writer, checkpoint)


def read_education_index(spark: SparkSession, output: str) -> DataFrame:
    sums = read_latest(spark, output, ["city_norm", "year"])
    return sums.select(
        "city_norm",
        "year",
        (F.col("sum_wc") / F.col("sum_w")).alias("edu_index"),
        (F.col("sum_wm") / F.col("sum_w")).alias("staar_meets"),
        (F.col("sum_ws") / F.col("sum_w")).alias("staar_masters"),
        F.col("sum_w").alias("enrollment"),
    )
