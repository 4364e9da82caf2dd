"""Versioned stage tables with an atomic switch.

Each stage (the eligible wide table, the panel, the matrices, the school
index, scored rows, ...) is written to a fresh version folder under
``<root>/<stage>/``. Only after the write has fully succeeded is the small
``_CURRENT`` pointer replaced, through a rename on the Hadoop file system. A
job stopped part-way therefore leaves readers on the previous complete
version and never on a mixture. Old versions are left in place for
retention tooling to remove.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a sibling, then rename over."""
    jvm, fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # FileContext.rename with OVERWRITE replaces the pointer in one step.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    opts = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in opts if o.toString() == "OVERWRITE"][0]
    gw = spark.sparkContext._gateway
    arr = gw.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(tmp, target, arr)


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _pointers(spark: SparkSession, path: str) -> list[str]:
    """Pointer files of a stage and of the stages one level below it."""
    jvm, fs, _ = _fs(spark, path)
    found = [fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{level}{POINTER}")) for level in ("", "*/")]
    return [status.getPath().toString() for statuses in found for status in statuses or []]


#: CSV files have a header line and give texts back as they were; JSON lines keep their null fields.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


class StageStore:
    """Stage tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def current(self, stage: str) -> str | None:
        """Folder of the current version of a stage, or None when never written."""
        name = _read_text(self.spark, f"{self.path(stage)}/{POINTER}")
        return f"{self.path(stage)}/{name}" if name else None

    def exists(self, stage: str) -> bool:
        return self.current(stage) is not None

    def new_version(self, stage: str) -> tuple[str, str]:
        name = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        return name, f"{self.path(stage)}/{name}"

    def commit(self, stage: str, version: str) -> None:
        _write_text(self.spark, f"{self.path(stage)}/{POINTER}", version)

    def retire(self, stage: str) -> None:
        """Leave the stage, and the stages below it, without a current version; their files stay."""
        for found in _pointers(self.spark, self.path(stage)):
            _write_text(self.spark, found, "")

    def write(
        self,
        stage: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
    ) -> int:
        """Write a new version of a stage, switch to it, and return its row count.

        The count is collected by an observation during the write itself, so
        the data is not scanned twice.
        """
        obs = Observation(f"rows_{stage}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        version, folder = self.new_version(stage)
        writer = observed.write.mode("errorifexists").format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        self.commit(stage, version)
        return int(obs.get["rows"])

    def read(self, stage: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
        """The current version of a stage; one that is partitioned and may be empty needs its ``schema``."""
        folder = self.current(stage)
        if folder is None:
            raise FileNotFoundError(f"stage '{stage}' has not been written under {self.root}")
        reader = self.spark.read.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
        return (reader.schema(schema) if schema else reader).load(folder)
