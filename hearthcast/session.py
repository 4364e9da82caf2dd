"""Where jobs keep durable state: stage tables, models and streaming checkpoints.

Everything durable lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (or a dedicated ``spark.hearthcast.storeDir``), so
that a lost executor or a restarted driver finds it again. A machine-local
temporary folder is used only for a local-mode session that has neither
setting, as in tests.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.hearthcast.storeDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(key)
        except Exception:
            value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a fresh local folder only in local mode."""
    folder = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS or object store)"
        )
    # Local mode only: one stable folder per machine user, so stored models
    # and stages of the same input are found again by the next local run.
    folder = os.path.join(tempfile.gettempdir(), f"hearthcast-local-{getpass.getuser()}")
    os.makedirs(folder, exist_ok=True)
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession) -> str:
    """Root folder of the stage tables and stored models."""
    explicit = _conf(spark, STORE_CONF)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_dir(spark)}/hearthcast-store"


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of inputs and this library version, used to separate stores."""
    from hearthcast import __version__

    h = hashlib.sha1("|".join((__version__, *paths)).encode("utf-8")).hexdigest()
    return h[:12]
