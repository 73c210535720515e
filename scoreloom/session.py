"""Session settings and shared storage locations.

Every job in this library is lazy DataFrame code; the few places that must
materialise data (lineage cuts, written tables) ask this module where to put
it. On a cluster those locations come from the session (``spark.checkpoint.dir``
and ``spark.sql.warehouse.dir``, or the former alone); only a local session
without them gets a fresh private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (epoch parsing, day gaps),
# ANSI semantics, adaptive execution for skewed joins and small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[8]", app_name: str = "scoreloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for reliable checkpoints.

    Taken from the context or from ``spark.checkpoint.dir``. A local session
    with neither gets a new private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="scoreloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _warehouse(spark: SparkSession) -> str | None:
    """The session's warehouse; Spark's own default, a folder under the working directory, counts as unset."""
    root = (spark.conf.get("spark.sql.warehouse.dir", None) or "").rstrip("/")
    return None if re.sub("^file:/+", "/", root) in ("", os.path.abspath("spark-warehouse")) else root


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write: the session's warehouse.

    Without one, a local session gets a private folder, and a cluster session
    writes beside its checkpoints, which all executors share.
    """
    root = _warehouse(spark)
    if root:
        return root
    return tempfile.mkdtemp(prefix="scoreloom-out-") if _is_local(spark) else checkpoint_dir(spark).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of job ``name``."""
    return os.path.join(output_root(spark), "scoreloom", name, uuid.uuid4().hex)
