"""Streaming ingest of raw order records into the clean order table.

Order records land as Parquet files in a folder as they arrive. The stream
reads them with Structured Streaming; every micro-batch is reduced to one
version per order (latest ``ingested_at``) and upserted into the clean table
by ``order_no``.

The clean table is kept merge-on-read: each micro-batch writes its versions
into a folder named by the batch id, and the table's current content is the
latest version of each order across all batch folders, validated and typed
exactly as the batch ingest does. That gives the upsert rules directly:

* a later version replaces an earlier one however late it arrives, and an
  earlier version arriving after a later one changes nothing (latest wins);
* an order whose latest version is invalid has no row, even if an earlier
  version was valid (validation runs after the version choice);
* re-sent copies change nothing (copies are equal);
* compaction writes the latest versions so far as a snapshot, after which reads
  take the snapshot and later batches only; the content stays the same;
* the result does not depend on batch boundaries, and a restart neither loses
  nor doubles rows: the stream's checkpoint records which files each batch
  read, and a replayed batch overwrites its own folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import time_invalid_reason
from ..sources.orders import CLEAN_ORDER_COLUMNS, RAW_ORDER_COLUMNS, latest_versions, normalise_orders

RAW_ORDER_SCHEMA = ("uid bigint, order_no string, create_time string, has_overdue string, overdue_days double, "
                    "application_term string, application_amount string, birthday string, ingested_at timestamp")

VERSIONS = "versions"
QUARANTINE = "quarantine"
COMPACTED = "compacted"
SNAPSHOTS = "snapshots"
SNAPSHOT_SCHEMA = "last_batch bigint, folder string"


def _upsert_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_versions(batch.select(*RAW_ORDER_COLUMNS))
        target = os.path.join(table_dir, VERSIONS, f"batch={batch_id}")
        latest.write.mode("overwrite").parquet(target)
        written = batch.sparkSession.read.parquet(target)
        (written.withColumn("reason", time_invalid_reason("create_time")).where(F.col("reason").isNotNull())
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(table_dir, QUARANTINE, f"batch={batch_id}")))
    return write


def start_order_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` (a folder or file pattern of raw order Parquet) into ``table_dir``.

    A single file is streamed through a glob pattern that matches only it
    (the file source needs a folder or a pattern).
    ``checkpoint`` must be a shared folder that survives restarts; restarting
    with the same checkpoint resumes after the last committed batch. With
    ``available_now`` the query processes what has arrived and stops.
    """
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(single_file_pattern(source))
    writer = (stream.writeStream.foreachBatch(_upsert_batch(table_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def single_file_pattern(path: str) -> str:
    """``dir/name.ext`` -> ``dir/name.ex[t]`` for a path ending in a file name; folders and patterns unchanged."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if "." not in name or any(ch in name for ch in "*?[{"):
        return path
    return path.rstrip("/")[:-1] + f"[{name[-1]}]"


def _read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; empty if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _batches(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read_if_written(spark, os.path.join(table_dir, VERSIONS), RAW_ORDER_SCHEMA + ", batch bigint")


def _all_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Versions of the newest snapshot and of all batches after it."""
    snapshots = _read_if_written(spark, os.path.join(table_dir, SNAPSHOTS), SNAPSHOT_SCHEMA)
    newest = snapshots.orderBy(F.col("last_batch").desc()).first()
    batches = _batches(spark, table_dir)
    if newest is None:
        return batches.drop("batch")
    snapshot = spark.read.schema(RAW_ORDER_SCHEMA).parquet(os.path.join(table_dir, COMPACTED, newest.folder))
    return snapshot.unionByName(batches.where(F.col("batch") > newest.last_batch).drop("batch"))


def compact_table(spark: SparkSession, table_dir: str) -> None:
    """Write the latest version of each order as a snapshot, so that reads skip the batches it covers.

    May run beside the stream: a batch that arrives meanwhile is read again, which
    changes nothing. The snapshot counts only once it is written in full. Folders
    of covered batches are no longer read and can be deleted by whoever owns them.
    """
    last = _batches(spark, table_dir).agg(F.max("batch")).first()[0]
    if last is not None:
        folder = uuid.uuid4().hex
        latest_versions(_all_versions(spark, table_dir)).write.parquet(os.path.join(table_dir, COMPACTED, folder))
        spark.createDataFrame([(last, folder)], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(table_dir, SNAPSHOTS))


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current clean order table: latest version per order_no, valid create_time only."""
    latest = latest_versions(_all_versions(spark, table_dir))
    return normalise_orders(latest).where(F.col("create_time").isNotNull()).select(*CLEAN_ORDER_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Invalid versions seen by any batch, with the batch that saw them and the reason."""
    return spark.read.parquet(os.path.join(table_dir, QUARANTINE))
