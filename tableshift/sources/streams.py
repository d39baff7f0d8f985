"""Streaming file sources, and stream results kept as plain files of updates."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableshift.operators.verify import latest_per_key
from tableshift.sources import tables

#: When a row of a result was written.
_WRITTEN = "_written_at"
_STORE = "spark.sql.streaming.stateStore.providerClass"


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a folder, or over one Parquet file.

    New files appearing in the folder are picked up as they arrive; files are read whole,
    so writers should add immutable segments rather than grow a file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not tables.list_dirs(spark, path) and _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        # A glob matching just this file; the file source needs a folder or a pattern.
        return reader.option("basePath", folder).parquet(f"{folder}/[{name[0]}]{name[1:]}")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = tables._hadoop(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, so it may outgrow an executor's memory."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(_STORE) if before is None else spark.conf.set(_STORE, before)


def keep_updates(updates: DataFrame, result: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a stream that keeps each micro-batch's changed rows as Parquet files below ``result``.

    Every batch has a folder of its own, named after the stream and the batch, and its rows carry the time
    of writing.  A batch that is replayed after a failure adds the same rows again, which changes nothing
    for ``current_rows``.  With ``once`` everything available is processed before this returns.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(tables._read_file(spark, f"{checkpoint}/metadata"))["id"]
        now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        batch.withColumn(_WRITTEN, now).write.mode("append").parquet(f"{result}/{stream}/{epoch}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    with state_on_disk(updates.sparkSession):
        query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def current_rows(spark: SparkSession, result: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in a folder filled by ``keep_updates``."""
    updates = spark.read.option("recursiveFileLookup", "true").parquet(result)
    return latest_per_key(updates, keys, [F.col(_WRITTEN)]).drop(_WRITTEN)
