"""Run outcomes kept current while log lines arrive, with Structured Streaming.

The outcome of a run is the smallest of one sortable key per line: deciding lines rank
before the others, then by line number.  ``min`` over that key is a streaming aggregate
with one row of state per run, and it gives the same answer however the lines are split
into files and micro-batches, and whatever their order or repeats.  Each micro-batch's
changed runs are added to the result, whose newest row per run is the current one, and the
query's checkpoint lets a stopped stream resume without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.functions.loglines import is_deciding, status_of, trimmed
from tableshift.session import new_work_dir
from tableshift.sources import exports, streams

LINE_SCHEMA = "run_id string, script string, line_no bigint, line string, logged_at timestamp_ntz"
#: The result holds updates; its newest row for each of these is the current one.
RESULT_KEYS = ["run_id"]


def outcome_aggregate(lines: DataFrame) -> DataFrame:
    """``run_id, status, line_no, message`` as a streaming (or batch) aggregate."""
    msg = trimmed(F.col("line"))
    deciding = (msg != "") & is_deciding(msg, F.col("script"))
    key = F.struct(
        F.when(deciding, 0).otherwise(1).alias("rank"),
        F.when(deciding, F.col("line_no")).alias("line_no"),
        F.when(deciding, msg).alias("message"),
    )
    best = lines.groupBy("run_id").agg(F.min(key).alias("_k"))
    decided = F.col("_k.rank") == 0
    return best.select(
        "run_id",
        F.when(decided, status_of(F.col("_k.message"))).otherwise("running").alias("status"),
        F.col("_k.line_no").alias("line_no"),
        F.col("_k.message").alias("message"),
    )


def follow(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
):
    """Start the stream from ``source`` into ``result``; wait for it when ``once``.

    ``once`` processes everything available and stops (``availableNow``); otherwise the
    query keeps running and is returned.
    """
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    lines = streams.parquet_stream(spark, source, schema, max_files)
    return streams.keep_updates(outcome_aggregate(lines), result, checkpoint, once)


def follow_run_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the run log from its first line and return the final outcomes."""
    root = new_work_dir(spark, "log-stream")
    follow(spark, exports.table_path(data_dir, "run_log_lines"), f"{root}/outcomes", f"{root}/checkpoint")
    return streams.current_rows(spark, f"{root}/outcomes", RESULT_KEYS)
