"""Run outcomes per job and day, counted as inbox records arrive, with Structured Streaming.

Records equal in all columns count once: a streaming de-duplication keeps one key per
distinct record (state partitioned by the record's hash across executors) ahead of the
per-(job, day) aggregate.  No watermark is set, because late records must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.functions import details as D
from tableshift.session import new_work_dir
from tableshift.sources import exports, streams

INBOX_SCHEMA = "insert_ts timestamp_ntz, job_id bigint, details string"
#: The result holds updates; its newest row for each of these is the current one.
RESULT_KEYS = ["job_id", "day"]


def outcome_counts(records: DataFrame) -> DataFrame:
    """``job_id, day, n_success, n_failed, n_other, n_total, rows_sum`` (batch or stream)."""
    unique = records.dropDuplicates(["insert_ts", "job_id", "details"])
    outcome = D.outcome(F.col("details"))
    rows = D.integer_field(D.parsed(F.col("details")), "rows")
    return unique.groupBy("job_id", F.to_date("insert_ts").alias("day")).agg(
        F.count_if(outcome == "success").cast("bigint").alias("n_success"),
        F.count_if(outcome == "failed").cast("bigint").alias("n_failed"),
        F.count_if(outcome == "other").cast("bigint").alias("n_other"),
        F.count(F.lit(1)).alias("n_total"),
        F.sum(rows).cast("bigint").alias("rows_sum"),
    )


def follow(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
):
    schema = spark.createDataFrame([], INBOX_SCHEMA).schema
    records = streams.parquet_stream(spark, source, schema, max_files)
    return streams.keep_updates(outcome_counts(records), result, checkpoint, once)


def stream_history_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox from its start and return the final counts per job and day."""
    root = new_work_dir(spark, "history-stream")
    follow(spark, exports.table_path(data_dir, "history_inbox"), f"{root}/counts", f"{root}/checkpoint")
    return streams.current_rows(spark, f"{root}/counts", RESULT_KEYS)


STREAM_HISTORY_OUTCOMES_SQL = """
with r as (select distinct insert_ts, job_id, details from history_inbox),
o as (
  select job_id, cast(insert_ts as date) as day,
         case lower(case when json_type(try_cast(details as json)) = 'OBJECT'
                         then (case when json_type(try_cast(details as json) -> '$.status') = 'VARCHAR'
                                    then json_extract_string(try_cast(details as json), '$.status')
                                    when json_type(try_cast(details as json) -> '$.status') <> 'NULL'
                                    then cast(try_cast(details as json) -> '$.status' as varchar) end) end)
              when 'success' then 'success' when 'failed' then 'failed' else 'other' end as outcome,
         case when json_type(try_cast(details as json)) = 'OBJECT'
               and json_type(try_cast(details as json) -> '$.rows') in ('UBIGINT', 'BIGINT')
              then cast(try_cast(details as json) -> '$.rows' as bigint) end as rows
  from r
)
select job_id, day,
       count(*) filter (where outcome = 'success') as n_success,
       count(*) filter (where outcome = 'failed') as n_failed,
       count(*) filter (where outcome = 'other') as n_other,
       count(*) as n_total, cast(sum(rows) as bigint) as rows_sum
from o group by all
"""
