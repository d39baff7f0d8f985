"""Jobs over ``copy_history``, the report rows of past migration runs.

Each row reports one table copy of one run: status ``OK`` or ``FAILED``, the source count
and, after a successful copy, the target count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators import ordered, verify
from tableshift.plans.catalog import latest_copies
from tableshift.sources import exports


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.load(spark, data_dir, "copy_history")


def copy_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies reported OK whose target count differs from the source count."""
    c = _copies(spark, data_dir)
    drift = (
        (F.col("status") == "OK")
        & F.col("rows_source").isNotNull()
        & F.col("rows_target").isNotNull()
        & (F.col("rows_source") != F.col("rows_target"))
    )
    return c.where(drift).select(
        "report_id", "run_id", "schema_name", "table_name", "rows_source", "rows_target",
        (F.col("rows_source") - F.col("rows_target")).alias("lost"),
    )


COPY_COUNT_DRIFT_SQL = """
select report_id, run_id, schema_name, table_name, rows_source, rows_target,
       rows_source - rows_target as lost
from copy_history
where status = 'OK' and rows_source is not null and rows_target is not null
  and rows_source <> rows_target
"""


def copy_failures_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed copies grouped by schema and exact error text (NULL is its own group)."""
    failed = _copies(spark, data_dir).where(F.col("status") == "FAILED")
    return failed.groupBy("schema_name", "error").agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.count_distinct("table_name").alias("n_tables"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("finished_at").alias("first_at"),
        F.max("finished_at").alias("last_at"),
    )


COPY_FAILURES_BY_ERROR_SQL = """
select schema_name, error, count(*) as n_failures, count(distinct table_name) as n_tables,
       count(distinct run_id) as n_runs, min(finished_at) as first_at, max(finished_at) as last_at
from copy_history where status = 'FAILED' group by all
"""


def copy_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and schema: tables copied and failed, rows on each side."""
    return verify.migration_summary(_copies(spark, data_dir), ["run_id", "schema_name"])


COPY_RUN_SUMMARY_SQL = """
select run_id, schema_name,
       count(*) filter (where status = 'OK') as tables_ok,
       count(*) filter (where status = 'FAILED') as tables_failed,
       cast(coalesce(sum(rows_source), 0) as bigint) as rows_source,
       cast(coalesce(sum(rows_target) filter (where status = 'OK'), 0) as bigint) as rows_target
from copy_history group by all
"""


def latest_copy_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's most recent copy report across runs."""
    latest = latest_copies(_copies(spark, data_dir))
    return latest.select(
        "schema_name", "table_name", "report_id", "run_id", "finished_at", "status",
        "rows_source", "rows_target", "error",
    )


LATEST_COPY_PER_TABLE_SQL = """
select schema_name, table_name, report_id, run_id, finished_at, status, rows_source, rows_target, error
from (select *, row_number() over (partition by schema_name, table_name
                                   order by finished_at desc, report_id desc) as rn
      from copy_history)
where rn = 1
"""


def migration_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per migration run: span, tables, failures, schemas and rows moved."""
    c = _copies(spark, data_dir)
    ok = F.col("status") == "OK"
    return c.groupBy("run_id").agg(
        F.min("finished_at").alias("started_at"),
        F.max("finished_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_tables"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("n_failed"),
        F.count_distinct("schema_name").alias("n_schemas"),
        F.coalesce(F.sum("rows_source"), F.lit(0)).cast("bigint").alias("rows_source"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_target"))), F.lit(0)).cast("bigint").alias("rows_target"),
    )


MIGRATION_RUN_OVERVIEW_SQL = """
select run_id, min(finished_at) as started_at, max(finished_at) as ended_at,
       count(*) as n_tables, count(*) filter (where status = 'FAILED') as n_failed,
       count(distinct schema_name) as n_schemas,
       cast(coalesce(sum(rows_source), 0) as bigint) as rows_source,
       cast(coalesce(sum(rows_target) filter (where status = 'OK'), 0) as bigint) as rows_target
from copy_history group by all
"""


def table_growth_between_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each table's source count changed from one copy to the next."""
    c = _copies(spark, data_dir).where(F.col("rows_source").isNotNull()).select(
        "report_id", "schema_name", "table_name", "finished_at", "rows_source"
    )
    with_prev = ordered.previous_row(
        c, ["schema_name", "table_name"], ["finished_at", "report_id"], ["report_id", "rows_source"]
    )
    return with_prev.where(F.col("prev_report_id").isNotNull()).select(
        "report_id", "schema_name", "table_name", "rows_source",
        "prev_report_id", "prev_rows_source",
        (F.col("rows_source") - F.col("prev_rows_source")).alias("growth"),
    )


TABLE_GROWTH_BETWEEN_COPIES_SQL = """
select * from (
  select report_id, schema_name, table_name, rows_source,
         lag(report_id) over w as prev_report_id,
         lag(rows_source) over w as prev_rows_source,
         rows_source - lag(rows_source) over w as growth
  from copy_history where rows_source is not null
  window w as (partition by schema_name, table_name order by finished_at, report_id)
) where prev_report_id is not null
"""
