"""Jobs over ``run_log_lines``, the lines of script run logs.

A line is identified by ``(run_id, line_no)``; a line delivered twice is an exact copy.
Jobs that count lines de-duplicate on that key (a shuffle spread over line numbers, so a
hot run does not land in one task); jobs whose answer does not change with exact copies
skip the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.functions.loglines import COPY_NOTICE_PATTERN, has_error, trimmed
from tableshift.operators import logs, ordered
from tableshift.sources import exports


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.load(spark, data_dir, "run_log_lines")


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every script run's outcome (completed, failed, running) with the deciding line."""
    return logs.run_outcomes(_lines(spark, data_dir))


_TRIM_SQL = "regexp_replace(line, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"

_OUTCOME_CTES = f"""
lines as (select distinct on (run_id, line_no) * from run_log_lines),
t as (select run_id, line_no, script, {_TRIM_SQL} as message from lines),
d as (
  select run_id, line_no, message,
         row_number() over (partition by run_id order by line_no) as rn
  from t
  where message <> '' and (message like '%ERROR%' or contains(message, script || ' is DONE'))
),
outcomes as (
  select r.run_id,
         case when d.line_no is null then 'running'
              when d.message like '%ERROR%' then 'failed' else 'completed' end as status,
         d.line_no, d.message
  from (select distinct run_id from run_log_lines) r
  left join d on d.run_id = r.run_id and d.rn = 1
)"""

RUN_OUTCOMES_SQL = f"with {_OUTCOME_CTES}\nselect * from outcomes"


def log_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct error line with its run, script, position and time."""
    errors = _lines(spark, data_dir).where(has_error(F.col("line")))
    return logs.distinct_lines(errors).select(
        "run_id", "line_no", "script", trimmed(F.col("line")).alias("message"), "logged_at"
    )


LOG_ERROR_LINES_SQL = f"""
select distinct on (run_id, line_no) run_id, line_no, script, {_TRIM_SQL} as message, logged_at
from run_log_lines where line like '%ERROR%'
"""


def run_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: script, distinct lines, blank lines, last line number, first and last time."""
    blank = trimmed(F.col("line")) == ""
    lines = _lines(spark, data_dir).select("run_id", "line_no", "script", "logged_at", blank.alias("blank"))
    return logs.distinct_lines(lines).groupBy("run_id").agg(
        F.min("script").alias("script"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("blank").cast("bigint").alias("n_blank"),
        F.max("line_no").alias("max_line_no"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


RUN_TIMELINE_SQL = f"""
select run_id, min(script) as script, count(*) as n_lines,
       count(*) filter (where {_TRIM_SQL} = '') as n_blank,
       max(line_no) as max_line_no, min(logged_at) as first_at, max(logged_at) as last_at
from (select distinct on (run_id, line_no) * from run_log_lines)
group by run_id
"""


def top_error_messages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent trimmed error messages, with lines and runs per message."""
    errors = logs.distinct_lines(_lines(spark, data_dir).where(has_error(F.col("line"))))
    per_message = errors.groupBy(trimmed(F.col("line")).alias("message")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("run_id").alias("n_runs")
    )
    top = per_message.orderBy(F.col("n_lines").desc(), F.col("message")).limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("message")))
    return top.select(rank.cast("int").alias("rank"), "message", "n_lines", "n_runs")


TOP_ERROR_MESSAGES_SQL = f"""
with e as (select distinct on (run_id, line_no) run_id, {_TRIM_SQL} as message
           from run_log_lines where line like '%ERROR%'),
m as (select message, count(*) as n_lines, count(distinct run_id) as n_runs from e group by message)
select cast(rank as integer) as rank, message, n_lines, n_runs from (
  select row_number() over (order by n_lines desc, message) as rank, * from m
) where rank <= 20
"""


def script_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per script and outcome, with their distinct lines."""
    lines = _lines(spark, data_dir)
    outcomes = logs.run_outcomes(lines)
    per_run = logs.distinct_lines(lines).groupBy("run_id").agg(
        F.min("script").alias("script"), F.count(F.lit(1)).alias("n_lines")
    )
    return (
        per_run.join(outcomes.select("run_id", "status"), "run_id")
        .groupBy("script", "status")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.sum("n_lines").cast("bigint").alias("n_lines"))
    )


SCRIPT_OUTCOME_COUNTS_SQL = f"""
with {_OUTCOME_CTES},
per_run as (select run_id, min(script) as script, count(*) as n_lines
            from (select distinct on (run_id, line_no) * from run_log_lines) group by run_id)
select p.script, o.status, count(*) as n_runs, cast(sum(p.n_lines) as bigint) as n_lines
from per_run p join outcomes o on o.run_id = p.run_id
group by all
"""


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stamped earlier than the line before them in the same run."""
    unique = logs.distinct_lines(_lines(spark, data_dir)).select("run_id", "line_no", "logged_at")
    with_prev = ordered.previous_row(unique, ["run_id"], ["line_no"], ["logged_at"])
    late = with_prev.where(F.col("logged_at") < F.col("prev_logged_at"))
    return late.select(
        "run_id", "line_no", "logged_at", "prev_logged_at",
        F.timestamp_diff("MICROSECOND", F.col("logged_at"), F.col("prev_logged_at")).alias("lag_us"),
    )


LATE_LOG_LINES_SQL = """
select * from (
  select run_id, line_no, logged_at,
         lag(logged_at) over (partition by run_id order by line_no) as prev_logged_at,
         date_diff('microsecond', logged_at, lag(logged_at) over (partition by run_id order by line_no)) as lag_us
  from (select distinct on (run_id, line_no) * from run_log_lines)
) where logged_at < prev_logged_at
"""


def copied_rows_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and table, the copy notices printed in the logs and the rows they report."""
    text = trimmed(F.col("line"))
    # Repeated deliveries are copies, so the few notices can be picked out before they are made single.
    lines = _lines(spark, data_dir).select("run_id", "line_no", text.alias("t"))
    notices = logs.distinct_lines(lines.where(F.col("t").rlike(COPY_NOTICE_PATTERN)))
    parsed = notices.select(
        "run_id",
        F.regexp_extract("t", COPY_NOTICE_PATTERN, 1).alias("table_name"),
        F.regexp_extract("t", COPY_NOTICE_PATTERN, 2).cast("decimal(38,0)").alias("n"),
    )
    return parsed.groupBy("run_id", "table_name").agg(
        F.count(F.lit(1)).alias("n_notices"), F.sum("n").cast("bigint").alias("rows_copied")
    )


COPIED_ROWS_FROM_LOGS_SQL = f"""
with t as (select run_id, {_TRIM_SQL} as t
           from (select distinct on (run_id, line_no) * from run_log_lines)),
n as (select run_id, regexp_extract(t, '^NOTICE: +([^\\s:]+): copied ([0-9]+) rows$', 1) as table_name,
             cast(regexp_extract(t, '^NOTICE: +([^\\s:]+): copied ([0-9]+) rows$', 2) as hugeint) as n
      from t where regexp_full_match(t, '^NOTICE: +([^\\s:]+): copied ([0-9]+) rows$'))
select run_id, table_name, count(*) as n_notices, cast(sum(n) as bigint) as rows_copied
from n group by all
"""


def approx_daily_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact line count and an estimate (HyperLogLog++) of distinct runs."""
    lines = _lines(spark, data_dir)
    return lines.groupBy(F.to_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("run_id", rsd=0.01).alias("n_runs"),
    )


def duplicate_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys ``(run_id, line_no)`` held by more than one line, with distinct full rows."""
    lines = _lines(spark, data_dir).where(F.col("run_id").isNotNull() & F.col("line_no").isNotNull())
    full = F.struct(*[F.col(c) for c in lines.columns])
    return (
        lines.groupBy("run_id", "line_no")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(full).alias("n_distinct"))
        .where(F.col("n") > 1)
    )


DUPLICATE_LOG_KEYS_SQL = """
select run_id, line_no, count(*) as n,
       count(distinct (run_id, script, line_no, line, logged_at)) as n_distinct
from run_log_lines where run_id is not null and line_no is not null
group by all having count(*) > 1
"""
