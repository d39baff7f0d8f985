"""Jobs over the run history: ``job_history``, ``history_inbox`` and ``job_schedules``.

A run record has an insert time, a job id and JSON ``details`` (status, rows,
duration_ms, error).  One job may hold a large share of all records, so per-job ordered
scans go through ``operators.ordered`` and per-job totals are plain partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableshift.functions import details as D
from tableshift.functions.calendar import ntz_literal
from tableshift.operators import numbering, ordered, rules, verify
from tableshift.sources import exports, tables
from tableshift.session import new_work_dir

HISTORY_ORDER = ["insert_ts", "job_id", "details"]


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return exports.load(spark, data_dir, name)


def assign_history_ids(
    spark: SparkSession, data_dir: str, step: int = 1, start: int | None = None
) -> DataFrame:
    """Number inbox records densely after the highest history id."""
    inbox = _load(spark, data_dir, "history_inbox")
    history = _load(spark, data_dir, "job_history")
    numbered = numbering.assign_ids(inbox, history, "id", HISTORY_ORDER, step=step, start=start)
    return numbered.select("id", "insert_ts", "job_id", "details")


ASSIGN_HISTORY_IDS_SQL = """
select coalesce((select max(id) from job_history), 0)
       + row_number() over (order by insert_ts, job_id, details) as id,
       insert_ts, job_id, details
from history_inbox
"""


def _files_of(inbox: DataFrame) -> DataFrame:
    """The inbox's rows with ``_file``: a digest of their file's path, size and time of change."""
    file = F.concat_ws(
        "\n",
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size").cast("string"),
        F.unix_micros("_metadata.file_modification_time").cast("string"),
    )
    return inbox.select("*", F.sha2(file, 256).alias("_file"))


def append_to_history(spark: SparkSession, inbox: DataFrame, history_table: str) -> DataFrame:
    """Append the inbox files that are new to a history table, numbered after its highest id.

    ``inbox`` is read from files.  The append is one commit of a versioned table that names the
    files, so a stopped run leaves all or none of its rows, and a file that has been appended
    adds nothing again.  A file rewritten under its old name is a new one.
    """
    rows = _files_of(inbox)
    current = tables.read_table(spark, history_table)
    commit = tables.latest_commit(spark, history_table)
    known = set(commit.batches) if commit else set()
    # One short name for each file.
    new = sorted({r[0] for r in rows.select("_file").distinct().collect()} - known)
    if new:
        names = spark.createDataFrame([(n,) for n in new], "_file string")
        fresh = rows.join(names, "_file", "left_semi").drop("_file")
        numbered = numbering.assign_ids(fresh, current, "id", HISTORY_ORDER)
        appended = numbered.select(*[F.col(c) for c in current.columns])
        tables.write_table(appended, history_table, "append", batch_id=new)
    return tables.read_table(spark, history_table)


def append_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job history after appending the inbox, in a fresh copy of the history."""
    history_table = f"{new_work_dir(spark, 'history')}/job_history"
    tables.write_table(_load(spark, data_dir, "job_history"), history_table)
    out = append_to_history(spark, _load(spark, data_dir, "history_inbox"), history_table)
    return out.select("id", "insert_ts", "job_id", "details")


APPEND_JOB_HISTORY_SQL = f"""
select id, insert_ts, job_id, details from job_history
union all
select * from ({ASSIGN_HISTORY_IDS_SQL})
"""


def conform_history_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox records fitted by name to the history table's columns and types."""
    target: StructType = _load(spark, data_dir, "job_history").schema
    return rules.conform(_load(spark, data_dir, "history_inbox"), target, by="name")


CONFORM_HISTORY_INBOX_SQL = """
select insert_ts, job_id, details, cast(null as bigint) as id from history_inbox
"""


def parse_job_history_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, rows, duration and error of each record, with a validity flag."""
    h = _load(spark, data_dir, "job_history").withColumn("_v", D.parsed(F.col("details")))
    v = F.col("_v")
    return h.select(
        "id",
        "job_id",
        "insert_ts",
        D.is_object(v).alias("valid"),
        D.status(v).alias("status"),
        D.integer_field(v, "rows").alias("rows"),
        D.integer_field(v, "duration_ms").alias("duration_ms"),
        D.text_field(v, "error").alias("error"),
    )


def history_double_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records inserted twice: equal time, job and details under different ids."""
    h = _load(spark, data_dir, "job_history")
    groups = h.groupBy("insert_ts", "job_id", "details").agg(
        F.array_sort(F.collect_list("id")).alias("_ids"), F.count(F.lit(1)).alias("n")
    )
    return groups.where(F.col("n") > 1).select(
        F.element_at("_ids", 1).alias("keep_id"),
        "insert_ts",
        "job_id",
        F.slice("_ids", 2, F.size("_ids")).alias("dup_ids"),
        "n",
    )


HISTORY_DOUBLE_INSERTS_SQL = """
select min(id) as keep_id, insert_ts, job_id,
       list_sort(list(id))[2:] as dup_ids, count(*) as n
from job_history group by insert_ts, job_id, details having count(*) > 1
"""


def job_last_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each schedule's newest run record, its status and how often the job ran."""
    h = _load(spark, data_dir, "job_history")
    per_job = h.groupBy("job_id").agg(
        F.max_by(F.struct("id", "insert_ts", "details"), F.struct("insert_ts", "id")).alias("_last"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    s = _load(spark, data_dir, "job_schedules").select("job_id", "job_kind", "is_active")
    joined = s.join(per_job, "job_id", "left")
    return joined.select(
        "job_id",
        "job_kind",
        "is_active",
        F.col("_last.id").alias("last_id"),
        F.col("_last.insert_ts").alias("last_insert_ts"),
        D.status(D.parsed(F.col("_last.details"))).alias("last_status"),
        F.coalesce(F.col("n_runs"), F.lit(0)).cast("bigint").alias("n_runs"),
    )


def job_weekly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and failure share per job and ISO week (Monday start)."""
    h = _load(spark, data_dir, "job_history").select("insert_ts", "job_id", "details").distinct()
    day = F.to_date("insert_ts")
    week_start = F.date_add(day, -((F.dayofweek(day) + 5) % 7))
    per_week = h.groupBy("job_id", week_start.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(D.is_failed(F.col("details"))).cast("bigint").alias("n_failed"),
    )
    return per_week.withColumn("failure_rate", F.col("n_failed") / F.col("n_runs"))


def orphan_history_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job ids in the history that the schedule table does not know."""
    h = _load(spark, data_dir, "job_history")
    known = _load(spark, data_dir, "job_schedules").select("job_id")
    # One row per job before the join, so that a hot job costs no more than another.
    per_job = h.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("insert_ts").alias("first_ts"),
        F.max("insert_ts").alias("last_ts"),
    )
    return per_job.join(known, "job_id", "left_anti")


ORPHAN_HISTORY_JOBS_SQL = """
select job_id, count(*) as n_rows, min(insert_ts) as first_ts, max(insert_ts) as last_ts
from job_history where job_id not in (select job_id from job_schedules where job_id is not null)
group by job_id
"""


def latest_history_instant(spark: SparkSession, data_dir: str) -> dt.datetime:
    """The newest ``insert_ts`` in the history, a natural default for 'now'."""
    return _load(spark, data_dir, "job_history").agg(F.max("insert_ts")).first()[0]


def stale_active_jobs(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Active schedules without a run in ``[as_of - days, as_of)``, with their last run.

    Without ``as_of`` the newest history instant is used.
    """
    if as_of is None:
        as_of = latest_history_instant(spark, data_dir)
    start = ntz_literal(as_of - dt.timedelta(days=days))
    h = _load(spark, data_dir, "job_history").where(F.col("insert_ts") < ntz_literal(as_of))
    per_job = h.groupBy("job_id").agg(
        F.max("insert_ts").alias("last_insert_ts"),
        F.count_if(F.col("insert_ts") >= start).alias("_recent"),
    )
    s = _load(spark, data_dir, "job_schedules").where(F.col("is_active") == F.lit(True))
    joined = s.select("job_id", "job_kind").join(per_job, "job_id", "left")
    return joined.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "job_id", "job_kind", "last_insert_ts"
    )


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the longest and the current run of consecutive failed records."""
    h = _load(spark, data_dir, "job_history").select(
        "job_id", "insert_ts", "id", D.is_failed(F.col("details")).alias("failed")
    )
    return ordered.failure_streaks(h, ["job_id"], ["insert_ts", "id"], "failed")


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile durations per job kind.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot job kind costs a
    sketch, not its values; ``accuracy`` 10,000 bounds the rank error at 1/10,000.
    """
    h = _load(spark, data_dir, "job_history").withColumn(
        "duration_ms", D.integer_field(D.parsed(F.col("details")), "duration_ms")
    )
    kinds = _load(spark, data_dir, "job_schedules").select("job_id", "job_kind")
    values = h.where(F.col("duration_ms").isNotNull()).join(kinds, "job_id", "left")
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("job_kind").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "job_kind",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_daily_distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact record count and an estimate of distinct jobs."""
    h = _load(spark, data_dir, "job_history")
    return h.groupBy(F.to_date("insert_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("job_id", rsd=0.01).alias("n_jobs"),
    )


def overlapping_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose span overlaps an earlier run of the same job (an exclusion rule)."""
    h = _load(spark, data_dir, "job_history").withColumn(
        "_ms", D.integer_field(D.parsed(F.col("details")), "duration_ms")
    )
    spans = h.where(F.col("_ms") >= 0).select(
        "id",
        "job_id",
        F.col("insert_ts").alias("span_start"),
        F.timestamp_add("MILLISECOND", F.col("_ms"), F.col("insert_ts")).alias("span_end"),
    )
    return rules.check_exclusion(spans, ["job_id"], "span_start", "span_end", ["id"]).select(
        "id", "job_id", "span_start", "span_end"
    )


# Status text of a record, as in the jobs above: trimmed, lower-cased, from valid JSON.
_STATUS_SQL = "lower(trim(json_extract_string(try_cast(details as json), '$.status')))"

JOB_WEEKLY_FAILURE_RATE_SQL = f"""
with h as (select distinct insert_ts, job_id, details from job_history)
select job_id, cast(date_trunc('week', insert_ts) as date) as week_start,
       count(*) as n_runs,
       count(*) filter (where coalesce({_STATUS_SQL} = 'failed', false)) as n_failed,
       n_failed / n_runs as failure_rate
from h group by all
"""

JOB_LAST_OUTCOME_SQL = f"""
with last as (
  select * from (select *, row_number() over (partition by job_id order by insert_ts desc, id desc) rn
                 from job_history) where rn = 1
),
n as (select job_id, count(*) as n_runs from job_history group by job_id)
select s.job_id, s.job_kind, s.is_active, l.id as last_id, l.insert_ts as last_insert_ts,
       case when json_type(try_cast(l.details as json)) = 'OBJECT'
            then lower(trim(json_extract_string(try_cast(l.details as json), '$.status'))) end as last_status,
       coalesce(n.n_runs, 0) as n_runs
from job_schedules s left join last l on l.job_id = s.job_id left join n on n.job_id = s.job_id
"""

APPROX_DAILY_DISTINCT_JOBS_SQL_EXACT = """
select cast(insert_ts as date) as day, count(*) as n_records, count(distinct job_id) as n_jobs
from job_history group by all
"""

PARSE_JOB_HISTORY_DETAILS_SQL = """
with h as (select *, try_cast(details as json) as j from job_history),
f as (
  select *, json_type(j) = 'OBJECT' as obj,
         j -> '$.status' as s, j -> '$.rows' as r, j -> '$.duration_ms' as d, j -> '$.error' as e
  from h
)
select id, job_id, insert_ts,
       coalesce(obj, false) as valid,
       case when obj then lower(trim(case when json_type(s) = 'VARCHAR' then json_extract_string(s, '$')
                                          when json_type(s) <> 'NULL' then cast(s as varchar) end)) end as status,
       case when obj and json_type(r) in ('UBIGINT', 'BIGINT') then cast(r as bigint) end as rows,
       case when obj and json_type(d) in ('UBIGINT', 'BIGINT') then cast(d as bigint) end as duration_ms,
       case when obj then (case when json_type(e) = 'VARCHAR' then json_extract_string(e, '$')
                                when json_type(e) <> 'NULL' then cast(e as varchar) end) end as error
from f
"""

STALE_ACTIVE_JOBS_SQL = """
with a as (select max(insert_ts) as t from job_history),
h as (
  select job_id, max(insert_ts) as last_insert_ts,
         count(*) filter (where insert_ts >= (select t from a) - interval 7 day) as recent
  from job_history where insert_ts < (select t from a) group by job_id
)
select s.job_id, s.job_kind, h.last_insert_ts
from job_schedules s left join h on h.job_id = s.job_id
where s.is_active and coalesce(h.recent, 0) = 0
"""

JOB_FAILURE_STREAKS_SQL = f"""
with h as (
  select job_id, insert_ts, id, coalesce({_STATUS_SQL} = 'failed', false) as f from job_history
),
g as (
  select *, sum(case when f then 0 else 1 end)
            over (partition by job_id order by insert_ts, id rows unbounded preceding) as grp
  from h
),
s as (select job_id, grp, count(*) filter (where f) as n from g group by all),
t as (select job_id, max(grp) as mg, count(*) as n_records from g group by job_id)
select t.job_id, cast(max(s.n) as bigint) as longest_streak,
       cast(max(case when s.grp = t.mg then s.n end) as bigint) as current_streak, t.n_records
from t join s on s.job_id = t.job_id
group by t.job_id, t.n_records
"""

OVERLAPPING_JOB_RUNS_SQL = """
with h as (select id, job_id, insert_ts, try_cast(details as json) as j from job_history),
s as (
  select id, job_id, insert_ts as span_start,
         insert_ts + to_milliseconds(cast(j -> '$.duration_ms' as bigint)) as span_end
  from h
  where json_type(j) = 'OBJECT' and json_type(j -> '$.duration_ms') in ('UBIGINT', 'BIGINT')
    and cast(j -> '$.duration_ms' as bigint) >= 0
),
w as (
  select *, max(span_end) over (partition by job_id order by span_start, id
                                rows between unbounded preceding and 1 preceding) as pe
  from s
)
select id, job_id, span_start, span_end from w where span_start < pe
"""
