"""Streams equal their batch results across batches and restarts; copies fail in isolation."""

from __future__ import annotations

import tempfile

import pytest
from tableshift.operators.logs import run_outcomes
from tableshift.plans import history, logs
from tableshift.sources import streams, tables
from tableshift.streaming import history_stream, log_stream
from tests.compare import bag


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split_into_files(df, folder: str, parts: int) -> None:
    # Each part becomes its own immutable file, as a log shipper would deliver them.
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=5)):
        piece.coalesce(1).write.parquet(f"{folder}/segment-{i:03d}")


def _segment_files(spark, folder):
    return [f"{folder}/segment-{i:03d}" for i in range(len(tables.list_dirs(spark, folder)))]


def test_log_stream_equals_batch_across_batches_and_restart(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/run_log_lines.parquet")
    root = _scratch()
    incoming = f"{root}/incoming"
    _split_into_files(lines, f"{root}/all", 6)
    parts = _segment_files(spark, f"{root}/all")
    # First three segments arrive, the stream stops, then the rest arrive and it resumes.
    for p in parts[:3]:
        spark.read.parquet(p).write.mode("append").parquet(incoming)
    result, ck = f"{root}/outcomes", f"{root}/ck"
    log_stream.follow(spark, incoming, result, ck, max_files=1)
    for p in parts[3:]:
        spark.read.parquet(p).write.mode("append").parquet(incoming)
    log_stream.follow(spark, incoming, result, ck, max_files=2)
    got = streams.current_rows(spark, result, ["run_id"]).select("run_id", "status", "line_no", "message").collect()
    want = run_outcomes(lines).collect()
    assert bag(got) == bag(want)


def test_history_stream_equals_batch(spark, sf001):
    inbox = spark.read.parquet(f"{sf001}/history_inbox.parquet")
    root = _scratch()
    _split_into_files(inbox, f"{root}/in", 4)
    result, ck = f"{root}/counts", f"{root}/ck"
    source = f"{root}/in/*"
    history_stream.follow(spark, source, result, ck, max_files=1)
    got = streams.current_rows(spark, result, ["job_id", "day"]).collect()
    want = history_stream.outcome_counts(inbox).collect()
    assert bag(got) == bag(want)
    # Running again over the same files changes nothing.
    history_stream.follow(spark, source, result, ck)
    assert bag(streams.current_rows(spark, result, ["job_id", "day"]).collect()) == bag(want)


def test_append_history_is_idempotent(spark, sf001):
    root = _scratch()
    table = f"{root}/job_history"
    tables.write_table(spark.read.parquet(f"{sf001}/job_history.parquet"), table)
    inbox = spark.read.parquet(f"{sf001}/history_inbox.parquet")
    once = history.append_to_history(spark, inbox, table).count()
    twice = history.append_to_history(spark, inbox, table).count()
    assert once == twice == 9000 + 945


def test_approximate_counts_within_tolerance(spark, sf001):
    import duckdb

    con = duckdb.connect()
    exact_runs = dict(con.execute(
        f"select cast(logged_at as date), count(distinct run_id) from '{sf001}/run_log_lines.parquet' group by 1"
    ).fetchall())
    for r in logs.approx_daily_distinct_runs(spark, sf001).collect():
        assert abs(r.n_runs - exact_runs[r.day]) <= 0.05 * exact_runs[r.day]
    exact_jobs = dict(con.execute(
        f"select cast(insert_ts as date), count(distinct job_id) from '{sf001}/job_history.parquet' group by 1"
    ).fetchall())
    for r in history.approx_daily_distinct_jobs(spark, sf001).collect():
        assert abs(r.n_jobs - exact_jobs[r.day]) <= 0.05 * exact_jobs[r.day]


def test_duration_quantiles_within_rank_bounds(spark, sf001):
    import duckdb

    con = duckdb.connect()
    values = con.execute(f"""
        select s.job_kind, cast(json_extract(try_cast(h.details as json), '$.duration_ms') as bigint) as d
        from '{sf001}/job_history.parquet' h left join '{sf001}/job_schedules.parquet' s using (job_id)
        where json_type(try_cast(h.details as json) -> '$.duration_ms') in ('UBIGINT', 'BIGINT')
    """).fetchall()
    groups = {}
    for kind, d in values:
        groups.setdefault(kind, []).append(d)
    for r in history.approx_duration_quantiles(spark, sf001).collect():
        vals = sorted(groups[r.job_kind])
        assert r.n == len(vals)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = vals[max(0, int((q - 0.01) * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, int((q + 0.01) * len(vals)))]
            assert lo <= got <= hi


def test_remote_write_refuses_read_only_connection(spark):
    from tableshift.sources import jdbc

    # A made-up URL: the refusal must happen before any connection is attempted.
    conn = jdbc.Connection("jdbc:postgresql://example.invalid/db", updatable=False)
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(jdbc.NotUpdatable):
        jdbc.write_remote(df, conn, "t")
