"""Restarts, exact values and whole error texts of copies, appends and streams."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableshift.operators import ordered
from tableshift.plans import history
from tableshift.session import new_work_dir
from tableshift.sources import streams, tables
from tableshift.streaming import log_stream


def test_ordered_scans_equal_a_plain_window_over_many_segments(spark):
    rows = spark.range(1_000_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(9)) % 4).alias("k"),
        F.xxhash64("id").alias("o"),
        (F.xxhash64("id", F.lit(1)) % 1_000_000).alias("v"),
        F.lit("extra").alias("other"),
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.exchange.reuse": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plain = Window.partitionBy("k").orderBy("o")
        found = ordered.max_before(ordered.previous_row(rows, ["k"], ["o"], ["v"]), ["k"], ["o"], "v", "m")
        want = rows.withColumn("prev_v", F.lag("v").over(plain)).withColumn(
            "m", F.max("v").over(plain.rowsBetween(Window.unboundedPreceding, -1))
        )
        total = F.sum(F.xxhash64("k", "o", "v", "other", "prev_v", "m").cast("decimal(38,0)"))
        assert found.agg(total, F.count("*")).first() == want.agg(total, F.count("*")).first()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_writer_that_stops_leaves_the_previous_version(spark):
    table = f"{new_work_dir(spark, 'test')}/t"
    tables.write_table(spark.range(3), table)
    fs, log = tables._hadoop(spark, f"{table}/_log/{2:020d}.json.half.new")
    fs.create(log, False).close()  # what a writer leaves that stops within the file
    assert tables.read_table(spark, table).count() == 3
    tables.write_table(spark.range(5), table)
    assert tables.read_table(spark, table).count() == 5
    with pytest.raises(Exception, match="exist"):
        tables._write_new_file(spark, f"{table}/_log/{2:020d}.json", "{}")


def test_only_new_inbox_files_are_appended(spark):
    root = new_work_dir(spark, "test")
    columns = "insert_ts timestamp_ntz, job_id bigint, details string"

    def deliver(name, n, mode="errorifexists"):
        rows = spark.range(n).select(F.lit("2026-01-05").cast("timestamp_ntz").alias("insert_ts"), F.col("id").alias("job_id"), F.lit(name).alias("details"))
        rows.coalesce(1).write.mode(mode).parquet(f"{root}/inbox/d={name}")

    def append():
        inbox = spark.read.schema(columns).parquet(f"{root}/inbox").select("insert_ts", "job_id", "details")
        return history.append_to_history(spark, inbox, f"{root}/history").count()

    old = spark.sql("select 7L id, timestamp_ntz'2026-01-01' insert_ts, 1L job_id, 'x' details")
    tables.write_table(old, f"{root}/history")
    deliver("a", 2)
    assert append() == 3
    assert append() == 3
    deliver("b", 1)
    assert append() == 4
    deliver("b", 3, "overwrite")
    assert append() == 7


def lines(spark, path, run, texts):
    rows = [(run, "s.py", i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "run_id string, script string, line_no bigint, line string")
    frame.withColumn("logged_at", F.lit("2026-01-05").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(path)


def test_a_stream_resumes_at_once_and_a_new_checkpoint_loses_nothing(spark):
    root = new_work_dir(spark, "test")
    source, table = f"{root}/lines", f"{root}/outcomes"

    def outcomes():
        return {r.run_id: r.status for r in streams.current_rows(spark, table, ["run_id"]).collect()}

    lines(spark, source, "a", ["start"])
    log_stream.follow(spark, source, table, f"{root}/one")
    lines(spark, source, "a", ["start", "s.py is DONE"])
    log_stream.follow(spark, source, table, f"{root}/one")
    assert outcomes() == {"a": "completed"}

    # As if the stream had stopped after its commit to the table, before its own.
    fs, last = tables._hadoop(spark, f"{root}/one/commits/1")
    assert fs.delete(last, False)
    lines(spark, source, "b", ["ERROR"])
    log_stream.follow(spark, source, table, f"{root}/one")
    assert outcomes() == {"a": "completed", "b": "failed"}

    lines(spark, source, "c", ["start"])
    log_stream.follow(spark, source, table, f"{root}/two")
    assert outcomes() == {"a": "completed", "b": "failed", "c": "running"}
    assert json.loads(tables._read_file(spark, f"{root}/two/metadata"))["id"]


def test_results_are_plain_files_with_the_newest_row_of_each_key(spark):
    root = new_work_dir(spark, "test")
    for turn in range(4):
        spark.createDataFrame([(None, turn), (turn % 2, turn)], "k int, v int").write.mode("append").parquet(f"{root}/in")
        stream = streams.parquet_stream(spark, f"{root}/in", spark.range(0).selectExpr("int(id) k", "int(id) v").schema)
        newest = stream.groupBy("k").agg(F.max("v").alias("v"))
        streams.keep_updates(newest, f"{root}/out", f"{root}/checkpoint", once=True)
    found = streams.current_rows(spark, f"{root}/out", ["k"]).collect()
    assert {(r.k, r.v) for r in found} == {(None, 3), (0, 2), (1, 3)}
    (stream,) = tables.list_dirs(spark, f"{root}/out")
    assert tables.list_dirs(spark, f"{root}/out/{stream}") == ["0", "1", "2", "3"]
    # The state is kept by RocksDB, and other streams of the session are left as they are.
    assert tables._read_file(spark, f"{root}/checkpoint/offsets/0").count("RocksDBStateStoreProvider") == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")
