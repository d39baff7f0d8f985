"""Due schedules at instants: lists, first instants and hourly load against plain pairs."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tableshift.sources import tables

SCHEDULE = "job_id bigint, job_kind string, is_active boolean, run_days string, run_time bigint, run_week string"
MINUTE = 60_000_000


def _tables(spark, seed=3):
    """Made-up schedules and instants close to the ends of minutes, hours and days; some job ids repeat or are NULL."""
    rng = random.Random(seed)
    near = [0, 1, 59, 60, 61, 119, 120, 1439]
    days = ['["Mon","Tue"]', '"Mon"', '{"Tue": 1}', '["mon"]', "[]", '["Mon","Mon","Wed"]']
    weeks = [None, None, "2", "[2,3]", '"2"', "[0]", "null", "{"]
    at = lambda: rng.choice(near) * MINUTE + rng.choice([0, 0, 1, 30_000_000, MINUTE - 1])
    jobs = [
        (rng.choice([None, i, i, i, i % 7]), rng.choice(["query", "inbound", "outbound", None]), rng.random() < 0.9,
         rng.choice(days), rng.choice([at(), at(), at(), -5_000_000, None]), rng.choice(weeks))
        for i in range(150)
    ]
    start = dt.datetime(2026, 1, 5)
    ticks = [(i, start + dt.timedelta(days=rng.choice([0, 1, 2, 7, 8, 14]), microseconds=at())) for i in range(200)]
    ticks.append((200, None))
    return spark.createDataFrame(jobs, SCHEDULE), spark.createDataFrame(ticks, "tick_id bigint, tick_ts timestamp_ntz")


def _bag(df):
    return sorted(map(repr, df.collect()))


def _crowded(spark, n=200_000):
    """As many schedules as instants, all in one minute: 40 billion pairs, too many to be made."""
    jobs = spark.range(n).selectExpr(
        "id as job_id", "'query' as job_kind", "true as is_active", "'\"Mon\"' as run_days", "36000000000L as run_time", "string(null) as run_week"
    )
    ticks = spark.range(n).selectExpr("id as tick_id", "timestamp_ntz'2026-01-05 10:00:00' + make_dt_interval(0, 0, 0, id / 10000) as tick_ts")
    return jobs, ticks


def test_long_values_are_not_held_by_the_hundred(spark, tmp_path):
    # Made-up text that does not repeat within the window of the compression.
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=200_000))
    rows = spark.range(0, 60, 1, 1).select("id", F.concat("id", F.repeat(F.lit(text), 20)).alias("text"))
    tables.write_table(rows, str(tmp_path / "t"), long_values=True)
    (file,) = (tmp_path / "t").rglob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1
