"""Building blocks against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tableshift.operators import numbering, ordered, rules
from tableshift.operators.logs import run_outcomes


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}"
        rows.append((key, i, rng.randint(0, 50), rng.random() < 0.3))
    rows.append((None, n + 1, 5, True))  # a NULL key is a key of its own
    return rows


def test_previous_row_matches_python(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint, f boolean").repartition(7)
    got = {(r.k, r.o): r.prev_v for r in ordered.previous_row(df, ["k"], ["o"], ["v"]).collect()}
    want, last = {}, {}
    for k, o, v, _ in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        want[(k, o)] = last.get(k)
        last[k] = v
    assert got == want


def test_max_before_matches_python(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint, f boolean").repartition(5)
    got = {(r.k, r.o): r.m for r in ordered.max_before(df, ["k"], ["o"], "v", "m").collect()}
    want, best = {}, {}
    for k, o, v, _ in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        want[(k, o)] = best.get(k)
        best[k] = v if best.get(k) is None else max(best[k], v)
    assert got == want


def test_failure_streaks_match_python(spark):
    rows = _skewed_rows(4000, seed=11)
    # Long all-failed stretches make the streak cross segment boundaries.
    rows += [("hot", 10_000 + i, 0, True) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint, f boolean").repartition(9)
    got = {r.k: (r.longest_streak, r.current_streak, r.n_records)
           for r in ordered.failure_streaks(df, ["k"], ["o"], "f").collect()}
    want = {}
    by_key = {}
    for k, o, _, f in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        by_key.setdefault(k, []).append(f)
    for k, flags in by_key.items():
        best = cur = 0
        for f in flags:
            cur = cur + 1 if f else 0
            best = max(best, cur)
        want[k] = (best, cur, len(flags))
    assert got == want


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_numbering_is_dense_and_split_independent(spark, parts):
    rng = random.Random(3)
    rows = [(rng.randint(0, 20), f"x{rng.randint(0, 5)}") for _ in range(500)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    out = numbering.assign_ids(df, None, "id", ["a", "b"], step=10, start=100).collect()
    ids = sorted(r.id for r in out)
    assert ids == [100 + 10 * k for k in range(1, len(rows) + 1)]
    ranked = sorted(out, key=lambda r: r.id)
    keys = [((r.a is not None, r.a or 0), (r.b is not None, r.b or "")) for r in ranked]
    assert keys == sorted(keys)


def test_assign_ids_starts_after_existing_and_at_one_when_empty(spark):
    new = spark.createDataFrame([(3,), (1,), (2,)], "a int")
    existing = spark.createDataFrame([(7,), (41,)], "id bigint")
    empty = spark.createDataFrame([], "id bigint")
    assert [r.id for r in numbering.assign_ids(new, existing, "id", ["a"]).orderBy("a").collect()] == [42, 43, 44]
    assert [r.id for r in numbering.assign_ids(new, empty, "id", ["a"]).orderBy("a").collect()] == [1, 2, 3]


def test_run_outcomes_cases(spark):
    # Made-up log lines covering each way a run can be decided.
    lines = [
        ("a", "s.sql", 1, "NOTICE: start"), ("a", "s.sql", 2, "ERROR: boom"), ("a", "s.sql", 3, "s.sql is DONE"),
        ("b", "s.sql", 1, "s.sql is DONE"), ("b", "s.sql", 2, "ERROR: late"),
        ("c", "s.sql", 5, "  ERROR and s.sql is DONE  "),
        ("d", "s.sql", 1, "error: lower"), ("d", "s.sql", 2, "t.sql is DONE"), ("d", "s.sql", 3, "   "),
        ("e", "s.sql", 2, "s.sql is DONE"), ("e", "s.sql", 2, "s.sql is DONE"),
    ]
    df = spark.createDataFrame(lines, "run_id string, script string, line_no bigint, line string")
    got = {r.run_id: (r.status, r.line_no, r.message) for r in run_outcomes(df).collect()}
    assert got == {
        "a": ("failed", 2, "ERROR: boom"),
        "b": ("completed", 1, "s.sql is DONE"),
        "c": ("failed", 5, "ERROR and s.sql is DONE"),
        "d": ("running", None, None),
        "e": ("completed", 2, "s.sql is DONE"),
    }


def test_check_keys_and_exclusion(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d")], "k int, v string")
    prim = {(r.k, r.n) for r in rules.check_keys(df, ["k"], primary=True).collect()}
    uniq = {(r.k, r.n) for r in rules.check_keys(df, ["k"], primary=False).collect()}
    assert prim == {(1, 2), (None, 2)} and uniq == {(1, 2)}
    t = dt.datetime(2024, 1, 1)
    spans = spark.createDataFrame(
        [(1, "j", t, t + dt.timedelta(hours=1)), (2, "j", t + dt.timedelta(hours=1), t + dt.timedelta(hours=2)),
         (3, "j", t + dt.timedelta(minutes=90), t + dt.timedelta(hours=3)), (4, "j", t, t + dt.timedelta(hours=1))],
        "id int, job string, s timestamp_ntz, e timestamp_ntz",
    )
    bad = {r.id for r in rules.check_exclusion(spans, ["job"], "s", "e", ["id"]).collect()}
    assert bad == {3, 4}


def test_conform_by_name_and_position(spark):
    src = spark.createDataFrame([(1, "x", 9)], "b bigint, a string, extra int")
    target = spark.createDataFrame([], "a string, b bigint, c int").schema
    by_name = rules.conform(src, target, "name", {"c": 5}).collect()[0]
    assert (by_name.a, by_name.b, by_name.c) == ("x", 1, 5)
    src2 = spark.createDataFrame([("y", 2, None)], "p string, q bigint, r int")
    by_pos = rules.conform(src2, target, "position").collect()[0]
    assert (by_pos.a, by_pos.b, by_pos.c) == ("y", 2, None)


def test_update_where_keeps_other_rows(spark):
    df = spark.createDataFrame([(1, "x", 1), (2, " x ", 1), (3, None, None)], "id int, s string, active int")
    out = rules.update_where(df, F.col("s") == "x", {"active": F.lit(0)}).orderBy("id").collect()
    assert [(r.id, r.s, r.active) for r in out] == [(1, "x", 0), (2, " x ", 1), (3, None, None)]
