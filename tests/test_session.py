"""Staged frames: same rows, counts taken by the write, and a plan that is a file scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableshift.session import materialize


def _joined(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], "k int, v string")
    right = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "k int, w int")
    return left.join(right, "k", "left").withColumnRenamed("w", "weight")


def test_rows_and_observed_values(spark):
    df = _joined(spark)
    out, seen = materialize(df, "test", n=F.count(F.lit(1)), total=F.sum("weight"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert seen == {"n": 4, "total": 50}
    assert out.schema == df.schema


def test_empty_input_counts_zero(spark):
    empty = _joined(spark).where(F.col("k") > 100)
    out, seen = materialize(empty, "test", n=F.count(F.lit(1)))
    assert out.count() == 0 and seen["n"] == 0


def test_no_observed_values(spark):
    out, seen = materialize(_joined(spark), "test")
    assert seen == {} and out.count() == 4


def test_staged_plan_is_a_scan(spark, capsys):
    out, _ = materialize(_joined(spark), "test")
    out.explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Join" not in plan
