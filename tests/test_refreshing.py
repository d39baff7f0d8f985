"""Environments kept up to date: stopped runs, later changes, shared snapshots and lost keys."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tableshift.operators import changes, graph
from tableshift.sources import tables

SCHEMA = "id bigint, x double, name string"
NAN = float("nan")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(spark, env, rows_by_table):
    for name, rows in rows_by_table.items():
        tables.write_table(spark.createDataFrame(rows, SCHEMA), env.path("s", name))


def _version(spark, env, table):
    return tables.latest_commit(spark, env.path("s", table)).version


def test_fingerprints_tell_nulls_and_repeats_apart(spark):
    def frame(*rows):
        return spark.createDataFrame(list(rows), "a string, b string, c array<int>")

    row = ("x", None, [1, None])
    assert changes.same_rows(frame(row, row, (None, "y", None)), frame((None, "y", None), row, row))
    for other in ((None, "x", [1, None]), ("x", None, [None, 1]), ("x", "", [1, None]), ("x", None, None)):
        assert not changes.same_rows(frame(row), frame(other))
    assert not changes.same_rows(frame(row), frame(row, row, row))


@pytest.mark.parametrize("seeds", [[1], [3, 50], [99], []])
def test_dependents_follow_chains_and_cycles(spark, seeds):
    edges = [(i + 1, i) for i in range(1, 40)] + [(51, 50), (50, 52), (52, 51), (20, 51), (60, 61)]
    want, todo = set(seeds), list(seeds)
    while todo:
        at = todo.pop()
        new = {d for d, r in edges if r == at} - want
        want |= new
        todo += new
    frame = spark.createDataFrame([(s,) for s in seeds], "id bigint")
    found = graph.depending_on(spark.createDataFrame(edges, "dep bigint, ref bigint"), frame)
    assert sorted(r.id for r in found.collect()) == sorted(want)
