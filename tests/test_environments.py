"""Environments compared row by row, measured by their files, and migrated again after a stop."""

from __future__ import annotations

import os
import tempfile
from tableshift.plans import migration
from tableshift.sources import tables

SCHEMA = "id bigint, x double, name string"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stored_bytes_are_those_of_current_files(spark):
    table = f"{_scratch()}/t"
    tables.write_table(spark.range(100_000).toDF("n"), table)
    first = tables.stored_bytes(spark, table)
    tables.write_table(spark.range(10).toDF("n"), table)
    part = f"{table}/_data/{tables.latest_commit(spark, table).parts[0]}"
    files = [os.path.getsize(f"{part}/{f}") for f in os.listdir(part) if f.endswith(".parquet")]
    assert tables.stored_bytes(spark, table) == sum(files) < first


def test_schemas_are_measured_after_the_move(spark, sf001):
    rows = migration.schema_sizes_after_move(spark, sf001).orderBy("position").collect()
    assert {r.schema_name: r.n_tables for r in rows} == {"geo": 2, "parties": 2, "sales": 3, "sandbox_a": 1}
    assert [r.position for r in rows] == [1, 2, 3, 4]
    assert all(0 < a.bytes_target <= b.bytes_target for a, b in zip(rows, rows[1:], strict=False))
    assert {r.schema_name: r.bytes_source for r in rows}["sandbox_a"] == os.path.getsize(f"{sf001}/events.parquet")
