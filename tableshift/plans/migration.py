"""Migration jobs: plan, move, copy, count and snapshot environments.

The old environment is the exported business tables grouped into schemas
(``sources.exports.OLD_ENVIRONMENT_LAYOUT``); the schema registry says which schemas move
and in what order.  Every job that writes does so below a fresh folder inside the
session's shared folder (``spark.checkpoint.dir``) and returns what it reads back from the
target, so a broken copy cannot report success.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.operators import move, rules, verify
from tableshift.operators.views import rebuild_listed_views
from tableshift.sources import exports, tables
from tableshift.sources.environment import Environment
from tableshift.session import new_work_dir


def in_scope_schemas(registry: DataFrame) -> DataFrame:
    """Schema names with at least one registry row whose ``active`` is 1 (NULL is not)."""
    return registry.where(F.col("active") == 1).select("schema_name").distinct()


def plan_from_registry(registry: DataFrame) -> DataFrame:
    """One row per in-scope schema from its active row with the smallest id, numbered.

    ``position`` orders by ``migration_order`` (NULL last), ties by that row's id.  The
    registry is a small control table, so the final numbering runs in one partition.
    """
    active = registry.where(F.col("active") == 1)
    first = verify.latest_per_key(active, ["schema_name"], [-F.col("id")])
    order = Window.orderBy(F.col("migration_order").asc_nulls_last(), F.col("id"))
    return first.select(
        "schema_name",
        F.row_number().over(order).cast("bigint").alias("position"),
        "database_name",
        "schema_owner",
        "migration_order",
        "is_developer",
    )


def migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schemas a migration will move, with owner and order."""
    return plan_from_registry(exports.load(spark, data_dir, "schema_registry"))


MIGRATION_PLAN_SQL = """
with active as (select * from schema_registry where active = 1),
first as (
  select *, row_number() over (partition by schema_name order by id) as rn from active
)
select schema_name,
       row_number() over (order by migration_order asc nulls last, id) as position,
       database_name, schema_owner, migration_order, is_developer
from first where rn = 1
"""


def _move_order(plan: DataFrame) -> list[str]:
    """The schemas of a migration plan in the order in which they move."""
    return [r["schema_name"] for r in plan.orderBy("position").select("schema_name").collect()]


def migrate_active_schemas(
    spark: SparkSession,
    data_dir: str,
    parallelism: int = 4,
    target_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Move every active schema to a new environment and total the copies per schema.

    Schemas go in plan order; each table is copied whole and published only when its
    count is right.  Once all rows have arrived, the views of these schemas are rebuilt over
    them, if the export lists any.  Every in-scope schema gets a row, also one with no source
    tables.  A stopped run is taken up again with the same ``target_root`` and ``run_id``.
    """
    plan = migration_plan(spark, data_dir)
    order = _move_order(plan)
    target = Environment.at(target_root or f"{new_work_dir(spark, 'migrate')}/new")

    def rebuild() -> None:
        if tables.path_exists(spark, exports.table_path(data_dir, "view_definitions")):
            listed = exports.load(spark, data_dir, "view_definitions")
            rebuild_listed_views(spark, target, listed.join(plan, "schema_name", "left_semi"))

    report = move.migrate(
        spark,
        exports.old_environment(data_dir),
        target,
        order,
        run_id or f"run-{uuid.uuid4().hex[:12]}",
        parallelism,
        after_tables=rebuild,
    )
    summary = verify.migration_summary(report)
    joined = plan.select("schema_name", "position").join(summary, "schema_name", "left")
    return joined.select(
        "schema_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["tables_ok", "tables_failed", "rows_source", "rows_target"]
        ],
    )


def _counts_sql(layout_schemas: list[str] | None = None) -> str:
    parts = []
    for schema, names in exports.OLD_ENVIRONMENT_LAYOUT.items():
        if layout_schemas is not None and schema not in layout_schemas:
            continue
        for t in names:
            parts.append(
                f"select '{schema}' as schema_name, '{t}' as table_name, count(*) as row_count from {t}"
            )
    return "\nunion all\n".join(parts)


MIGRATE_ACTIVE_SCHEMAS_SQL = f"""
with active as (select distinct schema_name from schema_registry where active = 1),
counts as ({_counts_sql()})
select a.schema_name,
       cast(count(c.table_name) as bigint) as tables_ok,
       cast(0 as bigint) as tables_failed,
       cast(coalesce(sum(c.row_count), 0) as bigint) as rows_source,
       cast(coalesce(sum(c.row_count), 0) as bigint) as rows_target
from active a left join counts c on c.schema_name = a.schema_name
group by a.schema_name
"""


def resume_migration(
    spark: SparkSession, source: Environment, target: Environment, registry: DataFrame, run_id: str
) -> DataFrame:
    """Finish the migration ``run_id`` of the active schemas, which stopped half-way.

    Tables that the run had finished are ``kept``, whatever has happened to the source since; all others are
    ``copied`` whole.  ``rows_target`` is counted in the new environment.
    """
    report = move.migrate(spark, source, target, _move_order(plan_from_registry(registry)), run_id)
    names = ["schema_name", "table_name"]
    counts = verify.row_counts(spark, target).withColumnRenamed("row_count", "rows_target")
    return report.select(*names, "action").join(counts, names, "left")


def schema_sizes_after_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the active schemas and set each one's stored bytes beside those in the old environment.

    Sizes are those of the files that hold the current rows, smallest schema first.
    """
    old = exports.old_environment(data_dir)
    target = Environment.at(f"{new_work_dir(spark, 'sizes')}/new")
    order = _move_order(migration_plan(spark, data_dir))
    move.migrate(spark, old, target, order, f"run-{uuid.uuid4().hex[:12]}")
    before, after = (
        verify.stored_sizes(spark, env, order).groupBy("schema_name").agg(
            F.count("*").alias("n_tables"), F.sum("size_bytes").alias("bytes")
        )
        for env in (old, target)
    )
    both = before.select("schema_name", F.col("bytes").alias("bytes_source")).join(
        after.withColumnRenamed("bytes", "bytes_target"), "schema_name", "left"
    )
    # One row for each schema, so one task can number them.
    smallest_first = Window.orderBy("bytes_target", "schema_name")
    return both.select(
        "schema_name",
        F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"),
        "bytes_source",
        F.coalesce("bytes_target", F.lit(0)).cast("bigint").alias("bytes_target"),
    ).withColumn("position", F.row_number().over(smallest_first).cast("bigint"))


def refresh_environment(
    spark: SparkSession,
    master: Environment,
    old: Environment,
    registry: DataFrame,
    definitions: DataFrame,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Build a fresh environment from a snapshot of ``master`` and the active schemas of ``old``.

    The master's tables are frozen and restored; each table of an active schema of ``old`` then
    replaces the restored one of its name, and the views of these schemas are rebuilt from
    ``definitions`` over all rows.  Neither source is changed.  One row per table: its ``origin``
    (``snapshot`` or ``old``), the rows there and those read back from the new environment, and
    ``OK`` if they agree, else ``FAILED``.
    """
    root = new_work_dir(spark, "refresh")
    at = at or dt.datetime.now(dt.timezone.utc)
    recorded = move.snapshot(spark, master, f"{root}/snapshots", "master", at)
    snapshot_id = move.snapshot_id_for("master", at)
    log = tables.read_table(spark, f"{root}/snapshots/_snapshot_log").first()
    new = Environment.at(f"{root}/new")
    frozen = move.frozen(spark, f"{root}/snapshots", snapshot_id)
    restored = move.restore(spark, frozen, recorded, snapshot_id, log["status"], new)
    restored = restored.select(
        "schema_name", "table_name", F.lit("snapshot").alias("origin"), F.col("rows_recorded").alias("rows_source"), "status"
    )
    plan = plan_from_registry(registry)
    listed = definitions.join(plan, "schema_name", "left_semi")
    moved = move.migrate(
        spark, old, new, _move_order(plan), snapshot_id, after_tables=lambda: rebuild_listed_views(spark, new, listed)
    ).select("schema_name", "table_name", F.lit("old").alias("origin"), "rows_source", "status")
    names = ["schema_name", "table_name"]
    expected = restored.join(moved, names, "left_anti").unionByName(moved)
    counts = verify.row_counts(spark, new).withColumnRenamed("row_count", "rows_target")
    agree = (F.col("status") == "OK") & F.col("rows_source").eqNullSafe(F.col("rows_target"))
    return expected.join(counts, names, "left").select(
        *names, "origin", "rows_source", "rows_target", F.when(agree, "OK").otherwise("FAILED").alias("status")
    )


def copy_schema_tables(
    spark: SparkSession, data_dir: str, schema: str = "sales", only: list[str] | None = None
) -> DataFrame:
    """Copy every table of one schema (or the named subset) and report each outcome."""
    target = Environment.at(f"{new_work_dir(spark, 'copy-schema')}/new")
    outcomes = move.copy_schema(spark, exports.old_environment(data_dir), target, schema, only)
    return move.report_frame(spark, outcomes)


COPY_SCHEMA_TABLES_SQL = f"""
select schema_name, table_name, 'OK' as status, row_count as rows_source,
       row_count as rows_target, cast(null as varchar) as error
from ({_counts_sql(['sales'])})
"""


def copy_table_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``lineitem`` whole, replacing the target; report source and written counts."""
    target = f"{new_work_dir(spark, 'copy-table')}/lineitem"
    outcome = move.copy_table(lambda: exports.load(spark, data_dir, "lineitem"), target)
    if outcome.status != "OK":
        raise RuntimeError(f"copy of lineitem failed: {outcome.error}")
    return spark.createDataFrame(
        [(outcome.rows_source, outcome.rows_target)], "rows_source bigint, rows_target bigint"
    )


COPY_TABLE_WITH_COUNTS_SQL = """
select count(*) as rows_source, count(*) as rows_target from lineitem
"""


def copy_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``lineitem`` partitioned by ``l_returnflag``; count rows per target partition."""
    target = f"{new_work_dir(spark, 'copy-partitioned')}/lineitem"
    source = exports.load(spark, data_dir, "lineitem")
    return move.copy_partitioned(spark, source, target, ["l_returnflag"])


COPY_PARTITIONED_TABLE_SQL = """
select l_returnflag, count(*) as row_count from lineitem group by l_returnflag
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of every table of the old environment."""
    return verify.row_counts(spark, exports.old_environment(data_dir))


ROW_COUNTS_SQL = _counts_sql()


def snapshot_environment(
    spark: SparkSession,
    data_dir: str,
    source_name: str = "old-env",
    at: dt.datetime = dt.datetime(2026, 7, 6, 0, 0, 0, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Freeze every table of the old environment under ``<source>-YYYY-MM-DD-HH-MM-SS``."""
    store = new_work_dir(spark, "snapshots")
    return move.snapshot(spark, exports.old_environment(data_dir), store, source_name, at)


SNAPSHOT_ENVIRONMENT_SQL = f"""
select 'old-env-2026-07-06-00-00-00' as snapshot_id, schema_name, table_name, row_count
from ({_counts_sql()})
"""


def deactivate_schema(spark: SparkSession, data_dir: str, schema_name: str = "dev_sane1") -> DataFrame:
    """Soft-delete one schema in a copy of the registry: ``active = 0`` on its rows.

    The registry is first copied into a fresh registry table, which is then replaced with
    the updated rows and read back.
    """
    registry_table = f"{new_work_dir(spark, 'registry')}/schema_registry"
    tables.write_table(exports.load(spark, data_dir, "schema_registry"), registry_table)
    return deactivate_in_table(spark, registry_table, schema_name)


def deactivate_in_table(spark: SparkSession, registry_table: str, schema_name: str) -> DataFrame:
    """Set ``active = 0`` where ``schema_name`` matches exactly and replace the table."""
    current = tables.read_table(spark, registry_table)
    updated = rules.update_where(
        current, F.col("schema_name") == F.lit(schema_name), {"active": F.lit(0)}
    )
    tables.write_table(updated, registry_table, "replace")
    return tables.read_table(spark, registry_table)


DEACTIVATE_SCHEMA_SQL = """
select id, database_name, schema_name, schema_owner, search_path, migration_order, is_developer,
       case when schema_name = 'dev_sane1' then 0 else active end as active
from schema_registry
"""
