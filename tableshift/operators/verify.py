"""Verification and profiling: counts, reconciliation, copy summaries, sizes, newest rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.functions.sizes import estimate_rows, size_pretty
from tableshift.operators.changes import unlike_parts
from tableshift.sources import tables
from tableshift.sources.environment import Environment

ROW_COUNTS_SCHEMA = "schema_name string, table_name string, row_count bigint"
COMPARISON_SCHEMA = (
    "schema_name string, table_name string, only_source bigint, only_target bigint, identical boolean"
)
SIZES_SCHEMA = "schema_name string, table_name string, size_bytes bigint"


def row_counts(spark: SparkSession, env: Environment) -> DataFrame:
    """Exact row count of every table of ``env``; an empty table gives 0.

    One job: a count per table (Parquet answers from footers), combined with a union.
    """
    parts = [
        env.read(spark, s, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s).alias("schema_name"), F.lit(t).alias("table_name"), "row_count"
        )
        for s, t in env.all_tables(spark)
    ]
    if not parts:
        return spark.createDataFrame([], ROW_COUNTS_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def reconcile(source_counts: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Source and target counts side by side; ``matches`` needs both present and equal."""
    s = source_counts.select("schema_name", "table_name", F.col("row_count").alias("rows_source"))
    t = target_counts.select("schema_name", "table_name", F.col("row_count").alias("rows_target"))
    both = s.join(t, ["schema_name", "table_name"], "full_outer")
    matches = F.coalesce(
        F.col("rows_source").isNotNull()
        & F.col("rows_target").isNotNull()
        & (F.col("rows_source") == F.col("rows_target")),
        F.lit(False),
    )
    return both.select("schema_name", "table_name", "rows_source", "rows_target", matches.alias("matches"))


def differing_rows(source: DataFrame | None, target: DataFrame | None) -> DataFrame:
    """``side, surplus, row``: each different row that one side holds more often, and by how much.

    Rows are equal if all columns are, matched by name; NULL equals NULL and NaN equals NaN.  A
    column that one side lacks is NULL there, and an absent side has no rows.  Each task adds up
    its repeats first, so a row that occurs very often costs the shuffle no more than another.
    """
    names = list(dict.fromkeys(c for df in (source, target) if df is not None for c in df.columns))
    counted = []
    for df, weight in ((source, 1), (target, -1)):
        if df is not None:
            row = F.struct(*[(df[c] if c in df.columns else F.lit(None)).alias(c) for c in names])
            counted.append(df.select(row.alias("row"), F.lit(weight).cast("bigint").alias("n")))
    net = reduce(DataFrame.unionAll, counted).groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0")
    side = F.when(F.col("n") > 0, "source").otherwise("target")
    return net.select(side.alias("side"), F.abs("n").alias("surplus"), "row")


def compare(
    spark: SparkSession,
    source: Environment,
    target: Environment,
    differences: Environment,
    parallelism: int = 4,
) -> DataFrame:
    """Compare every table of two environments row by row.

    The differing rows of each table (see ``differing_rows``) are written to ``differences``
    under its schema and name, and counted from there.  A table is ``identical`` if both sides
    have it and no row differs.  Fingerprints come first, so that equal rows are hardly moved.
    """
    held = [set(env.all_tables(spark)) for env in (source, target)]
    names = sorted(held[0] | held[1])

    def one(name: tuple[str, str]) -> tuple:
        sides = [env.read(spark, *name) if name in of else None for env, of in zip((source, target), held, strict=True)]
        if None not in sides:
            sides = unlike_parts(*sides) or [df.limit(0) for df in sides]
        tables.write_table(differing_rows(*sides), differences.path(*name))
        surplus = differences.read(spark, *name).groupBy("side").agg(F.sum("surplus").alias("n")).collect()
        found = {r.side: r.n for r in surplus}
        return *name, found.get("source", 0), found.get("target", 0), name in held[0] & held[1] and not found

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame(list(pool.map(one, names)), COMPARISON_SCHEMA)


def stored_sizes(spark: SparkSession, env: Environment, schemas: list[str]) -> DataFrame:
    """``size_bytes`` of the files that hold the current rows of each table of ``schemas``."""
    sizes = [(s, t, tables.stored_bytes(spark, env.path(s, t))) for s in schemas for t in env.table_names(spark, s)]
    return spark.createDataFrame(sizes, SIZES_SCHEMA)


def migration_summary(report: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per schema: tables copied and failed, rows on each side.

    A failed table adds to the source total and not to the target total.  Sums over no
    values are 0.
    """
    group = group or ["schema_name"]
    ok = F.col("status") == "OK"
    return report.groupBy(*group).agg(
        F.count_if(ok).cast("bigint").alias("tables_ok"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("tables_failed"),
        F.coalesce(F.sum("rows_source"), F.lit(0)).cast("bigint").alias("rows_source"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_target"))), F.lit(0)).cast("bigint").alias("rows_target"),
    )


def with_estimate(stats: DataFrame, block_size: int = 8192) -> DataFrame:
    """Add ``estimate_row_count`` from ``reltuples``, ``relpages`` and ``size_bytes``."""
    return stats.withColumn(
        "estimate_row_count",
        estimate_rows(F.col("reltuples"), F.col("relpages"), F.col("size_bytes"), block_size),
    )


def schema_sizes(sizes: DataFrame, in_scope: DataFrame) -> DataFrame:
    """Bytes per in-scope schema, smallest first, with a readable size and a rank.

    Each distinct table counts once, with its largest recorded size.  ``in_scope`` holds
    the schema names; it is small and joined as a semi-join.
    """
    per_table = sizes.groupBy("schema_name", "table_name").agg(F.max("size_bytes").alias("size_bytes"))
    per_schema = (
        per_table.join(in_scope, "schema_name", "left_semi")
        .groupBy("schema_name")
        .agg(F.sum("size_bytes").cast("bigint").alias("size_bytes"))
    )
    ranked = per_schema.withColumn(
        "rank", F.row_number().over(_global_order(F.col("size_bytes"), F.col("schema_name")))
    )
    return ranked.select("schema_name", "size_bytes", size_pretty(F.col("size_bytes")).alias("size_pretty"),
                         F.col("rank").cast("bigint").alias("rank"))


def _global_order(*cols: Column):
    from pyspark.sql import Window

    # Used only on per-schema results, whose size is the number of schemas.
    return Window.orderBy(*cols)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, as an aggregate.

    ``max_by`` over a struct of all columns is a partial aggregate: each task keeps one
    candidate per key before the shuffle, so a hot key costs no more than a cold one.
    ``order`` is a list of columns compared left to right; negate a column to prefer its
    smallest value.
    """
    row = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    best = df.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_best"))
    return best.select(*keys, "_best.*")
