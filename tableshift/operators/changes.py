"""Which rows of two versions of a table differ, found by fingerprints, and bringing one up to the other.

A fingerprint adds up the hashes of rows, so it does not depend on their order and repeats count.  Tables
are first compared by the fingerprints of a fixed number of buckets, which each task adds up before the
shuffle: equal tables move no rows.  Only rows in buckets that differ are looked at one by one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tableshift.session import materialize
from tableshift.sources import tables
from tableshift.sources.environment import Environment

#: Parts into which a table's rows are dealt by a hash.  Their numbers are all that reaches the driver.
BUCKETS = 4096

CHANGES_SCHEMA = (
    "schema_name string, table_name string, keys_added bigint, keys_changed bigint, keys_removed bigint, rows_target bigint"
)


def _hash(df: DataFrame, names: list[str]) -> Column:
    """A row's hash over the named columns; one that the table lacks is NULL."""
    values = []
    for c in names:
        column = df[c] if c in df.columns else F.lit(None).cast("string")
        if c in df.columns and isinstance(df.schema[c].dataType, (ArrayType, MapType, StructType, VariantType)):
            # Hashes pass over NULLs within nested values, their text does not.
            column = F.to_json(F.struct(column), {"ignoreNullFields": "false"})
        values.append(column)
    # Hashes also pass over NULL columns, so it counts which ones are.
    nulls = F.concat(*[F.when(v.isNull(), "0").otherwise("1") for v in values])
    return F.xxhash64(*values, nulls)


def _bucket(df: DataFrame, names: list[str]) -> Column:
    return F.pmod(_hash(df, names), F.lit(BUCKETS)).cast("int")


def _unlike(source: DataFrame, target: DataFrame, by, names: list[str]) -> DataFrame:
    """The values of ``by(side)`` whose rows have other fingerprints on either side, and which sides have them."""
    sides = []
    for df, weight in ((source, 1), (target, -1)):
        groups = by(df)
        row = df.select(*groups, _hash(df, names).alias("_hash"))
        sides.append(
            row.select(
                *[c for c in row.columns if c != "_hash"],
                F.lit(weight).cast("bigint").alias("_n"),
                # Two halves of the hash, so that no sum can overflow.
                (F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF)) * weight).alias("_low"),
                (F.shiftright("_hash", 32) * weight).cast("bigint").alias("_high"),
                F.lit(weight > 0).alias("_source"),
            )
        )
    keys = [c for c in sides[0].columns if c not in ("_n", "_low", "_high", "_source")]
    sums = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("_n", "_low", "_high")],
        F.bool_or("_source").alias("in_source"),
        F.bool_or(~F.col("_source")).alias("in_target"),
    )
    return sums.where("_n <> 0 or _low <> 0 or _high <> 0").select(*keys, "in_source", "in_target")


def same_types(source: DataFrame, target: DataFrame) -> bool:
    """Whether the columns that both sides have are of the same types, as equal hashes need."""
    kinds = dict(target.dtypes)
    return all(kinds.get(c, kind) == kind for c, kind in source.dtypes)


def unlike_parts(source: DataFrame, target: DataFrame, keys: list[str] | None = None) -> tuple[DataFrame, DataFrame] | None:
    """The rows of both sides in those buckets whose rows differ; None if no row does.

    Rows are dealt to buckets by ``keys``, or else by all columns.
    """
    if not same_types(source, target):
        return source, target
    names = list(dict.fromkeys([*source.columns, *target.columns]))
    found = _unlike(source, target, lambda df: [_bucket(df, keys or names).alias("bucket")], names).select("bucket").collect()
    if not found:
        return None
    buckets = [r.bucket for r in found]
    if len(buckets) == BUCKETS:
        return source, target
    return tuple(df.where(_bucket(df, keys or names).isin(buckets)) for df in (source, target))


def same_rows(source: DataFrame, target: DataFrame) -> bool:
    """Whether both tables have the same columns and hold the same rows equally often, in any order."""
    return dict(source.dtypes) == dict(target.dtypes) and unlike_parts(source, target) is None


def changed_keys(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``in_source`` and ``in_target`` of each key whose rows are not the same on both sides.

    Several rows may share a key; repeats count, their order does not.  NULL is a key like any other.
    """
    parts = unlike_parts(source, target, keys) or (source.limit(0), target.limit(0))
    names = list(dict.fromkeys([*source.columns, *target.columns]))
    return _unlike(*parts, lambda df: [df[k] for k in keys], names)


def _with_keys(df: DataFrame, changed: DataFrame, keys: list[str], how: str) -> DataFrame:
    matching = [df[k].eqNullSafe(changed[k]) for k in keys]
    return df.join(changed, matching, how)


def catch_up(
    spark: SparkSession,
    source: Environment,
    target: Environment,
    keys: dict[tuple[str, str], list[str]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Apply to ``target`` what was added, changed or removed in ``source`` since it was copied.

    Rows are told apart by their table's ``keys``, by default its first column.  Only rows with changed
    keys are taken from the source; they and the target's other rows become the table's new version in one
    step, so a table changes as a whole or not at all.  Nothing is written for a table without changes.
    A table that the target lacks is copied whole, and one that only the target has is left alone.
    """

    def one(name: tuple[str, str]) -> tuple:
        new = source.read(spark, *name)
        by = (keys or {}).get(name, new.columns[:1])
        old = target.read(spark, *name) if target.has(spark, *name) else spark.createDataFrame([], new.schema)
        changed, seen = materialize(
            changed_keys(new, old, by),
            "changed-keys",
            added=F.count_if(~F.col("in_target")),
            changed=F.count_if(F.col("in_source") & F.col("in_target")),
            removed=F.count_if(~F.col("in_source")),
        )
        if any(seen.values()) or not target.has(spark, *name):
            kept = _with_keys(old, changed, by, "left_anti")
            taken = _with_keys(new, changed, by, "left_semi")
            tables.write_table(taken.unionByName(kept, allowMissingColumns=True).select(*new.columns), target.path(*name))
        counts = (seen[c] for c in ("added", "changed", "removed"))
        return *name, *counts, target.read(spark, *name).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame(list(pool.map(one, source.all_tables(spark))), CHANGES_SCHEMA)
