"""Rows that refer to keys which another table does not hold."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.sources import tables
from tableshift.sources.environment import Environment


class Reference(NamedTuple):
    """A column that holds keys of another table."""

    schema: str
    table: str
    column: str
    ref_schema: str
    ref_table: str
    ref_column: str


#: The references among the business tables.
BUSINESS_TABLES = [
    Reference("geo", "nation", "n_regionkey", "geo", "region", "r_regionkey"),
    Reference("parties", "customer", "c_nationkey", "geo", "nation", "n_nationkey"),
    Reference("parties", "supplier", "s_nationkey", "geo", "nation", "n_nationkey"),
    Reference("sales", "orders", "o_custkey", "parties", "customer", "c_custkey"),
    Reference("sales", "lineitem", "l_orderkey", "sales", "orders", "o_orderkey"),
    Reference("sales", "lineitem", "l_partkey", "sales", "part", "p_partkey"),
    Reference("sales", "lineitem", "l_suppkey", "parties", "supplier", "s_suppkey"),
]


def missing_keys(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``value``, ``n_rows`` and ``broken`` for each value of a column: whether it is no key of the other table.

    A value's rows are counted before the join, so one that very many rows hold costs no more than another.
    NULL refers to nothing and is left out.
    """
    held = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_rows"))
    known = keys.select(F.col(key).alias("value"), F.lit(True).alias("known")).distinct()
    return held.join(known, "value", "left").select("value", "n_rows", F.col("known").isNull().alias("broken"))


def broken_references(
    spark: SparkSession, env: Environment, references: list[Reference], broken: Environment
) -> DataFrame:
    """Per reference: rows that refer to something, those among them whose key is missing, and the missing keys.

    The broken rows of each referring table are written to ``broken`` under its name, with the breaking
    column's name as ``broken_column``; a row that breaks in two columns is written for each.
    """
    counts, rows_of = [], {}
    for r in references:
        rows, keys = env.read(spark, r.schema, r.table), env.read(spark, r.ref_schema, r.ref_table)
        values = missing_keys(rows, r.column, keys, r.ref_column)
        counts.append(
            values.agg(
                F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("broken"), F.col("n_rows"))), F.lit(0)).alias("n_broken"),
                F.count_if("broken").alias("n_missing_keys"),
            ).select(
                F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"), F.lit(r.ref_table).alias("ref_table_name"), "*"
            )
        )
        lost = rows.where(F.col(r.column).isNotNull()).join(keys, rows[r.column] == keys[r.ref_column], "left_anti")
        rows_of.setdefault((r.schema, r.table), []).append(lost.withColumn("broken_column", F.lit(r.column)))
    for name, found in rows_of.items():
        tables.write_table(reduce(DataFrame.unionAll, found), broken.path(*name))
    return reduce(DataFrame.unionAll, counts)
