"""Readers for exported tables: one Parquet file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableshift.sources.environment import Environment

# The environment the shared business tables stand for: schema name -> its tables.
OLD_ENVIRONMENT_LAYOUT = {
    "geo": ["region", "nation"],
    "parties": ["customer", "supplier"],
    "sales": ["part", "orders", "lineitem"],
    "sandbox_a": ["events"],
    "sandbox_b": ["documents"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def old_environment(data_dir: str) -> Environment:
    """The exported business tables seen as the old environment's schemas."""
    return Environment.of_files(
        {
            schema: {t: table_path(data_dir, t) for t in names}
            for schema, names in OLD_ENVIRONMENT_LAYOUT.items()
        }
    )
