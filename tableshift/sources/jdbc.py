"""Tables in another database, read and written through Spark's JDBC source.

A ``Connection`` names the JDBC URL, driver options and whether the remote side may be
written to.  Reads are split into parallel ranges of a numeric column; Spark's first
range also takes NULLs and the outer ranges are open-ended, so every row is read exactly
once whatever bounds are used.  Rows are fetched 50,000 at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

FETCH_SIZE = 50_000
BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Connection:
    url: str
    options: dict[str, str] = field(default_factory=dict)
    updatable: bool = True


class NotUpdatable(PermissionError):
    """The connection is marked read-only."""


def _reader(spark: SparkSession, conn: Connection):
    return spark.read.format("jdbc").option("url", conn.url).options(**conn.options)


def split_bounds(spark: SparkSession, conn: Connection, table: str, column: str) -> tuple[int, int] | None:
    """``(min, max)`` of ``column``, computed by the remote database (one row back)."""
    row = (
        _reader(spark, conn)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_remote(
    spark: SparkSession,
    conn: Connection,
    table: str,
    split_column: str | None = None,
    num_splits: int = 4,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Every row of a remote table, in ``num_splits`` parallel ranges of ``split_column``."""
    reader = _reader(spark, conn).option("dbtable", table).option("fetchsize", FETCH_SIZE)
    if split_column is None or num_splits <= 1:
        return reader.load()
    bounds = bounds or split_bounds(spark, conn, table, split_column)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (
        reader.option("partitionColumn", split_column)
        .option("lowerBound", lo)
        .option("upperBound", max(hi, lo + 1))
        .option("numPartitions", num_splits)
        .load()
    )


def write_remote(df: DataFrame, conn: Connection, table: str) -> int:
    """Append ``df`` to a remote table and return the number of rows written.

    A connection marked not updatable is refused before anything is sent.  Each task
    commits its own rows, so a failed append may leave part of the rows behind.
    """
    if not conn.updatable:
        raise NotUpdatable(f"connection to {conn.url} is marked not updatable")
    obs = Observation("remote_write")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.format("jdbc")
        .option("url", conn.url)
        .options(**conn.options)
        .option("dbtable", table)
        .option("batchsize", BATCH_SIZE)
        .mode("append")
        .save()
    )
    return int(obs.get["rows"])
