"""Session-level helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every job that cuts lineage or stages a table writes below this folder, so it must be
    storage that all executors and the driver see (HDFS, an object store, a shared mount).
    The setting is read from the session; it is an error to run without it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(configured)
    return (configured or current).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tableshift/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tableshift")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def materialize(df: DataFrame, label: str = "stage", **observed: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` as Parquet below the shared folder and read it back, cutting its lineage.

    The stage is a plain file scan afterwards: its plan carries nothing of the plan that
    produced it, so loops that stage every round keep a flat plan and a constant planning
    cost, and a lost executor recomputes at most the one stage.  ``observed`` aggregates
    (for example a row count) are gathered by the write itself through an ``Observation``,
    so no second pass runs.  Returns the staged frame and those values.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    if observed:
        seen = Observation(f"{label}-{uuid.uuid4().hex[:12]}")
        df = df.observe(seen, *[c.alias(k) for k, c in observed.items()])
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    return out, (seen.get if observed else {})
