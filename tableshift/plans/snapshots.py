"""Jobs over ``snapshot_log``: the newest snapshot per source and snapshot regularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators import move, ordered
from tableshift.sources import exports


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.load(spark, data_dir, "snapshot_log")


def newest_per_source(snapshots: DataFrame) -> DataFrame:
    """Per source, the snapshot with the latest ``created_at``; the smallest id wins a tie.

    One partial aggregate: the order key (newest first, then smallest id) is a struct, so
    each task keeps a single candidate per source however many snapshots it holds.
    """
    order = F.struct((F.lit(0) - F.unix_micros(F.col("created_at"))).alias("t"), F.col("snapshot_id"))
    best = snapshots.groupBy("source").agg(
        F.min_by(F.struct("snapshot_id", "created_at", "status"), order).alias("_b")
    )
    return best.select("source", "_b.snapshot_id", "_b.created_at", "_b.status")


def latest_snapshot_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot of each source, whatever its status."""
    return newest_per_source(_log(spark, data_dir))


LATEST_SNAPSHOT_PER_SOURCE_SQL = """
select source, snapshot_id, created_at, status from (
  select *, row_number() over (partition by source order by created_at desc, snapshot_id) as rn
  from snapshot_log) where rn = 1
"""


def snapshot_gaps_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: snapshots, available ones, the longest gap between available ones."""
    log = _log(spark, data_dir)
    counts = log.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(F.col("status") == "available").cast("bigint").alias("n_available"),
        F.max(F.when(F.col("status") == "available", F.col("created_at"))).alias("last_available_at"),
    )
    available = log.where(F.col("status") == "available").select("source", "snapshot_id", "created_at")
    with_prev = ordered.previous_row(available, ["source"], ["created_at", "snapshot_id"], ["created_at"])
    gap_us = F.unix_micros(F.col("created_at")) - F.unix_micros(F.col("prev_created_at"))
    gaps = with_prev.groupBy("source").agg(
        F.max(F.floor(gap_us / 1_000_000)).cast("bigint").alias("max_gap_s")
    )
    return counts.join(gaps, "source", "left").select(
        "source", "n_snapshots", "n_available", "max_gap_s", "last_available_at"
    )


SNAPSHOT_GAPS_PER_SOURCE_SQL = """
with a as (
  select source, created_at,
         lag(created_at) over (partition by source order by created_at, snapshot_id) as prev
  from snapshot_log where status = 'available'
),
g as (select source, cast(max(floor((epoch_us(created_at) - epoch_us(prev)) / 1000000)) as bigint) as max_gap_s
      from a group by source)
select s.source, count(*) as n_snapshots, count(*) filter (where s.status = 'available') as n_available,
       any_value(g.max_gap_s) as max_gap_s,
       max(s.created_at) filter (where s.status = 'available') as last_available_at
from snapshot_log s left join g on g.source = s.source
group by s.source
"""


def restore_latest(
    spark: SparkSession,
    snapshot_log: DataFrame,
    source: str,
    frozen,
    recorded,
    target,
    parallelism: int = 4,
) -> DataFrame:
    """Restore the newest ``available`` snapshot of ``source`` into ``target``.

    ``frozen(snapshot_id)`` gives the frozen environment and ``recorded(snapshot_id)`` its
    recorded per-table counts.  The newest available snapshot is found with one partial
    aggregate; only its id and status reach the driver.  A source without an available
    snapshot raises an error.
    """
    candidates = snapshot_log.where((F.col("source") == source) & (F.col("status") == "available"))
    chosen = newest_per_source(candidates).first()
    if chosen is None:
        raise ValueError(f"source {source!r} has no available snapshot")
    return move.restore(
        spark,
        frozen(chosen["snapshot_id"]),
        recorded(chosen["snapshot_id"]),
        chosen["snapshot_id"],
        chosen["status"],
        target,
        parallelism,
    )
