"""Ordered scans within a key that stay balanced when one key holds most rows.

A window partitioned by the key alone sends every row of a hot key (one run, one job, one
source) to a single task.  These operators first range-partition the rows on
``(key, order)``: Spark samples the sort key, so a hot key is split over many contiguous
segments while small keys share one.  Each segment is scanned with an ordinary window
over ``(segment, key)``, which no longer holds more than one task's share of rows.  The
only cross-segment state is one summary row per segment and key, a table no larger than
the number of keys plus the number of segments; its own window per key sees at most one
row per segment.  The summaries are joined back on ``(segment, key)``.

Spark samples the rows anew each time it range-partitions them, and may then cut them
elsewhere.  Where rows and summaries are joined, the rows are therefore written once with
their segment, and both sides read that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.session import materialize

SEGMENT = "_segment"


def with_segments(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Range-partition on ``keys + order`` and tag every row with its segment number."""
    return df.repartitionByRange(*keys, *order).withColumn(SEGMENT, F.spark_partition_id())


def fixed_segments(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``with_segments``, written out so that every reader sees the same segments."""
    return materialize(with_segments(df, keys, order), "segments")[0]


def _order_cols(order: list[str]) -> list[Column]:
    return [F.col(c) for c in order]


def previous_row(
    df: DataFrame, keys: list[str], order: list[str], cols: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the key.

    ``order`` must be unique within a key.  The first row of a key gets NULLs.
    """
    seg = fixed_segments(df, keys, order)
    inside = Window.partitionBy(SEGMENT, *keys).orderBy(*_order_cols(order))
    carried = F.struct(*[F.col(c).alias(c) for c in cols])
    seg = seg.withColumn("_prev_in", F.lag(carried).over(inside))

    last = seg.groupBy(SEGMENT, *keys).agg(
        F.max_by(carried, F.struct(*_order_cols(order))).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(SEGMENT)
    last = last.select(SEGMENT, *keys, F.lag("_last").over(across).alias("_prev_seg"))

    joined = seg.join(last, [SEGMENT, *keys], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_seg"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in cols],
    )


def max_before(
    df: DataFrame, keys: list[str], order: list[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: the largest ``value`` over strictly earlier rows of the same key."""
    seg = fixed_segments(df, keys, order)
    inside = (
        Window.partitionBy(SEGMENT, *keys)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seg = seg.withColumn("_max_in", F.max(value).over(inside))
    seg_max = seg.groupBy(SEGMENT, *keys).agg(F.max(value).alias("_seg_max"))
    across = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    seg_max = seg_max.select(SEGMENT, *keys, F.max("_seg_max").over(across).alias("_max_seg"))
    joined = seg.join(seg_max, [SEGMENT, *keys], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("_max_in"), F.col("_max_seg")).alias(out),
    )


def failure_streaks(df: DataFrame, keys: list[str], order: list[str], failed: str) -> DataFrame:
    """Per key: the longest and the trailing run of consecutive rows with ``failed`` true.

    Returns ``keys, longest_streak, current_streak, n_records``.  Inside a segment, failed
    rows that share the running count of non-failed rows form one streak.  Segments are
    then folded in order: a streak that reaches a segment's end carries into the next one
    through segments that failed throughout.
    """
    seg = with_segments(df, keys, order)
    inside = (
        Window.partitionBy(SEGMENT, *keys)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ok = F.when(F.col(failed), 0).otherwise(1)
    seg = seg.withColumn("_ok_upto", F.sum(ok).over(inside))

    islands = seg.groupBy(SEGMENT, *keys, "_ok_upto").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(failed)).alias("_failed"),
    )
    summary = islands.groupBy(SEGMENT, *keys).agg(
        F.sum("_rows").alias("n"),
        F.max("_failed").alias("longest_in"),
        F.sum(F.when(F.col("_ok_upto") == 0, F.col("_failed")).otherwise(0)).alias("leading"),
        F.max_by("_failed", "_ok_upto").alias("trailing"),
        F.max("_ok_upto").alias("n_ok"),
    )
    summary = summary.withColumn("all_failed", F.col("n_ok") == 0)

    # carry_in: the failed streak running into a segment from the segments before it.
    by_seg = Window.partitionBy(*keys).orderBy(SEGMENT)
    before = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_breaks_before", F.coalesce(F.sum(F.when(~F.col("all_failed"), 1)).over(before), F.lit(0))
    )
    # Segments between the last breaking segment and this one all failed throughout.
    group = Window.partitionBy(*keys, "_breaks_before").orderBy(SEGMENT)
    group_before = group.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_full_run", F.coalesce(F.sum("n").over(group_before), F.lit(0))
    ).withColumn("_prev_trailing", F.lag("trailing").over(by_seg))
    # The last breaking segment's trailing streak starts the carry, unless none exists.
    summary = summary.withColumn(
        "_breaker_trailing",
        F.when(
            F.col("_breaks_before") > 0,
            F.last(F.when(~F.col("all_failed"), F.col("trailing")), ignorenulls=True).over(before),
        ).otherwise(0),
    )
    summary = summary.withColumn(
        "carry_in", F.coalesce(F.col("_breaker_trailing"), F.lit(0)) + F.col("_full_run")
    )
    summary = summary.withColumn(
        "best", F.greatest(F.col("longest_in"), F.col("carry_in") + F.col("leading"))
    ).withColumn(
        "ending",
        F.when(F.col("all_failed"), F.col("carry_in") + F.col("n")).otherwise(F.col("trailing")),
    )
    return summary.groupBy(*keys).agg(
        F.max("best").cast("bigint").alias("longest_streak"),
        F.max_by("ending", SEGMENT).cast("bigint").alias("current_streak"),
        F.sum("n").cast("bigint").alias("n_records"),
    )
