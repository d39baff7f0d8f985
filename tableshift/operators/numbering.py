"""Dense numbering in a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single partition.
Here the rows are range-partitioned on the order and sorted inside each partition, and that
layout is fixed with a reliable checkpoint so it cannot change between the two passes.
Pass one counts rows per partition (one small row each); their prefix sums, a table with
one row per partition and so of proven size, are broadcast back as offsets.  Pass two
numbers each row from its offset plus its place in the sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_rank_order(
    df: DataFrame,
    order: list[Column | str],
    column: str,
    base: Column | int = 0,
    step: int = 1,
) -> DataFrame:
    """Add ``column = base + step * k`` for k = 1, 2, ... in ``order``.

    ``order`` should be total; rows equal in every order column are numbered in an
    arbitrary but consistent order among themselves.  ``base`` may be a literal or a
    one-value aggregate column expression evaluated separately (see ``assign_ids``).
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    laid_out = df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    tagged = laid_out.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _ROW_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    k = F.col("_offset") + local + 1
    base_col = base if isinstance(base, Column) else F.lit(base)
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (base_col.cast("bigint") + F.lit(step) * k).cast("bigint").alias(column),
    )


def assign_ids(
    new: DataFrame,
    existing: DataFrame | None,
    column: str,
    order: list[Column | str],
    step: int = 1,
    start: int | None = None,
) -> DataFrame:
    """Number ``new`` rows after the highest ``column`` of ``existing``.

    The base is ``start`` when given, else ``max(existing.column)``, else 0 for an empty or
    absent table; ids are ``base + step, base + 2 * step, ...``.  Nothing is written to
    ``existing``.
    """
    if start is not None:
        base = int(start)
    elif existing is None:
        base = 0
    else:
        top = existing.agg(F.max(column).alias("m")).first()["m"]
        base = 0 if top is None else int(top)
    return dense_rank_order(new, order, column, base, step)
