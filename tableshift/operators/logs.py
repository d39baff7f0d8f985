"""Run outcomes from script log lines, as aggregates that work in batch and in a stream.

A run's outcome is decided by its first deciding line in ``line_no`` order: a line holding
``ERROR`` (case-sensitive) fails the run, a line holding ``<script> is DONE`` for its own
script completes it, and a run with neither is still running.  The first deciding line is
a ``min_by`` aggregate, so each task keeps one candidate per run before the shuffle and a
run with millions of lines costs one row of state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.loglines import is_deciding, status_of, trimmed

OUTCOME_SCHEMA = "run_id string, status string, line_no bigint, message string"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(run_id, line_no)``: repeated deliveries of a line count once."""
    return lines.dropDuplicates(["run_id", "line_no"])


def deciding_lines(lines: DataFrame) -> DataFrame:
    """Trimmed, non-blank lines that decide a run: ``run_id, line_no, message``."""
    msg = trimmed(F.col("line"))
    return (
        lines.select("run_id", "line_no", "script", msg.alias("message"))
        .where(F.col("message") != "")
        .where(is_deciding(F.col("message"), F.col("script")))
        .select("run_id", "line_no", "message")
    )


def first_deciding(deciding: DataFrame) -> DataFrame:
    """Per run, the deciding line with the smallest ``line_no``."""
    best = deciding.groupBy("run_id").agg(
        F.min_by(F.struct("line_no", "message"), F.col("line_no")).alias("_d")
    )
    return best.select("run_id", F.col("_d.line_no").alias("line_no"), F.col("_d.message").alias("message"))


def run_outcomes(lines: DataFrame) -> DataFrame:
    """``run_id, status, line_no, message`` for every run in ``lines``."""
    # Repeated deliveries are exact copies, so they change neither the set of runs nor
    # the first deciding line: no de-duplication shuffle is needed.
    runs = lines.select("run_id").distinct()
    decided = first_deciding(deciding_lines(lines))
    joined = runs.join(decided, "run_id", "left")
    status = F.when(F.col("line_no").isNull(), "running").otherwise(status_of(F.col("message")))
    return joined.select("run_id", status.alias("status"), "line_no", "message")
