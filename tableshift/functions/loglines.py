"""Classification of script run-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_TOKEN = "ERROR"
DONE_SUFFIX = " is DONE"

# A copy notice: 'NOTICE:', blanks, a table name without blanks or colon, ': copied <n> rows'.
COPY_NOTICE_PATTERN = r"^NOTICE: +([^\s:]+): copied ([0-9]+) rows$"


def trimmed(line: Column) -> Column:
    """The line without leading and trailing blanks (spaces, tabs, line breaks)."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def has_error(line: Column) -> Column:
    return line.contains(ERROR_TOKEN)


def has_done_marker(line: Column, script: Column) -> Column:
    return F.coalesce(F.instr(line, F.concat(script, F.lit(DONE_SUFFIX))) > 0, F.lit(False))


def is_deciding(line: Column, script: Column) -> Column:
    return has_error(line) | has_done_marker(line, script)


def status_of(line: Column) -> Column:
    """Outcome decided by a deciding line: 'failed' if it holds ERROR, else 'completed'."""
    return F.when(has_error(line), "failed").otherwise("completed")
