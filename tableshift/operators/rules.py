"""Load rules as set-based DataFrame tests: fit columns, NOT NULL, length, type, keys.

Parquet tables enforce no constraint, so the rules a target table declares are applied as
DataFrame operators: ``conform`` fits rows to the target columns, ``check_rows`` counts
breaches of column rules in one pass, ``check_keys`` and ``check_exclusion`` find rows that
a primary, unique or exclusion constraint would reject, and ``update_where`` rewrites
matching rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableshift.operators.ordered import max_before


@dataclass(frozen=True)
class ColumnRule:
    """What a target column declares.

    ``when`` limits NOT NULL to rows matching a SQL condition (used where one table holds
    several kinds of rows).  ``length_when`` does the same for the length rule.
    """

    name: str
    not_null: bool = False
    max_length: int | None = None
    min_value: int | None = None
    max_value: int | None = None
    json: bool = False
    when: str | None = None
    length_when: str | None = None


def conform(df: DataFrame, target: StructType, by: str = "name", defaults=None) -> DataFrame:
    """Fit rows to ``target``'s columns, in its order and types.

    ``by="name"`` matches columns by name, ``by="position"`` pairs them in order.  An
    omitted column takes its default, else NULL; an explicit NULL stays NULL.  Source
    columns the target lacks are dropped.  Casts are strict (ANSI): a value that does not
    fit fails the job instead of turning into NULL.
    """
    defaults = defaults or {}
    out = []
    if by == "name":
        present = {c.lower(): c for c in df.columns}
        for f in target.fields:
            src = present.get(f.name.lower())
            if src is not None:
                out.append(F.col(src).cast(f.dataType).alias(f.name))
            else:
                out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    elif by == "position":
        for i, f in enumerate(target.fields):
            if i < len(df.columns):
                out.append(F.col(df.columns[i]).cast(f.dataType).alias(f.name))
            else:
                out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    else:
        raise ValueError("by must be 'name' or 'position'")
    return df.select(*out)


def rule_breaches(rule: ColumnRule) -> dict[str, Column]:
    """Boolean expressions, one per rule name, true on a row breaking that rule."""
    c = F.col(rule.name)
    out: dict[str, Column] = {}
    if rule.not_null:
        cond = c.isNull()
        if rule.when:
            cond = cond & F.coalesce(F.expr(rule.when), F.lit(False))
        out["not_null"] = cond
    if rule.min_value is not None or rule.max_value is not None:
        lo = c < rule.min_value if rule.min_value is not None else F.lit(False)
        hi = c > rule.max_value if rule.max_value is not None else F.lit(False)
        out["range"] = c.isNotNull() & (lo | hi)
    if rule.max_length is not None:
        cond = c.isNotNull() & (F.char_length(c) > rule.max_length)
        if rule.length_when:
            cond = cond & F.coalesce(F.expr(rule.length_when), F.lit(False))
        out["length"] = cond
    if rule.json:
        out["json"] = c.isNotNull() & F.try_parse_json(c).isNull()
    return out


def check_rows(df: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """``column_name, rule, violations``: one row per declared rule, 0 included.

    All counts come from one aggregation pass (map-side partial counts), then unpivot.
    """
    named = [(r.name, rule, cond) for r in rules for rule, cond in rule_breaches(r).items()]
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(named)]
    counts = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
        for i, (col, rule, _) in enumerate(named)
    ]
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select(
        "r.column_name", "r.rule", F.col("r.violations").cast("bigint").alias("violations")
    )


def row_reasons(rules: list[ColumnRule]) -> Column:
    """The sorted names ``column:rule`` of every rule a row breaks."""
    tags = [
        F.when(cond, F.lit(f"{r.name}:{rule}"))
        for r in rules
        for rule, cond in rule_breaches(r).items()
    ]
    return F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull())))


def check_keys(df: DataFrame, keys: list[str], primary: bool) -> DataFrame:
    """Key values held by more than one row, with their count ``n``.

    A primary key also forbids NULL: rows with a NULL key part are reported together
    under NULL key values.  A unique key ignores rows with a NULL part.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    complete = df.where(~has_null)
    dups = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not primary:
        return dups
    nulls = (
        df.where(has_null)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys], "n")
    )
    return dups.unionByName(nulls)


def check_exclusion(
    df: DataFrame, keys: list[str], start: str, end: str, tiebreak: list[str]
) -> DataFrame:
    """Rows whose ``[start, end)`` overlaps an earlier row's span with the same key.

    Rows are ordered by ``start`` then ``tiebreak``; a row offends when its start is
    before the largest end of the rows before it.  Touching spans do not overlap.
    """
    with_prev = max_before(df, keys, [start, *tiebreak], end, "_prev_end")
    return with_prev.where(F.col(start) < F.col("_prev_end")).drop("_prev_end")


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``predicate`` is true; keep every other row as is."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()}
    )
