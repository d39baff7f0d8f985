"""Rebuild views and materialized views over an environment, in dependency order.

A definition names tables and views as ``schema.name``.  These names are bound to the
environment's own frames for the one query, so nothing is created in the session's catalog:
two environments stay apart, and a user's own views are left alone.  A view becomes a frame that
reads the current rows; a materialized view's rows are written as a table of the environment.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators.move import error_text
from tableshift.sources import tables
from tableshift.sources.environment import Environment

_CREATE = re.compile(r"^\s*CREATE\s+(OR\s+REPLACE\s+)?(MATERIALIZED\s+)?VIEW\s+\S+\s+AS\s+", re.IGNORECASE)

ON_CYCLE = "on or behind a dependency cycle"

REBUILD_SCHEMA = (
    "object_id bigint, schema_name string, object_name string, kind string, position bigint, "
    "status string, error string"
)


@dataclass(frozen=True)
class ViewDef:
    """A view's text and the tables and views that it reads, as ``schema.name``."""

    object_id: int
    schema_name: str
    object_name: str
    kind: str
    definition: str | None
    reads: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.schema_name}.{self.object_name}"


def _items(seq) -> list:
    """The elements of a Scala sequence."""
    return [seq.apply(i) for i in range(seq.size())]


def tables_read(spark: SparkSession, text: str) -> list[tuple[int, int, tuple[str, ...], bool]]:
    """Where a query names the tables and views that it reads.

    Gives the name's first and last character, its parts, and whether an alias may be put behind it.
    Spark's own parser finds the names, also within subqueries and common table expressions, so the same
    words in texts, comments or column names are left alone.
    """
    todo, found = [(spark._jsparkSession.sessionState().sqlParser().parsePlan(text), "")], set()
    while todo:
        node, above = todo.pop()
        kind = node.nodeName()
        if kind == "UnresolvedRelation":
            origin = node.origin()
            bare = above not in ("", "SubqueryAlias", "Sample")
            found.add((origin.startIndex().get(), origin.stopIndex().get(), tuple(_items(node.multipartIdentifier())), bare))
        todo += [(child, kind) for child in _items(node.children())]
        todo += [(plan, "") for plans in (node.subqueries(), node.innerChildren()) for plan in _items(plans)]
    return sorted(found)


def query_over(spark: SparkSession, text: str, frames: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """The result of a query whose ``schema.name`` tables are the given frames.

    Columns can be called by the table's last name or its alias.
    """
    used: dict[str, DataFrame] = {}
    keys: dict[str, str] = {}
    bound, done = [], 0

    def plain(part: str) -> str:
        return part.replace("{", "{{").replace("}", "}}")

    for first, last, parts, bare in tables_read(spark, text):
        name = ".".join(parts)
        if name in frames:
            if name not in keys:
                keys[name] = f"frame_{len(keys)}"
                used[keys[name]] = frames[name]()
            bound += [plain(text[done:first]), "{", keys[name], "}", f" AS `{parts[-1]}`" if bare else ""]
            done = last + 1
    return spark.sql("".join([*bound, plain(text[done:])]), **used) if used else spark.sql(text)


def table_frames(spark: SparkSession, env: Environment) -> dict[str, Callable[[], DataFrame]]:
    """A reader of the current rows for each table of an environment."""

    def reader(schema: str, table: str) -> Callable[[], DataFrame]:
        return lambda: env.read(spark, schema, table)

    return {f"{s}.{t}": reader(s, t) for s, t in env.all_tables(spark)}


def rebuild_views(
    spark: SparkSession, env: Environment, views: list[ViewDef], parallelism: int = 4
) -> tuple[list[tuple], dict[str, Callable[[], DataFrame]]]:
    """Build ``views`` over ``env``, each after the views that it reads.

    Views that do not wait for one another are built side by side.  Gives one report row per view, and
    the frames of all tables and built views by name.  A view is ``FAILED`` if its query does not run, and ``BLOCKED`` if it reads a view that was not
    built or lies on a cycle or behind one.
    """
    frames = table_frames(spark, env)
    waiting = {v.name: v for v in sorted(views, key=lambda v: v.object_id)}
    lost: set[str] = set()
    report: list[tuple] = []

    def add(v: ViewDef, status: str, error: str | None) -> None:
        place = len(report) + 1 if status != "BLOCKED" or error != ON_CYCLE else None
        report.append((v.object_id, v.schema_name, v.object_name, v.kind, place, status, error))

    def built(v: ViewDef) -> str | None:
        """The error that stopped a view, or None."""
        try:
            build(v)
        except Exception as exc:  # a failed view is reported, and its readers blocked
            return error_text(exc)
        return None

    def build(v: ViewDef) -> None:
        query = _CREATE.sub("", (v.definition or "").strip().rstrip(";"))
        if not query:
            raise ValueError("no definition")
        rows = query_over(spark, query, frames)
        if v.kind == "matview":
            tables.write_table(rows, env.path(v.schema_name, v.object_name))
            frames[v.name] = lambda: env.read(spark, v.schema_name, v.object_name)
        else:
            # Analysed once, however many views read it.
            frames[v.name] = lambda: rows

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        while ready := [v for v in waiting.values() if not any(r in waiting for r in v.reads)]:
            unbuilt = {v.name: sorted(lost.intersection(v.reads)) for v in ready}
            errors = dict(zip((v.name for v in ready), pool.map(lambda v: None if unbuilt[v.name] else built(v), ready), strict=True))
            for v in ready:
                del waiting[v.name]
                if unbuilt[v.name]:
                    add(v, "BLOCKED", f"reads {', '.join(unbuilt[v.name])}, which could not be rebuilt")
                else:
                    add(v, "FAILED" if errors[v.name] else "OK", errors[v.name])
                if unbuilt[v.name] or errors[v.name]:
                    lost.add(v.name)
    for v in waiting.values():
        add(v, "BLOCKED", ON_CYCLE)
    return report, frames


def rebuild_listed_views(spark: SparkSession, env: Environment, definitions: DataFrame) -> DataFrame:
    """Rebuild the views of a table of definitions over ``env`` and report each.

    ``definitions`` holds ``object_id, schema_name, object_name, kind, definition, reads``.  The list
    is short and walked on the driver; the rows stay in Spark.  The report is also kept as the
    environment's ``_reports/view_report``.
    """
    columns = ["object_id", "schema_name", "object_name", "kind", "definition", "reads"]
    views = [ViewDef(*r[:5], tuple(r.reads)) for r in definitions.select(*columns).collect()]
    report = spark.createDataFrame(rebuild_views(spark, env, views)[0], REBUILD_SCHEMA)
    tables.write_table(report, env.path("_reports", "view_report"))
    return report
