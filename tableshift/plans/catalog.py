"""Jobs over the old environment's catalog export: dependencies, build order, manifest.

Inputs are ``catalog_objects`` (one row per object), ``object_depends`` (``object_id``
reads ``ref_object_id``), ``table_stats``, ``schema_registry`` and ``copy_history``.  A
schema is in scope when a registry row with exactly that name has ``active = 1``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators import graph, move, verify
from tableshift.operators.numbering import dense_rank_order
from tableshift.operators.views import rebuild_listed_views
from tableshift.plans.migration import in_scope_schemas
from tableshift.sources import exports, tables
from tableshift.sources.environment import Environment
from tableshift.session import materialize, new_work_dir

LOG = logging.getLogger(__name__)


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return exports.load(spark, data_dir, name)


def _scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_scope_schemas(_load(spark, data_dir, "schema_registry"))


def _views(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("kind").isin(*graph.VIEW_KINDS))


def view_edges(objects: DataFrame, depends: DataFrame) -> DataFrame:
    """Normal edges between two different views (any schema), repeats once: dep, ref."""
    ids = _views(objects).select(F.col("object_id").alias("id"))
    return graph.edges_between(graph.normal_edges(depends), ids)


def view_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct named pairs where a view (any schema) reads a view of an in-scope schema."""
    objects = _load(spark, data_dir, "catalog_objects")
    views = _views(objects).select("object_id", "schema_name", "object_name")
    edges = view_edges(objects, _load(spark, data_dir, "object_depends"))
    dep = views.select(
        F.col("object_id").alias("dep"),
        F.col("schema_name").alias("dep_schema_name"),
        F.col("object_name").alias("dep_view_name"),
    )
    ref = views.join(_scope(spark, data_dir), "schema_name", "left_semi").select(
        F.col("object_id").alias("ref"),
        F.col("schema_name").alias("ref_schema_name"),
        F.col("object_name").alias("ref_object_name"),
    )
    return (
        edges.join(ref, "ref")
        .join(dep, "dep")
        .select("dep_schema_name", "dep_view_name", "ref_schema_name", "ref_object_name")
        .distinct()
    )


_VIEW_EDGES_SQL = """
views as (select * from catalog_objects where kind in ('view', 'matview')),
scope as (select distinct schema_name from schema_registry where active = 1),
edges as (
  select distinct d.object_id as dep, d.ref_object_id as ref
  from object_depends d
  join views a on a.object_id = d.object_id
  join views b on b.object_id = d.ref_object_id
  where d.deptype = 'n' and d.object_id <> d.ref_object_id
)"""

VIEW_DEPENDENCY_EDGES_SQL = f"""
with {_VIEW_EDGES_SQL}
select distinct a.schema_name as dep_schema_name, a.object_name as dep_view_name,
       b.schema_name as ref_schema_name, b.object_name as ref_object_name
from edges e join views a on a.object_id = e.dep join views b on b.object_id = e.ref
where b.schema_name in (select schema_name from scope)
"""


def view_dependents_by_hop(spark: SparkSession, data_dir: str, hops: int = 3) -> DataFrame:
    """Edges reaching the in-scope views, hop by hop up to ``hops``."""
    objects = _load(spark, data_dir, "catalog_objects")
    edges = view_edges(objects, _load(spark, data_dir, "object_depends"))
    seeds = (
        _views(objects)
        .join(_scope(spark, data_dir), "schema_name", "left_semi")
        .select(F.col("object_id").alias("id"))
    )
    found = graph.dependents_by_hop(edges, seeds, hops)
    return found.select(
        F.col("hop").cast("int"),
        F.col("dep").alias("dep_object_id"),
        F.col("ref").alias("ref_object_id"),
    )


VIEW_DEPENDENTS_BY_HOP_SQL = f"""
with recursive {_VIEW_EDGES_SQL},
seeds as (select object_id from views where schema_name in (select schema_name from scope)),
hops(hop, dep, ref) as (
  select 1, e.dep, e.ref from edges e where e.ref in (select object_id from seeds)
  union
  select h.hop + 1, e.dep, e.ref from hops h join edges e on e.ref = h.dep where h.hop < 3
)
select cast(hop as integer) as hop, dep as dep_object_id, ref as ref_object_id from hops
"""


def _scoped_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views of in-scope schemas: ``id, schema_name, object_name``."""
    views = _views(_load(spark, data_dir, "catalog_objects")).join(_scope(spark, data_dir), "schema_name", "left_semi")
    return views.select(F.col("object_id").alias("id"), "schema_name", "object_name")


def view_build_order(spark: SparkSession, data_dir: str, left_out: str | None = None) -> DataFrame:
    """In-scope views ordered so each follows every view it reads, with depth.

    Views on a cycle or reading one have no place in the order; they are written to the table
    ``left_out``, by default a new one that the log names.
    """
    views = _scoped_views(spark, data_dir)
    edges = graph.normal_edges(_load(spark, data_dir, "object_depends"))
    ordered, blocked = graph.build_order(views.select("id"), edges)
    left_out = left_out or f"{new_work_dir(spark, 'build-order')}/left_out"
    n = tables.write_table(blocked.join(views, "id").withColumnRenamed("id", "object_id"), left_out).rows_written
    if n:
        LOG.warning("%d views on or behind a dependency cycle are listed in %s", n, left_out)
    return ordered.join(views, "id").select(
        F.col("id").alias("object_id"),
        "schema_name",
        "object_name",
        F.col("depth").cast("int"),
        F.col("position").cast("bigint"),
    )


def views_without_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope views that no build order can hold, as they lie on a dependency cycle or read one."""
    views = _scoped_views(spark, data_dir)
    edges = graph.normal_edges(_load(spark, data_dir, "object_depends"))
    _, blocked = graph.depths(views.select("id"), edges)
    return blocked.join(views, "id").select(F.col("id").alias("object_id"), "schema_name", "object_name")


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views on a dependency cycle, grouped by strongly connected group."""
    objects = _load(spark, data_dir, "catalog_objects")
    nodes = _views(objects).select(F.col("object_id").alias("id"))
    edges = graph.edges_between(graph.normal_edges(_load(spark, data_dir, "object_depends")), nodes)
    groups = graph.strongly_connected(nodes, edges)
    return groups.select(F.col("id").alias("object_id"), "group_id", "group_size")


def most_read_object(depends: DataFrame) -> int:
    """The object with the most distinct normal dependents (smallest id on a tie)."""
    counts = graph.normal_edges(depends).groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("ref")).first()
    return int(top["ref"]) if top is not None else -1


def downstream_impact(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Every object depending on ``seed`` directly or through others, with its distance.

    Without a seed, the most-read object is analysed.
    """
    depends = _load(spark, data_dir, "object_depends")
    if seed is None:
        seed = most_read_object(depends)
    reached = graph.reachable_from(graph.normal_edges(depends), seed)
    objects = _load(spark, data_dir, "catalog_objects").select(
        F.col("object_id").alias("id"), "schema_name", "object_name", "kind"
    )
    return reached.join(objects, "id", "left").select(
        F.col("id").alias("object_id"),
        F.col("distance").cast("int"),
        "schema_name",
        "object_name",
        "kind",
    )


def drop_developer_schemas(spark: SparkSession, data_dir: str, remaining: str | None = None) -> DataFrame:
    """The objects lost if all developer schemas are dropped with everything that depends on them.

    ``cause`` is ``schema`` for objects of a developer schema and ``cascade`` for those elsewhere that read
    a dropped object.  The catalog of the objects that remain is written to ``remaining``.
    """
    objects = _load(spark, data_dir, "catalog_objects")
    developers = _load(spark, data_dir, "schema_registry").where("is_developer = 1").select("schema_name").distinct()
    depends = _load(spark, data_dir, "object_depends").select(F.col("object_id").alias("dep"), F.col("ref_object_id").alias("ref"))
    edges = graph.edges_between(depends.where("dep <> ref").distinct(), objects.select(F.col("object_id").alias("id")))
    seeds = objects.join(developers, "schema_name", "left_semi").select(F.col("object_id").alias("id"))
    dropped, _ = materialize(graph.depending_on(edges, seeds).withColumnRenamed("id", "object_id"), "dropped-objects")
    kept = objects.join(dropped, "object_id", "left_anti").select(*objects.columns)
    tables.write_table(kept, remaining or f"{new_work_dir(spark, 'drop-schemas')}/catalog_objects")
    own = developers.withColumn("own", F.lit(True))
    return objects.join(dropped, "object_id", "left_semi").join(own, "schema_name", "left").select(
        "object_id", "schema_name", "object_name", "kind", F.when(F.col("own"), "schema").otherwise("cascade").alias("cause")
    )


DROP_DEVELOPER_SCHEMAS_SQL = """
with recursive developers as (select distinct schema_name from schema_registry where is_developer = 1),
edges as (select distinct object_id as dep, ref_object_id as ref from object_depends
          where object_id in (select object_id from catalog_objects)
            and ref_object_id in (select object_id from catalog_objects)),
dropped as (
  select object_id from catalog_objects where schema_name in (select schema_name from developers)
  union
  select e.dep from edges e join dropped d on e.ref = d.object_id
)
select object_id, schema_name, object_name, kind,
       case when schema_name in (select schema_name from developers) then 'schema' else 'cascade' end as cause
from catalog_objects where object_id in (select object_id from dropped)
"""


def dangling_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency pairs with an end missing from the catalog export."""
    ids = _load(spark, data_dir, "catalog_objects").select(F.col("object_id"))
    pairs = _load(spark, data_dir, "object_depends").groupBy("object_id", "ref_object_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    dep_known = ids.select(F.col("object_id"), F.lit(True).alias("_dep_ok"))
    ref_known = ids.select(F.col("object_id").alias("ref_object_id"), F.lit(True).alias("_ref_ok"))
    flagged = pairs.join(dep_known, "object_id", "left").join(ref_known, "ref_object_id", "left")
    dep_missing = F.col("_dep_ok").isNull()
    ref_missing = F.col("_ref_ok").isNull()
    missing = (
        F.when(dep_missing & ref_missing, "both").when(dep_missing, "dep").when(ref_missing, "ref")
    )
    return flagged.where(dep_missing | ref_missing).select(
        "object_id", "ref_object_id", missing.alias("missing"), F.col("n").cast("bigint")
    )


DANGLING_DEPENDENCIES_SQL = """
select d.object_id, d.ref_object_id,
       case when a.object_id is null and b.object_id is null then 'both'
            when a.object_id is null then 'dep' else 'ref' end as missing,
       count(*) as n
from object_depends d
left join catalog_objects a on a.object_id = d.object_id
left join catalog_objects b on b.object_id = d.ref_object_id
where a.object_id is null or b.object_id is null
group by all
"""


def latest_copies(copies: DataFrame) -> DataFrame:
    """Each table's newest copy report (latest ``finished_at``, then largest report id)."""
    return verify.latest_per_key(
        copies, ["schema_name", "table_name"], [F.col("finished_at"), F.col("report_id")]
    )


def views_blocked_by_failed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views reading a table whose most recent copy failed."""
    objects = _load(spark, data_dir, "catalog_objects")
    failed = (
        latest_copies(_load(spark, data_dir, "copy_history"))
        .where(F.col("status") == "FAILED")
        .select(F.col("schema_name"), F.col("table_name").alias("object_name"))
    )
    failed_tables = (
        objects.where(F.col("kind") == "table")
        .join(failed, ["schema_name", "object_name"], "left_semi")
        .select(F.col("object_id").alias("ref_object_id"))
    )
    views = _views(objects).select("object_id", "schema_name", "object_name")
    reads = _load(spark, data_dir, "object_depends").select("object_id", "ref_object_id")
    hits = reads.join(failed_tables, "ref_object_id").groupBy("object_id").agg(
        F.count_distinct("ref_object_id").alias("n_failed_tables")
    )
    return views.join(hits, "object_id").select(
        "object_id", "schema_name", "object_name", F.col("n_failed_tables").cast("bigint")
    )


VIEWS_BLOCKED_BY_FAILED_COPY_SQL = """
with latest as (
  select * from (
    select *, row_number() over (partition by schema_name, table_name
                                 order by finished_at desc, report_id desc) as rn
    from copy_history) where rn = 1
),
failed_tables as (
  select o.object_id from catalog_objects o
  join latest l on l.schema_name = o.schema_name and l.table_name = o.object_name
  where o.kind = 'table' and l.status = 'FAILED'
)
select v.object_id, v.schema_name, v.object_name, count(distinct d.ref_object_id) as n_failed_tables
from catalog_objects v
join object_depends d on d.object_id = v.object_id
join failed_tables f on f.object_id = d.ref_object_id
where v.kind in ('view', 'matview')
group by all
"""


def cross_schema_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal dependency counts between each pair of schemas (also a schema and itself)."""
    objects = _load(spark, data_dir, "catalog_objects").select("object_id", "schema_name")
    edges = graph.normal_edges(_load(spark, data_dir, "object_depends"))
    named = edges.join(
        objects.select(F.col("object_id").alias("dep"), F.col("schema_name").alias("dep_schema_name")),
        "dep",
    ).join(
        objects.select(F.col("object_id").alias("ref"), F.col("schema_name").alias("ref_schema_name")),
        "ref",
    )
    return named.groupBy("dep_schema_name", "ref_schema_name").agg(
        F.count(F.lit(1)).alias("n_edges"), F.count_distinct("dep").alias("n_dependents")
    )


CROSS_SCHEMA_DEPENDENCIES_SQL = """
with edges as (
  select distinct object_id as dep, ref_object_id as ref from object_depends
  where deptype = 'n' and object_id <> ref_object_id
)
select a.schema_name as dep_schema_name, b.schema_name as ref_schema_name,
       count(*) as n_edges, count(distinct e.dep) as n_dependents
from edges e join catalog_objects a on a.object_id = e.dep
join catalog_objects b on b.object_id = e.ref
group by all
"""


def schema_move_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemas that must move together: groups tied by dependencies across schemas.

    An object in one schema that reads an object of another ties the two schemas: moving
    one without the other leaves views that cannot be rebuilt.  The nodes are every schema
    of the catalog export and every in-scope schema; the links are the distinct schema
    pairs of normal dependencies between two catalog objects.  Each connected group is
    named by its smallest schema name (binary order).  ``group_in_scope`` below
    ``group_size`` flags a group that the migration scope covers only in part;
    ``reads_schemas`` and ``read_by_schemas`` count a schema's distinct partners.

    The dependency edges are joined and reduced to schema pairs before anything else, so
    the iterative part runs over a graph with one node per schema.
    """
    objects = _load(spark, data_dir, "catalog_objects").select("object_id", "schema_name")
    edges = graph.normal_edges(_load(spark, data_dir, "object_depends"))
    pairs = (
        edges.join(objects.select(F.col("object_id").alias("dep"), F.col("schema_name").alias("a_name")), "dep")
        .join(objects.select(F.col("object_id").alias("ref"), F.col("schema_name").alias("b_name")), "ref")
        .where(F.col("a_name") != F.col("b_name"))
        .select("a_name", "b_name")
        .distinct()
    )
    pairs, _ = materialize(pairs, "schema-groups")
    scope = in_scope_schemas(_load(spark, data_dir, "schema_registry"))
    names = objects.select("schema_name").unionByName(scope).distinct()
    ids, _ = materialize(dense_rank_order(names, ["schema_name"], "id"), "schema-groups")
    links = pairs.join(
        ids.select(F.col("schema_name").alias("a_name"), F.col("id").alias("a")), "a_name"
    ).join(ids.select(F.col("schema_name").alias("b_name"), F.col("id").alias("b")), "b_name")
    groups = graph.connected_groups(ids.select("id"), links.select("a", "b"))
    named = groups.join(ids, "id").join(
        ids.select(F.col("id").alias("group_id"), F.col("schema_name").alias("group_name")), "group_id"
    )
    flagged = named.join(scope.withColumn("_in", F.lit(True)), "schema_name", "left").select(
        "schema_name", "group_name", F.coalesce(F.col("_in"), F.lit(False)).alias("in_scope")
    )
    sizes = flagged.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("group_size"), F.count_if(F.col("in_scope")).alias("group_in_scope")
    )
    reads = pairs.groupBy(F.col("a_name").alias("schema_name")).agg(F.count(F.lit(1)).alias("reads_schemas"))
    read_by = pairs.groupBy(F.col("b_name").alias("schema_name")).agg(
        F.count(F.lit(1)).alias("read_by_schemas")
    )
    return (
        flagged.join(sizes, "group_name")
        .join(reads, "schema_name", "left")
        .join(read_by, "schema_name", "left")
        .select(
            "schema_name",
            "in_scope",
            F.col("group_name").alias("group_id"),
            F.col("group_size").cast("bigint"),
            F.col("group_in_scope").cast("bigint"),
            F.coalesce(F.col("reads_schemas"), F.lit(0)).cast("bigint").alias("reads_schemas"),
            F.coalesce(F.col("read_by_schemas"), F.lit(0)).cast("bigint").alias("read_by_schemas"),
        )
    )


SCHEMA_MOVE_GROUPS_SQL = """
with recursive
edges as (
  select distinct object_id as dep, ref_object_id as ref from object_depends
  where deptype = 'n' and object_id <> ref_object_id
),
pairs as (
  select distinct a.schema_name as a_name, b.schema_name as b_name
  from edges e join catalog_objects a on a.object_id = e.dep
  join catalog_objects b on b.object_id = e.ref
  where a.schema_name <> b.schema_name
),
links as (select a_name as s, b_name as t from pairs union select b_name, a_name from pairs),
scope as (select distinct schema_name from schema_registry where active = 1),
names as (select schema_name from catalog_objects union select schema_name from scope),
reach(s, t) as (
  select schema_name, schema_name from names
  union
  select r.s, l.t from reach r join links l on l.s = r.t
),
grouped as (
  select n.schema_name, min(r.t) as group_id,
         n.schema_name in (select schema_name from scope) as in_scope
  from names n join reach r on r.s = n.schema_name group by n.schema_name
)
select g.schema_name, g.in_scope, g.group_id,
       count(*) over (partition by g.group_id) as group_size,
       count(*) filter (where g.in_scope) over (partition by g.group_id) as group_in_scope,
       (select count(*) from pairs p where p.a_name = g.schema_name) as reads_schemas,
       (select count(*) from pairs p where p.b_name = g.schema_name) as read_by_schemas
from grouped g
"""


def capture_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-scope objects with owner, definition, partition flag and row estimate.

    ``seq`` numbers rows within each kind by schema, name and id.  The manifest is
    written as a table for the rebuild step and returned as read back.
    """
    objects = _load(spark, data_dir, "catalog_objects").join(
        _scope(spark, data_dir), "schema_name", "left_semi"
    )
    stats = verify.with_estimate(_load(spark, data_dir, "table_stats"))
    best = stats.groupBy("schema_name", "table_name").agg(
        F.max("estimate_row_count").alias("estimate_row_count")
    )
    with_est = objects.join(
        best.select(
            "schema_name",
            F.col("table_name").alias("object_name"),
            F.lit("table").alias("kind"),
            "estimate_row_count",
        ),
        ["schema_name", "object_name", "kind"],
        "left",
    )
    numbered = dense_rank_order(
        with_est, ["kind", "schema_name", "object_name", "object_id"], "_global"
    )
    starts = numbered.groupBy("kind").agg(F.min("_global").alias("_start"))
    manifest = numbered.join(F.broadcast(starts), "kind").select(
        "kind",
        (F.col("_global") - F.col("_start") + 1).cast("bigint").alias("seq"),
        "object_id",
        "schema_name",
        "object_name",
        "owner",
        "definition",
        "is_partition",
        F.col("estimate_row_count").cast("bigint"),
    )
    target = f"{new_work_dir(spark, 'manifest')}/manifest"
    tables.write_table(manifest, target)
    return tables.read_table(spark, target)


CAPTURE_MANIFEST_SQL = """
with scope as (select distinct schema_name from schema_registry where active = 1),
est as (
  select schema_name, table_name, max(case when reltuples < 0 then null when relpages = 0 then 0
        else cast(round_even(reltuples / relpages * (size_bytes // 8192), 0) as bigint) end) as e
  from table_stats group by all
)
select o.kind,
       row_number() over (partition by o.kind order by o.schema_name, o.object_name, o.object_id) as seq,
       o.object_id, o.schema_name, o.object_name, o.owner, o.definition, o.is_partition,
       case when o.kind = 'table' then est.e end as estimate_row_count
from catalog_objects o
left join est on est.schema_name = o.schema_name and est.table_name = o.object_name and o.kind = 'table'
where o.schema_name in (select schema_name from scope)
"""


def object_counts_per_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects per in-scope schema by kind, partitions apart from tables."""
    scope = in_scope_schemas(_load(spark, data_dir, "schema_registry"))
    objects = _load(spark, data_dir, "catalog_objects")
    kind = F.col("kind")
    part = F.coalesce(F.col("is_partition"), F.lit(False))
    counts = objects.groupBy("schema_name").agg(
        F.count_if((kind == "table") & ~part).alias("n_tables"),
        F.count_if((kind == "table") & part).alias("n_partitions"),
        F.count_if(kind == "view").alias("n_views"),
        F.count_if(kind == "matview").alias("n_matviews"),
        F.count_if(kind == "sequence").alias("n_sequences"),
        F.count_if(kind == "routine").alias("n_routines"),
    )
    cols = ["n_tables", "n_partitions", "n_views", "n_matviews", "n_sequences", "n_routines"]
    return scope.join(counts, "schema_name", "left").select(
        "schema_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


OBJECT_COUNTS_PER_SCHEMA_SQL = """
with scope as (select distinct schema_name from schema_registry where active = 1)
select s.schema_name,
       count(*) filter (where o.kind = 'table' and not coalesce(o.is_partition, false)) as n_tables,
       count(*) filter (where o.kind = 'table' and coalesce(o.is_partition, false)) as n_partitions,
       count(*) filter (where o.kind = 'view') as n_views,
       count(*) filter (where o.kind = 'matview') as n_matviews,
       count(*) filter (where o.kind = 'sequence') as n_sequences,
       count(*) filter (where o.kind = 'routine') as n_routines
from scope s left join catalog_objects o on o.schema_name = s.schema_name
group by s.schema_name
"""


def estimate_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statistics row with its row estimate scaled to the current size in blocks."""
    return verify.with_estimate(_load(spark, data_dir, "table_stats"))


ESTIMATE_TABLE_ROWS_SQL = """
select schema_name, table_name, reltuples, relpages, size_bytes,
       case when reltuples < 0 then null when relpages = 0 then 0
            else cast(round_even(reltuples / relpages * (size_bytes // 8192), 0) as bigint)
       end as estimate_row_count
from table_stats
"""


def schema_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per in-scope schema, smallest first, with a readable size."""
    return verify.schema_sizes(_load(spark, data_dir, "table_stats"), _scope(spark, data_dir))


SCHEMA_SIZE_REPORT_SQL = """
with scope as (select distinct schema_name from schema_registry where active = 1),
t as (select schema_name, table_name, max(size_bytes) as size_bytes from table_stats group by all),
s as (
  select schema_name, cast(sum(size_bytes) as bigint) as size_bytes from t
  where schema_name in (select schema_name from scope) group by all
),
u as (
  select *, [size_bytes,
             (size_bytes + 512) // 1024,
             (size_bytes + 524288) // 1048576,
             (size_bytes + 536870912) // 1073741824,
             (size_bytes + 549755813888) // 1099511627776] as v
  from s
)
select schema_name, size_bytes,
       case when v[1] < 10240 then v[1] || ' bytes'
            when v[2] < 10240 then v[2] || ' kB'
            when v[3] < 10240 then v[3] || ' MB'
            when v[4] < 10240 then v[4] || ' GB'
            else v[5] || ' TB' end as size_pretty,
       row_number() over (order by size_bytes, schema_name) as rank
from u
"""


def tables_never_copied(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope catalog tables that no copy report names."""
    objects = (
        _load(spark, data_dir, "catalog_objects")
        .where(F.col("kind") == "table")
        .join(_scope(spark, data_dir), "schema_name", "left_semi")
    )
    reported = _load(spark, data_dir, "copy_history").select(
        "schema_name", F.col("table_name").alias("object_name")
    )
    return objects.join(reported, ["schema_name", "object_name"], "left_anti").select(
        "object_id", "schema_name", "object_name", "is_partition"
    )


TABLES_NEVER_COPIED_SQL = """
with scope as (select distinct schema_name from schema_registry where active = 1)
select o.object_id, o.schema_name, o.object_name, o.is_partition
from catalog_objects o
where o.kind = 'table' and o.schema_name in (select schema_name from scope)
  and not exists (select 1 from copy_history c
                  where c.schema_name = o.schema_name and c.table_name = o.object_name)
"""


def rebuild_views_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the active schemas' tables to a new environment and rebuild their views there.

    One row per view of an active schema, with its place in the build order.
    """
    old = exports.old_environment(data_dir)
    env = Environment.at(f"{new_work_dir(spark, 'rebuild')}/new")
    scope = in_scope_schemas(_load(spark, data_dir, "schema_registry"))
    active = {r.schema_name for r in scope.select("schema_name").collect()}
    for schema in old.schemas(spark):
        if schema in active:
            move.copy_schema(spark, old, env, schema)
    listed = _load(spark, data_dir, "view_definitions").join(scope, "schema_name", "left_semi")
    return rebuild_listed_views(spark, env, listed)
