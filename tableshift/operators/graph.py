"""Dependency-graph jobs over edge DataFrames: hops, build order, cycles, reachability.

Edges are ``(dep, ref)`` pairs: object ``dep`` reads object ``ref``.  Every iterative job
is a loop of joins and aggregates over DataFrames; each round's state is cut from its
lineage with a reliable checkpoint in the shared folder, so plans stay flat and a lost
executor recomputes at most one round.  Recursive SQL is avoided on purpose: it enumerates
paths, which multiply on diamonds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.operators.numbering import dense_rank_order
from tableshift.session import materialize

VIEW_KINDS = ["view", "matview"]


def _cut(df: DataFrame, **observed) -> tuple[DataFrame, dict]:
    """One written stage in the shared folder, with aggregates observed while writing."""
    return materialize(df, "graph", **observed)


def _rows():
    return F.count(F.lit(1))


def normal_edges(depends: DataFrame) -> DataFrame:
    """Distinct ``(dep, ref)`` of normal dependencies between different objects."""
    return (
        depends.where((F.col("deptype") == "n") & (F.col("object_id") != F.col("ref_object_id")))
        .select(F.col("object_id").alias("dep"), F.col("ref_object_id").alias("ref"))
        .distinct()
    )


def edges_between(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges whose two ends are both in ``nodes`` (a frame with an ``id`` column)."""
    ids = nodes.select(F.col("id"))
    return edges.join(ids.withColumnRenamed("id", "dep"), "dep", "left_semi").join(
        ids.withColumnRenamed("id", "ref"), "ref", "left_semi"
    )


def dependents_by_hop(edges: DataFrame, seeds: DataFrame, hops: int) -> DataFrame:
    """``hop, dep, ref``: hop 1 reads a seed; hop n reads a dependent found at hop n-1."""
    frontier = seeds.select(F.col("id").alias("ref")).distinct()
    found = []
    for hop in range(1, hops + 1):
        layer, _ = _cut(edges.join(frontier, "ref", "left_semi"))
        found.append(layer.select(F.lit(hop).alias("hop"), "dep", "ref"))
        frontier = layer.select(F.col("dep").alias("ref")).distinct()
    return reduce(DataFrame.unionByName, found)


#: Longest paths are counted up to here, as those around a cycle have no end.
LONGEST_PATH = 1 << 40


def depths(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id, depth`` (longest path from a root) of every node not blocked by a cycle, and the rest.

    The state is a set of lower bounds, ``depth(id) >= depth(ref) + weight``, or ``>= weight`` where ``ref`` is
    null.  In each round, bounds on the nodes placed last become plain numbers, and nodes without another kind of
    bound are placed.  A node with a single ``ref`` is stepped over: bounds on it are replaced by bounds on what it
    reads.  That doubles the reach of a chain's edges, so a chain takes a logarithmic number of rounds, and no graph
    takes more rounds than it has depths.  Each round writes one stage: the nodes that it placed, and at most as
    many bounds as there were.  Nodes never placed, the second frame's ``id``, lie on a cycle or read one.
    """
    ids = nodes.select("id").distinct()
    none, one = F.lit(None).cast("bigint").alias("ref"), F.lit(1).cast("bigint")
    bounds, _ = _cut(
        ids.select("id", none, (one - 1).alias("weight")).unionByName(
            edges_between(edges, ids).distinct().select(F.col("dep").alias("id"), "ref", one.alias("weight"))
        )
    )
    placed = []
    while True:
        if placed:
            last = placed[-1].select(F.col("id").alias("ref"), "depth")
            bounds = bounds.join(last, "ref", "left").select(
                "id",
                F.when(F.col("depth").isNull(), F.col("ref")).alias("ref"),
                (F.col("weight") + F.coalesce("depth", F.lit(0))).alias("weight"),
            )
        number, further = F.col("ref").isNull(), F.col("ref").isNotNull()
        node = bounds.groupBy("id").agg(
            F.count("ref").alias("refs"),
            F.max("ref").alias("via"),
            F.max(F.when(further, F.col("weight"))).alias("step"),
            F.max(F.when(number, F.col("weight"))).alias("least"),
        )
        single = node.where("refs = 1").select(F.col("id").alias("ref"), "via", "step", "least")
        stepped = bounds.where(further).join(single, "ref", "left").select(
            "id",
            F.inline(
                F.when(F.col("via").isNull(), F.array(F.struct("ref", "weight"))).otherwise(
                    F.array(
                        F.struct(F.col("via").alias("ref"), (F.col("weight") + F.col("step")).alias("weight")),
                        F.struct(none, (F.col("weight") + F.col("least")).alias("weight")),
                    )
                )
            ),
        )
        free = node.where("refs = 0").select("id", none, F.col("least").alias("weight"), F.lit(True).alias("placed"))
        own = node.where("refs > 0").select("id", none, F.col("least").alias("weight"))
        rows = stepped.unionByName(own).groupBy("id", "ref").agg(
            F.least(F.max("weight"), F.lit(LONGEST_PATH)).alias("weight")
        )
        stage, seen = _cut(rows.withColumn("placed", F.lit(False)).unionByName(free), n=F.count_if("placed"), all=_rows())
        bounds = stage.where(~F.col("placed")).drop("placed")
        if seen["n"]:
            placed.append(stage.where("placed").select("id", F.col("weight").cast("int").alias("depth")))
        if seen["n"] in (0, seen["all"]):
            break
    if placed:
        ordered = reduce(DataFrame.unionByName, placed)
    else:
        ordered = nodes.sparkSession.createDataFrame([], "id bigint, depth int")
    return ordered, bounds.where("ref is null").select("id")


def build_order(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id, depth, position`` (by depth, then id) of the nodes with a depth, and the ids left out."""
    placed, blocked = depths(nodes, edges)
    return dense_rank_order(placed, ["depth", "id"], "position"), blocked


def _min_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Spread the smallest label along ``links`` (``src -> dst``) until nothing changes.

    ``labels`` has ``id, label`` where a label is always an id that reaches the node (or
    that the node reaches, for reversed links).  Besides one step along the links, every
    round also jumps through the label's own label, which is just as valid and halves the
    distance still to cover, so long chains settle in a logarithmic number of rounds.
    Labels only shrink, so an unchanged sum means a fixed point.
    """
    labels, seen = _cut(labels, total=F.sum("label"))
    total = seen["total"]
    while True:
        stepped = links.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        jumped = labels.join(
            labels.select(F.col("id").alias("label"), F.col("label").alias("_via")), "label"
        ).select("id", F.col("_via").alias("label"))
        labels, seen = _cut(
            labels.unionByName(stepped).unionByName(jumped).groupBy("id").agg(F.min("label").alias("label")),
            total=F.sum("label"),
        )
        new_total = seen["total"]
        if new_total == total:
            return labels
        total = new_total


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, group_id``: every node with the smallest id of its connected group.

    ``links`` (``a, b``) join two nodes in either direction; a node without links is a
    group of its own.  The smallest id spreads along the links with pointer jumping until
    nothing changes (see ``_min_labels``).
    """
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    staged, _ = _cut(both.distinct())
    labels = _min_labels(nodes.select("id", F.col("id").alias("label")).distinct(), staged)
    return labels.select("id", F.col("label").alias("group_id"))


def depending_on(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``id`` of the seeds and of all that reads one of them, directly or through others.

    The seeds become one node, smaller than all others, whose label then spreads to what depends on it, so
    long chains take few rounds.
    """
    lowest = edges.agg(F.min(F.least("dep", "ref")).alias("n")).unionAll(seeds.agg(F.min("id"))).agg(F.min("n")).first()[0]
    if lowest is None:
        return seeds.select("id").distinct()
    root = F.lit(int(lowest) - 1).cast("bigint")
    marks = seeds.select("id").distinct().withColumn("is_seed", F.lit(True))
    links = (
        edges.join(marks.withColumnRenamed("id", "ref"), "ref", "left")
        .select(F.when(F.col("is_seed"), root).otherwise(F.col("ref")).alias("src"), F.col("dep").alias("dst"))
        .distinct()
    )
    links, _ = _cut(links)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    reached = _min_labels(nodes.select("id", F.col("id").alias("label")), links).where(F.col("label") == root)
    return seeds.select("id").unionByName(reached.where(F.col("id") != root).select("id")).distinct()


def _between_others(edges: DataFrame) -> DataFrame:
    """Edges that something leads to and that lead on; no other edge can be on a cycle."""
    reads, read = edges.select(F.col("dep").alias("ref")), edges.select(F.col("ref").alias("dep"))
    return edges.join(read, "dep", "left_semi").join(reads, "ref", "left_semi").select("dep", "ref")


def strongly_connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, group_id, group_size`` for nodes in a strongly connected group of two or more.

    Nodes are numbered, those with many edges in both directions first, as they are the likeliest to lie in a large
    group and near to its other members.  Equal ones go by a hash, as numbers that fall along a chain would take a round
    for each of its nodes.  A pass finds for every node the smallest number that reaches it and the
    smallest that it reaches.  Both spread at once, over a graph that holds each node twice: as ``2 * n`` with its
    edges, and as ``2 * n + 1`` with its edges turned round.  Where the two are equal, the node is in that number's
    group.  Other groups have both in common, so only edges between nodes that agree on both go into the next pass.
    Every such class is a pivot's search of its own, and each connected part loses at least one group per pass.
    """
    edges, seen = _cut(_between_others(edges_between(edges, nodes).distinct()), n=_rows())
    if not seen["n"]:
        return nodes.sparkSession.createDataFrame([], "id bigint, group_id bigint, group_size bigint")
    reads, read = (edges.select(F.col(end).alias("id")).groupBy("id").agg(_rows().alias(end)) for end in ("dep", "ref"))
    degrees = reads.join(read, "id", "full").select("id", (-F.least(*[F.coalesce(end, F.lit(0)) for end in ("dep", "ref")])).alias("degree"))
    numbers, _ = _cut(dense_rank_order(degrees, ["degree", F.xxhash64("id"), "id"], "n").select("id", F.col("n").cast("bigint")))
    edges = (
        edges.join(numbers.select(F.col("id").alias("dep"), F.col("n").alias("from")), "dep")
        .join(numbers.select(F.col("id").alias("ref"), F.col("n").alias("to")), "ref")
        .select(F.col("from").alias("dep"), F.col("to").alias("ref"))
    )
    groups = []
    while seen["n"]:
        twice = edges.select(
            F.inline(
                F.array(
                    F.struct((F.col("ref") * 2).alias("src"), (F.col("dep") * 2).alias("dst")),
                    F.struct((F.col("dep") * 2 + 1).alias("src"), (F.col("ref") * 2 + 1).alias("dst")),
                )
            )
        )
        ends = twice.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        labels = _min_labels(ends.select("id", F.col("id").alias("label")), twice)
        turned, pivot = F.col("id").bitwiseAND(1) == 1, F.shiftright("label", 1)
        labels = labels.groupBy(F.shiftright("id", 1).alias("n")).agg(
            F.max(F.when(~turned, pivot)).alias("reached_by"), F.max(F.when(turned, pivot)).alias("reaches")
        )
        groups.append(labels.where("reached_by = reaches").select("n", F.col("reaches").alias("pivot")))
        rest = labels.where("reached_by <> reaches").select("n", F.struct("reached_by", "reaches").alias("class"))
        alike = (
            edges.join(rest.select(F.col("n").alias("dep"), F.col("class").alias("dep_class")), "dep")
            .join(rest.select(F.col("n").alias("ref"), F.col("class").alias("ref_class")), "ref")
            .where("dep_class = ref_class")
        )
        edges, seen = _cut(_between_others(alike.select("dep", "ref")), n=_rows())
    found = reduce(DataFrame.unionByName, groups).join(numbers, "n")
    sizes = found.groupBy("pivot").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes.where("group_size >= 2"), "pivot").select("id", "group_id", "group_size")


#: Written layers of a search are put together beyond this number, so that plans stay short.
MOST_LAYERS = 16


def reachable_from(edges: DataFrame, seed: int) -> DataFrame:
    """``id, distance`` for every object reachable from ``seed`` along ``ref -> dep``.

    Breadth-first rounds.  Each round writes only the objects that it reached first.
    """
    layer, _ = _cut(edges.sparkSession.createDataFrame([(int(seed), 0)], "id bigint, distance int"))
    layers, distance = [layer], 0
    while True:
        distance += 1
        step = edges.join(layer.select(F.col("id").alias("ref")), "ref", "left_semi").select(F.col("dep").alias("id"))
        visited = reduce(DataFrame.unionByName, layers)
        layer, seen = _cut(
            step.distinct().join(visited, "id", "left_anti").select("id", F.lit(distance).alias("distance")), n=_rows()
        )
        if not seen["n"]:
            return visited.where(F.col("distance") > 0)
        layers.append(layer)
        if len(layers) > MOST_LAYERS:
            layers = [_cut(reduce(DataFrame.unionByName, layers))[0]]
