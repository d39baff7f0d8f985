"""Approximate nearest neighbours by inner product, with a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then placed in a leaf.  A query walks the
tree best bin first: a priority queue holds the nodes seen so far by the inner product with their
centres, and leaves are visited in the order in which they come out.  How many leaves a query visits
is calibrated: some queries are compared with all vectors, and visits widen until the leaves hold the
wanted share of their true neighbours.

Equal vectors are kept once with their smallest ids, which are all that an answer can need.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.session import materialize

#: Vectors, or queries, that are compared at once.
BLOCK = 2048


class Tree(NamedTuple):
    """Nodes with their centres; ``children`` is empty for leaves, and node 0 is the root."""

    centres: np.ndarray
    children: list[list[int]]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into, going to the nearest centre at every node."""
        leaf, todo = np.zeros(len(vectors), int), [(0, np.arange(len(vectors)))]
        for node, rows in todo:
            if not self.children[node] or not len(rows):
                leaf[rows] = node
                continue
            near = _nearest(vectors[rows], self.centres[self.children[node]])
            todo += [(child, rows[near == i]) for i, child in enumerate(self.children[node])]
        return leaf

    def visits(
        self, queries: np.ndarray, most: int | None = None, sizes: dict[int, int] | None = None, least: int = 0
    ) -> list[list[int]]:
        """The leaves that each query visits, best first: all, or so many, and more until they hold ``least`` rows."""
        sizes = sizes or {}
        found = []
        for scores in (queries @ self.centres.T).tolist():
            queue, leaves, held = [(0.0, 0)], [], 0
            while queue and (most is None or len(leaves) < most or held < least):
                _, node = heappop(queue)
                if not self.children[node]:
                    leaves.append(node)
                    held += sizes.get(node, 0)
                for child in self.children[node]:
                    heappush(queue, (-scores[child], child))
            found.append(leaves)
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_size: int = 100, seed: int = 17) -> Tree:
    """Splits the sample by k-means again and again, down to leaves of at most ``leaf_size``."""
    draw = np.random.default_rng(seed)
    centres, children, todo = [sample.mean(axis=0)], [[]], [(0, sample)]
    for node, rows in todo:
        if len(rows) <= leaf_size:
            continue
        middle = rows[draw.choice(len(rows), branches, replace=False)]
        for _ in range(12):
            near = _nearest(rows, middle)
            full = [i for i in range(len(middle)) if (near == i).any()]
            middle = np.array([rows[near == i].mean(axis=0) for i in full])
        near = _nearest(rows, middle)
        for i in range(len(middle) if len(np.unique(near)) > 1 else 0):
            children[node].append(len(centres))
            centres.append(middle[i])
            children.append([])
            todo.append((len(centres) - 1, rows[near == i]))
    return Tree(np.array(centres), children)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _placed(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf = tree.leaf_of(_matrix(batch.column("vector"))) if len(batch) else np.empty(0, int)
        yield batch.append_column("leaf", pa.array(leaf, pa.int32()))


def _visiting(
    batches: Iterator[pa.RecordBatch], tree: Tree, most: int, sizes: dict[int, int], least: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = tree.visits(_matrix(batch.column("vector")), most, sizes, least) if len(batch) else []
        yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, equal ones by the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _compared(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best of each row's vectors for each of its queries, a query's own row left out."""
    for batch in batches:
        for row in range(len(batch)):
            one = batch.slice(row, 1)
            query_ids = one.column("query_ids").flatten().to_numpy()
            ids = one.column("ids").flatten()
            first = pa.compute.list_element(ids, 0).to_numpy()
            ids = ids.to_pylist()
            scores = _matrix(one.column("queries").flatten()) @ _matrix(one.column("vectors").flatten()).T
            found = []
            for query, of_query in zip(query_ids.tolist(), scores, strict=True):
                # One vector more than wanted, as one of them may be the query alone.
                rows = [
                    (-of_query[at], i, query)
                    for at in best(of_query, first, k + 1).tolist()
                    for i in ids[at]
                    if i != query
                ]
                found += sorted(rows)[:k]
            score, vec, query = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(vec, pa.int64()), pa.array(-np.array(score, float))],
                ["query_id", "vec_id", "score"],
            )


def _blocks(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Lists of the named columns for each leaf, cut by a hash into blocks of about ``BLOCK`` rows."""
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64(next(iter(names))), F.col("blocks"))
    lists = rows.join(sizes, "leaf").groupBy("leaf", block.alias("block")).agg(F.collect_list(F.struct(*names)).alias("x"))
    return lists.select("leaf", *[F.col("x")[c].alias(name) for c, name in names.items()])


def _top(pairs: DataFrame, k: int) -> DataFrame:
    """``rank`` from 1 for the k best rows of each query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _all_compared(batches: Iterator[pa.RecordBatch], ids: list[int], queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k best vectors of a task for each query, with their leaves."""
    kept = [(np.empty(0), np.empty(0, int), np.empty(0, int)) for _ in ids]
    for batch in batches:
        if not len(batch):
            continue
        first = pa.compute.list_element(batch.column("ids"), 0).to_numpy()
        leaf, scores = batch.column("leaf").to_numpy(), queries @ _matrix(batch.column("vector")).T
        for q, query in enumerate(ids):
            top = best(np.where(first == query, -np.inf, scores[q]), first, k)
            joined = [np.concatenate(x) for x in zip(kept[q], (scores[q][top], first[top], leaf[top]), strict=True)]
            kept[q] = tuple(x[best(joined[0], joined[1], k)] for x in joined)
    sizes = [len(x[0]) for x in kept]
    columns = [np.repeat(ids, sizes), *[np.concatenate([x[i] for x in kept]) for i in (1, 0, 2)]]
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score", "leaf"]
    )


def calibrated_visits(placed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float, most: int) -> int:
    """The fewest leaves that hold ``recall`` of the true k neighbours of at most ``most`` queries."""
    chosen = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(most).collect()
    if not chosen:
        return 1
    ids, vectors = [r.query_id for r in chosen], np.array([r.vector for r in chosen], float)
    compared = placed.mapInArrow(
        partial(_all_compared, ids=ids, queries=vectors, k=k), "query_id long, vec_id long, score double, leaf int"
    )
    true = _top(compared, k).select("query_id", "leaf").collect()
    place = {i: {leaf: n for n, leaf in enumerate(order)} for i, order in zip(ids, tree.visits(vectors), strict=True)}
    needed = sorted(place[r.query_id][r.leaf] + 1 for r in true)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    most_sampled: int = 20_000,
    most_calibrated: int = 200,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows with the largest inner product for each query.

    Queries are the rows where ``is_query`` (a column) holds; a row is no neighbour of itself.  The
    tree is fitted on at most ``most_sampled`` different vectors, and at most ``most_calibrated``
    queries are compared with all vectors to reach ``recall``.  A query whose leaves hold too few rows visits
    more, so it gets k rows if there are as many others.  Left out are rows with a null id and
    vectors that are null, all zero, hold a null or non-finite number, or differ from the commonest
    length.  Equal scores go by the smaller id.  Other columns are ignored; no vectors, or a single
    one, give no rows.
    """
    rows = vectors.select(
        vectors[id_col].cast("long").alias("id"),
        vectors[vector_col].cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width.width if width else 0))

    # An answer holds k rows at most, so of equal vectors the k + 1 smallest ids are enough.
    alike = Window.partitionBy("vector").orderBy("id")
    different = (
        rows.select("id", "vector")
        .withColumn("n", F.row_number().over(alike))
        .where(F.col("n") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    different, _ = materialize(different, "vectors")
    sample = different.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(most_sampled).select("vector").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(_matrix(sample.column("vector").combine_chunks()))
    placed, _ = materialize(
        different.mapInArrow(partial(_placed, tree=tree), "vector array<double>, ids array<long>, leaf int"), "leaves"
    )

    queries = rows.where("is_query").select(F.col("id").alias("query_id"), "vector")
    visits = calibrated_visits(placed, queries, tree, k, recall, most_calibrated)
    # One row per leaf.  A query's own row may be among those that its leaves hold.
    sizes = {r.leaf: r.n for r in placed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("n")).collect()}
    visiting = queries.mapInArrow(
        partial(_visiting, tree=tree, most=visits, sizes=sizes, least=k + 1), "query_id long, vector array<double>, leaves array<int>"
    ).select("query_id", "vector", F.explode("leaves").alias("leaf"))
    blocks = _blocks(visiting, {"query_id": "query_ids", "vector": "queries"}).join(
        _blocks(placed, {"ids": "ids", "vector": "vectors"}), "leaf"
    )
    pairs = blocks.mapInArrow(partial(_compared, k=k), "query_id long, vec_id long, score double")
    return _top(pairs, k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search(vectors, F.col("vec_id") % 20 == 0, k=20)
