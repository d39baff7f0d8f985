"""Near-duplicate documents by similarity sketches, banding and an exact check.

1. Every text becomes a set of word shingles and a sketch of that set.  Texts with equal sets are
   one from here on, so copies cost nothing further.
2. The sketch is cut into bands; texts that agree in a whole band share a bucket.  Within buckets,
   the texts whose sketches look alike are tied into groups.
3. Within groups, similarity is checked on the full sets, and true links make the components.

A very large bucket or group is split into parts, and every two parts are compared apart from the
others.  A comparison gives at most one tie for each text, to the smallest id that its links reach
there, since components need no more: a text found similar to one is not compared to the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.columns import unused
from tableshift.llm.sketches import WordHashes, mixed, set_key, shingles, sketch
from tableshift.operators.graph import connected_groups
from tableshift.session import materialize

#: Two texts of similarity 0.75 share a bucket with chance 1 - (1 - 0.75 ** 5) ** 48, all but
#: two in a million.
BANDS, ROWS = 48, 5
#: A sketch is taken for similar from this far below the wanted similarity on, which is four
#: standard deviations of its share of equal coordinates.
MARGIN = 4 * (0.75 * 0.25 / (BANDS * ROWS)) ** 0.5
#: Texts compared in one part of a bucket, and shingles in one part of a group.
PART_TEXTS, PART_SHINGLES = 2000, 300_000


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for text in batch.column(1):
            elements = shingles(text.as_py(), hashes)
            sizes.append(len(elements))
            if not len(elements):
                keys.append(None), bands.append(None), sketches.append(None)
                continue
            found = sketch(elements, BANDS * ROWS)
            band = np.arange(BANDS, dtype=np.uint64)
            for column in found.reshape(BANDS, ROWS).T:
                band = mixed(band + column)
            keys.append(set_key(elements))
            bands.append(band.view(np.int64))
            sketches.append(found.astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ],
            ["id", "n_shingles", "set_key", "bands", "sketch"],
        )


def chains(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[int]]:
    """The groups of two or more among ``n`` members that chains of alike pairs hold together.

    ``alike(x, others)`` tells which of the others are alike x.  A member that is in a group already
    is not compared again, so a part of near copies takes few comparisons for each member.
    """
    left = np.arange(n)
    while len(left):
        group, left = [int(left[0])], left[1:]
        for x in group:  # grows while it is walked
            hit = alike(x, left)
            group += left[hit].tolist()
            left = left[~hit]
            if not len(left):
                break
        if len(group) > 1:
            yield group


def _tied(batches: Iterator[pa.RecordBatch], compare: Callable) -> Iterator[pa.RecordBatch]:
    """Ties each member of a group within a row's ``ids`` and ``data`` to the group's smallest id.

    The parts that share texts mostly name the same smallest id, so few different ties come out.
    """
    for batch in batches:
        a, b = [], []
        for ids, data in zip(batch.column("ids"), batch.column("data"), strict=True):
            ids = ids.values.to_numpy()
            for group in chains(len(ids), compare(data.values.to_pylist())):
                members = np.unique(ids[group])
                a += [members[0]] * (len(members) - 1)
                b += members[1:].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def alike_sketches(data: list[bytes], least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares members by the share of equal coordinates of their sketches."""
    rows = np.frombuffer(b"".join(data), np.uint16).reshape(len(data), -1)
    return lambda x, others: (rows[others] == rows[x]).mean(axis=1) >= least


def alike_sets(data: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares members by their full sets, if their sketches do not rule a link out."""
    sets = [np.frombuffer(d, np.uint64) for d in data]
    sizes = np.array([len(s) for s in sets])
    sketches = [sketch(s, BANDS * ROWS).astype(np.uint16).tobytes() for s in sets]
    near = alike_sketches(sketches, percent / 100 - MARGIN)

    def alike(x: int, others: np.ndarray) -> np.ndarray:
        hit = near(x, others)
        hit &= 100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])
        some = others[hit]
        if len(some):
            elements = np.concatenate([sets[y] for y in some])
            place = np.minimum(np.searchsorted(sets[x], elements), sizes[x] - 1)
            both = np.add.reduceat(sets[x][place] == elements, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            hit[hit] = 100 * both >= percent * (sizes[some] + sizes[x] - both)
        return hit

    return alike


def _parts(rows: DataFrame, key: Column, parts: Column, data: str) -> DataFrame:
    """Lists ``ids`` and ``data`` of each key's rows; of a key with several parts, of each two."""
    own = F.pmod(F.xxhash64("id", F.lit(1)), parts).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("own"))
    pairs = F.transform(others, lambda p: F.struct(F.least(p, "own").alias("a"), F.greatest(p, "own").alias("b")))
    alone = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    return (
        rows.select(key.alias("key"), parts.cast("int").alias("parts"), own.alias("own"), "id", data)
        .withColumn("cell", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(alone)))
        .groupBy("key", "cell")
        .agg(F.collect_list(F.struct("id", data)).alias("rows"))
        .select(F.col("rows.id").alias("ids"), F.col(f"rows.{data}").alias("data"))
        .where(F.size("ids") > 1)
    )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(t.as_py(), hashes).tobytes() for t in batch.column("text")]
        kept = [batch.column(c) for c in ("id", "group_id", "parts")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sets, pa.binary())], ["id", "group_id", "parts", "shingles"])


def find_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of each row.

    Texts are linked if their sets of five-word shingles share at least ``percent`` hundredths of
    their union; ``component_id`` is the smallest id that links reach.  A null or blank text has no
    shingles and no links.  Ids are whole numbers; of rows that repeat an id each has its own text's
    component.  A row with a null id is compared with none and has a null component.  Other columns
    are ignored; an empty table gives no rows.
    """
    texts = docs.select(
        docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text")
    )
    sketched, _ = materialize(
        texts.mapInArrow(
            _sketched, "id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
        ),
        "sketches",
    )
    # The smallest id stands for all texts with the same set, which also share all else here.
    same = sketched.where("id is not null and set_key is not null").groupBy("set_key")
    first = same.agg(
        F.min("id").alias("id"),
        F.count("*").alias("n"),
        *[F.any_value(c).alias(c) for c in ("n_shingles", "bands", "sketch")],
    )
    first, _ = materialize(first, "different-sets")

    in_bands = first.select("id", F.explode("bands").alias("bucket"))
    buckets = in_bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members, _ = materialize(in_bands.join(buckets, "bucket"), "buckets")
    looked_at = members.join(first.select("id", "sketch"), "id")
    parts = F.ceil(F.col("n") / PART_TEXTS)
    candidates = _parts(looked_at, F.col("bucket"), parts, "sketch").mapInArrow(
        partial(_tied, compare=partial(alike_sketches, least=percent / 100 - MARGIN)), "a long, b long"
    )
    candidates, _ = materialize(candidates.distinct(), "alike-sketches")

    ends = candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_groups(ends, candidates).join(first.select("id", "n_shingles"), "id")
    sizes = groups.groupBy("group_id").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    groups, _ = materialize(groups.join(sizes, "group_id").select("id", "group_id", "parts"), "groups")
    sets = texts.join(groups, "id").mapInArrow(
        _full_sets, "id long, group_id long, parts long, shingles binary"
    )
    links = _parts(sets, F.col("group_id"), F.col("parts"), "shingles").mapInArrow(
        partial(_tied, compare=partial(alike_sets, percent=percent)), "a long, b long"
    )
    links, _ = materialize(links.distinct(), "links")

    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    components = connected_groups(ends, links).withColumnRenamed("id", "first_id")
    copies = first.where("n > 1").select("set_key", F.col("id").alias("first_id"))
    return (
        sketched.select("id", "n_shingles", "set_key")
        .join(copies, "set_key", "left")
        .withColumn("first_id", F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id")))
        .join(components, "first_id", "left")
        .select("id", "n_shingles", F.coalesce("group_id", "first_id").alias("component_id"))
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component, with all their columns.

    Rows with a null id stay, and rows that repeat an id stay or go together.
    """
    gone = find_components(docs, id_col, text_col).where("id <> component_id").select("id").distinct()
    gone, _ = materialize(gone.select(F.col("id").alias(unused(docs, "gone"))), "duplicates")
    return docs.join(gone, docs[id_col] == gone[gone.columns[0]], "left_anti")


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to, and whether it is the one kept."""
    found = find_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )
