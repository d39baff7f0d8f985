"""Which tokens of two tokenizers stand for the same bytes, and how usual each such link is.

Both token lists of a text are cut where a token of each ends at the same byte.  The tokens between two
cuts are a group, and all tokens of one side are linked with all of the other.  A link's count is the
number of documents that have it, over the whole corpus.

Token lists are Arrow arrays throughout: flattened with the documents they belong to, added up to byte
places, and joined on document and place.  Each batch counts its links, and Spark adds the counts up.
The most frequent links are sent to all tasks in a table of bounded size.  The others, none of which
is in very many documents, are joined by Spark.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.llm import pieces
from tableshift.llm.batches import borders, lists, slices, spread
from tableshift.llm.token_counts import byte_symbols
from tableshift.llm.vocabularies import Lists, Places, encode_new, library
from tableshift.session import materialize

#: Texts are aligned in slices of about this many bytes.
SLICE_BYTES = 1_000_000
#: Pieces of text whose tokens are remembered in a Python process, then forgotten together.
MOST_PIECES = 300_000
#: In a group with more links than this, tokens that it repeats are linked once.
LARGE = 64
#: Before a blank with a word behind it and no other blank before it.  The bytes left out may belong to
#: white space outside ASCII or to the SentencePiece mark for a blank.
WORD_END = re.compile(rb"(?<=[^ \x81])(?= [^\s\xc2\xe1\xe2\xe3])")
#: Links whose counts are sent to all tasks, 17 bytes each.
MOST_SENT = 300_000


class TokenBytes:
    """The bytes that each token of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.width = np.array([len(t) for t in tokens], np.int64)
        self.start = borders(self.width)[:-1]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after the other."""
        return self.bytes[spread(self.start[ids], self.width[ids])]


class Pair:
    """A byte-level vocabulary (A) and a SentencePiece model (B), which both put a blank before a text.

    No token of either reaches from a word into the blank behind it, so texts are cut there and both
    libraries encode each different piece once.
    """

    def __init__(self, vocabulary: str, model: str):
        self.a, self.b = library(vocabulary, plain_marks=True), pieces.encoder(model).decoder
        b_pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        shown = [t for t, _ in self.a.pre_tokenizer.pre_tokenize_str("a b")]
        if len(shown) != 2 or len(shown[1]) != 2 or any(pieces.SPACE in p.lstrip(pieces.SPACE) for p in b_pieces):
            raise ValueError(f"{vocabulary} and {model} do not both begin words with their blank")
        value = {c: i for i, c in enumerate(byte_symbols())}
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        # Marks that stand for no text may hold other characters.
        self.a_bytes = TokenBytes([bytes(value[c] for c in t) if value.keys() >= set(t) else t.encode() for t in tokens])
        self.b_bytes = TokenBytes(
            [
                bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(pieces.SPACE, " ").encode()
                for i, p in enumerate(b_pieces)
            ]
        )
        self._forget()

    def _forget(self) -> None:
        self.places, self.a_lists, self.b_lists = Places(), Lists(), Lists()

    def encode(self, texts: list[bytes]) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of A and B for each text; none where either does not give the text back."""
        if self.places.next > MOST_PIECES:
            self._forget()
        wanted = [b" " + t if t else b"" for t in texts]
        place, count = self.places.of([WORD_END.split(t) if t else [] for t in wanted])
        new = [p.decode(errors="replace") for p in self.places.new]
        self.places.new.clear()
        self.a_lists.add(encode_new(self.a, new))
        # The model puts the first blank back.
        self.b_lists.add(self.b.encode([p[1:] for p in new], num_threads=1) if new else [])
        raw, sizes = np.frombuffer(b"".join(wanted), np.uint8), np.array([len(t) for t in wanted], np.int64)
        good, found = sizes > 0, []
        for coded, known in ((self.a_lists, self.a_bytes), (self.b_lists, self.b_bytes)):
            ids, of_text = coded.joined(place, count)
            good &= _equal(known.joined(ids), np.diff(borders(known.width[ids])[borders(of_text)]), raw, sizes)
            found.append((ids, of_text))
        return tuple(lists(np.where(good, n, 0), ids[np.repeat(good, n)]) for ids, n in found)


def _equal(left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Which of the lists of bytes laid out one after the other are equal."""
    same = left_sizes == right_sizes
    differs = left[np.repeat(same, left_sizes)] != right[np.repeat(same, right_sizes)]
    owner = np.repeat(np.flatnonzero(same), right_sizes[same])
    same[owner[differs]] = False
    return same


#: One per pair of files and Python process.
pair = lru_cache(maxsize=2)(Pair)


def _ends(tokens: pa.ListArray, width: np.ndarray) -> pa.Table:
    """For each token the document with the byte place behind the token, as one key, and the token's number."""
    document = pc.list_parent_indices(tokens)
    through = pc.cumulative_sum(pa.array(width[tokens.flatten().to_numpy()]))
    # The sum starts anew with each document.
    total = np.concatenate([[0], through.to_numpy()])[tokens.offsets.to_numpy()]
    end = pc.subtract(through, pc.take(pa.array(total), document))
    key = pc.bit_wise_or(pc.shift_left(document.cast(pa.int64()), 40), end)
    return pa.table({"document_end": key, "token": np.arange(len(document))})


def cut(a: pa.ListArray, b: pa.ListArray, a_width: np.ndarray, b_width: np.ndarray) -> list[pa.ListArray]:
    """How many tokens of A, and of B, each group of each document has."""
    both = _ends(a, a_width).join(
        _ends(b, b_width), "document_end", join_type="inner", right_suffix="_b", use_threads=False
    )
    order = np.argsort(both["token"].to_numpy())
    groups = np.bincount(both["document_end"].to_numpy() >> 40, minlength=len(a))
    last = (both[name].to_numpy()[order] for name in ("token", "token_b"))
    return [lists(groups, np.diff(x, prepend=-1).astype(np.int32)) for x in last]


def _merged(ids: np.ndarray, group: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, groups in ascending order, and how often each stands there; large groups list each id once."""
    rare = large[group]
    if not rare.any():
        return ids, group, np.ones(len(ids), np.int64)
    key, n = np.unique((group[rare].astype(np.int64) << 32) | ids[rare], return_counts=True)
    ids = np.concatenate([ids[~rare], key & 0xFFFFFFFF])
    group, n = np.concatenate([group[~rare], key >> 32]), np.concatenate([np.ones(len(group) - rare.sum(), np.int64), n])
    order = np.argsort(group, kind="stable")
    return ids[order], group[order], n[order]


def linked(a: pa.ListArray, b: pa.ListArray, a_sizes: pa.ListArray, b_sizes: pa.ListArray) -> pa.Table:
    """``document, a, b, n``: the different links of each document in order, and how often it has them."""
    counts = [x.flatten().to_numpy().astype(np.int64) for x in (a_sizes, b_sizes)]
    large = counts[0] * counts[1] > LARGE
    sides = [
        _merged(x.flatten().to_numpy(), np.repeat(np.arange(len(n)), n), large) for x, n in zip((a, b), counts, strict=True)
    ]
    (a_ids, a_group, a_n), (b_ids, b_group, b_n) = sides
    partners = np.bincount(b_group, minlength=len(large))
    # Each token of A meets all tokens of B in its group.
    times = partners[a_group]
    left, right = np.repeat(np.arange(len(a_ids)), times), spread(borders(partners)[a_group], times)
    document = pc.list_parent_indices(a_sizes).to_numpy()[a_group[left]]
    key = (document.astype(np.int64) << 40) | (a_ids[left].astype(np.int64) << 20) | b_ids[right]
    found = pa.table({"key": key, "n": a_n[left] * b_n[right]}).group_by("key", use_threads=False).aggregate([("n", "sum")])
    found = found.sort_by("key")
    key = found["key"].to_numpy()
    ids = {"document": key >> 40, "a": (key >> 20) & 0xFFFFF, "b": key & 0xFFFFF}
    return pa.table({**{k: pa.array(x.astype(np.int32)) for k, x in ids.items()}, "n": found["n_sum"]})


_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])


def _aligned(batches: Iterator[pa.RecordBatch], vocabulary: str, model: str) -> Iterator[pa.RecordBatch]:
    coder = pair(vocabulary, model)
    for batch in batches:
        for part in slices(pc.binary_length(batch.column("text")).to_pylist(), SLICE_BYTES):
            a, b = coder.encode(batch.column("text")[part.start : part.stop].to_pylist())
            sizes = cut(a, b, coder.a_bytes.width, coder.b_bytes.width)
            found = linked(a, b, *sizes)
            listed = pa.StructArray.from_arrays([found[c].combine_chunks() for c in ("a", "b", "n")], fields=list(_LINK))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id")[part.start : part.stop],
                    *(pc.list_value_length(x).cast(pa.int64()) for x in (a, b, sizes[0])),
                    written_groups(a, b, *sizes),
                    lists(np.bincount(found["document"].to_numpy(), minlength=len(a)), listed),
                ],
                ["id", "n_a", "n_b", "n_groups", "groups", "links"],
            )


def align(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_a, n_b, n_groups, groups, links``: how the two token lists of each text stand for its bytes.

    List A holds the ids of a byte-level tokenizers file for a blank and the text, list B those of a
    SentencePiece model; strings of special tokens in a text are plain text.  ``groups`` holds the ids of
    both in order, as ``a1,a2|b1;a3|b2,b3``, and ``links`` each linked pair ``a, b`` and how often (``n``)
    the text has it.  Null and empty texts have no tokens, nor have those that either tokenizer does not
    give back byte for byte.  Repeated rows give repeated results, a null id stays null, other columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_aligned, vocabulary=vocabulary, model=model),
        f"id {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:long>>",
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.Table.from_struct_array(batch.column("links").flatten()).group_by(["a", "b"], use_threads=False)
        found = found.aggregate([([], "count_all")]).rename_columns({"count_all": "documents"})
        yield from found.combine_chunks().to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: in how many rows the two ids are linked, and if no ``b`` has more with this ``a``."""
    partly = aligned.select("links").mapInArrow(_counted, "a int, b int, documents long")
    counts = partly.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    # An id has no more partners than the other vocabulary has ids.
    highest = F.max("documents").over(Window.partitionBy("a"))
    return counts.withColumn("best", F.col("documents") == highest)


def written_groups(a: pa.ListArray, b: pa.ListArray, a_sizes: pa.ListArray, b_sizes: pa.ListArray) -> pa.Array:
    """Each document's groups as text."""
    n = pc.list_value_length(a).to_numpy() + pc.list_value_length(b).to_numpy()
    a, b, a_sizes, b_sizes = (x.flatten().to_numpy() for x in (a, b, a_sizes, b_sizes))
    ids, signs = np.empty(len(a) + len(b), np.int32), np.zeros(len(a) + len(b), np.int8)
    # A group's tokens of A stand behind all earlier groups, and its tokens of B behind those of A.
    ids[np.arange(len(a)) + np.repeat(borders(b_sizes)[:-1], a_sizes)] = a
    ids[np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = b
    ends = np.cumsum(a_sizes + b_sizes)
    signs[ends - b_sizes - 1], signs[ends - 1] = 1, 2
    signs[np.cumsum(n)[n > 0] - 1] = 3
    texts = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pc.take(pa.array([",", "|", ";", ""]), pa.array(signs)), "")
    return pc.binary_join(lists(n, texts), "")


def _scored(batches: Iterator[pa.RecordBatch], keys: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each row's links; lists the links that are not among ``keys``."""
    keys, counts, best = pa.array(keys), np.append(counts, 0), np.append(best, False)
    for batch in batches:
        column = batch.column("links")
        a, b, n = column.flatten().flatten()
        n, row = n.to_numpy(), pc.list_parent_indices(column).to_numpy()
        place = pc.index_in(pa.array(_key(a, b)), value_set=keys).fill_null(-1).to_numpy()
        starts = borders(pc.list_value_length(column).to_numpy())
        sums = [np.diff(borders(x)[starts]) for x in (n, n * best[place], n * counts[place])]
        rest = np.flatnonzero(place < 0)
        others = lists(np.bincount(row[rest], minlength=len(batch)), column.flatten().take(pa.array(rest)))
        kept = [batch.column(c) for c in KEPT]
        yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), others], [*KEPT, "n_links", "n_best", "count_sum", "rest"])


def _key(a: pa.Array, b: pa.Array) -> np.ndarray:
    return (a.to_numpy().astype(np.int64) << 32) | b.to_numpy()


KEPT = ["id", "row", "n_a", "n_b", "n_groups", "groups_sha256"]


def score(aligned: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row that ``align`` gives.

    A link's count is the number of rows that have it.  ``n_best`` counts a row's links that no other link
    of the same id of A exceeds, and ``count_sum`` adds up the counts of all its links, repeats included.
    The ``most_sent`` most frequent links are looked up within the tasks, the others by a join.
    """
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rows = aligned.withColumn("groups_sha256", digest).withColumn("row", F.monotonically_increasing_id())
    # Written once, so that a row keeps its number and no text is encoded again.
    rows, _ = materialize(rows.select(*KEPT, "links"), "aligned-tokens")
    counts, _ = materialize(count_links(rows), "link-counts")
    frequent = counts.orderBy(F.desc("documents"), "a", "b").limit(most_sent).toArrow().combine_chunks()
    keys = _key(frequent["a"], frequent["b"])
    known = partial(_scored, keys=keys, counts=frequent["documents"].to_numpy(), best=frequent["best"].to_numpy())
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in KEPT)
    scored = rows.mapInArrow(
        known, f"{kinds}, n_links long, n_best long, count_sum long, rest array<struct<a:int,b:int,n:long>>"
    )
    scored, seen = materialize(scored, "scored-links", rest=F.sum(F.size("rest")))
    if seen["rest"]:
        more = (
            scored.select("row", F.inline("rest"))
            .join(counts, ["a", "b"])
            .groupBy("row")
            .agg(F.sum(F.col("n") * F.col("best").cast("int")).alias("best"), F.sum(F.col("n") * F.col("documents")).alias("counts"))
        )
        scored = scored.join(more, "row", "left").withColumns(
            {
                "n_best": F.col("n_best") + F.coalesce("best", F.lit(0)),
                "count_sum": F.col("count_sum") + F.coalesce("counts", F.lit(0)),
            }
        )
    return scored.select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies over all documents, and measure how usual each one's links are."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned = align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return score(aligned).withColumnRenamed("id", "doc_id")
