"""Token ids of a corpus in binary files that store each id in as few bits as the vocabulary needs.

A file holds documents one after the other:

* blocks of ``BLOCK`` ids (the last one may be shorter), each id in ``bits`` bits, lowest bit first;
* for each document its id (int64), whether it has one (a byte), and where it ends among the file's
  ids (int64);
* where each block begins in the file (int64);
* a footer of seven numbers (int64): bits, ids in a block, ids, documents, where the documents' list
  begins, where that of the blocks begins, and ``MARK``.

All numbers are little-endian.  A reader unpacks only the blocks that it needs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.llm.batches import borders, slices, spread
from tableshift.llm.vocabularies import encoder
from tableshift.session import materialize, new_work_dir

BLOCK = 8192
#: The last number of every file, and the footer's numbers.
MARK, FOOTER = int.from_bytes(b"packids1", "little"), 7
#: A task starts a new file beyond so many ids.
FILE_IDS = 1 << 28
#: Texts are encoded in slices of about this many bytes, and ids are read back in slices of so many.
SLICE_BYTES, SLICE_IDS = 4_000_000, 2_000_000
#: Documents that a reading task takes at once.
RANGE_DOCUMENTS = 50_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of each id, one after the other."""
    single = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(single, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    single = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    ids = np.zeros((count, 4), np.uint8)
    ids[:, : (bits + 7) // 8] = np.packbits(single, axis=1, bitorder="little")
    return ids.view("<u4")[:, 0]


class PackedWriter:
    """Writes one file to an open stream."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.left = np.empty(0, np.uint32)
        self.n_ids = self.n_documents = self.size = 0
        self.blocks: list[int] = []
        self.documents: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, names: np.ndarray, known: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Documents with their ids one after the other."""
        self.documents.append((names, known, self.n_ids + np.cumsum(sizes)))
        self.n_documents += len(names)
        self.n_ids += len(ids)
        ids = np.concatenate([self.left, ids])
        whole = len(ids) - len(ids) % BLOCK
        for at in range(0, whole, BLOCK):
            self._block(ids[at : at + BLOCK])
        self.left = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.size)
        self._write(pack(ids, self.bits))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        if len(self.left):
            self._block(self.left)
        documents = self.size
        for column, kind in enumerate(("<i8", "u1", "<i8")):
            for part in self.documents:
                self._write(part[column].astype(kind).tobytes())
        blocks = self.size
        self._write(np.array(self.blocks, "<i8").tobytes())
        footer = [self.bits, BLOCK, self.n_ids, self.n_documents, documents, blocks, MARK]
        self._write(np.array(footer, "<i8").tobytes())
        self.out.close()


class PackedFile:
    """Reads any stretch of ids and documents of a file, given as an open random-access source."""

    def __init__(self, source):
        self.source = source
        self.bits, self.block, self.n_ids, self.n_documents, self._documents, self._blocks, mark = self._numbers(
            source.size() - 8 * FOOTER, FOOTER
        ).tolist()
        if mark != MARK:
            raise ValueError("not a file of packed ids")

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self._read(at, 8 * count), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``."""
        if end <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        offsets = self._numbers(self._blocks + 8 * first, last - first + 1)
        # A whole block takes a whole number of bytes, so neighbours are read as one.
        held = min(self.n_ids, (last + 1) * self.block) - first * self.block
        data = self._read(int(offsets[0]), (held * self.bits + 7) // 8)
        return unpack(data, self.bits, held)[start - first * self.block : end - first * self.block]

    def documents(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of documents, whether they have one, and the borders of their token ids."""
        n, at = self.n_documents, self._documents
        names = self._numbers(at + 8 * start, end - start)
        known = np.frombuffer(self._read(at + 8 * n + start, end - start), np.uint8).astype(bool)
        before = max(start - 1, 0)
        ends = self._numbers(at + 9 * n + 8 * before, end - before)
        return names, known, ends if start else np.concatenate([[0], ends])


def _written(batches: Iterator[pa.RecordBatch], folder: str, vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encodes and writes documents in their order; gives each finished file."""
    store, root = FileSystem.from_uri(folder)
    coder = encoder(vocabulary)
    bits = max(coder.size - 1, end_id).bit_length()
    out, path, done = None, "", []

    def finish() -> None:
        out.close()
        done.append((path, TaskContext.get().partitionId(), len(done), out.n_documents, out.n_ids))

    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in slices(map(len, texts), SLICE_BYTES):
            if part.start == part.stop:
                continue
            if out is None:
                # A name of its own, so that a repeated task cannot meet an earlier one's file.
                name = f"{uuid.uuid4().hex}.ids"
                path, out = f"{folder}/{name}", PackedWriter(store.open_output_stream(f"{root}/{name}", compression=None), bits)
            ids, sizes = coder.encode(texts[part])
            ended = np.full(len(ids) + len(sizes), end_id, np.uint32)
            ended[spread(borders(sizes + 1)[:-1], sizes)] = ids
            names = batch.column(0)[part.start : part.stop]
            known = names.is_valid().to_numpy(zero_copy_only=False)
            out.add(names.fill_null(0).to_numpy(), known, sizes + 1, ended)
            if out.n_ids >= FILE_IDS:
                finish()
                out = None
    if out is not None:
        finish()
    kinds = {"path": pa.string(), "task": pa.int32(), "number": pa.int32(), "documents": pa.int64(), "ids": pa.int64()}
    columns = [pa.array([x[i] for x in done], kind) for i, kind in enumerate(kinds.values())]
    yield pa.RecordBatch.from_arrays(columns, list(kinds))


def write_ids(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes the texts into new files in the shared folder; lists the files as ``path, start, documents, ids``.

    Documents go in ascending order of their whole-number id over all files, each followed by ``end_id``;
    ``start`` counts the ids in the files before.  Null ids come first, and rows that share an id are
    ordered by their texts.  A null text counts as empty.  Other columns are ignored; an empty table
    gives no files.  Only files of finished tasks are listed, so a repeated task adds nothing.
    ``vocabulary`` is the path of a tokenizers file on every machine.
    """
    folder = new_work_dir(docs.sparkSession, "packed-ids")
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(
        docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text")
    )
    # The text's hash splits even an id that very many rows share.
    order = ["id", F.xxhash64("text")]
    files = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .mapInArrow(
            partial(_written, folder=folder, vocabulary=vocabulary, end_id=end_id),
            "path string, task int, number int, documents long, ids long",
        )
    )
    files, _ = materialize(files, "packed-ids-list")
    # One row for each file, so one task can add them up.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("ids").over(before), F.lit(0)).cast("long")
    return files.select("path", start.alias("start"), "documents", "ids")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, first, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, place = FileSystem.from_uri(path)
            with store.open_input_file(place) as source:
                file = PackedFile(source)
                names, known, limits = file.documents(first, last)
                sizes = np.diff(limits)
                for part in slices(sizes.tolist(), SLICE_IDS):
                    own = limits[part.start : part.stop + 1]
                    ids = file.ids(int(own[0]), int(own[-1]))
                    offsets = pa.array(4 * (own - own[0]), pa.int32()).buffers()[1]
                    tokens = pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, offsets, pa.py_buffer(ids.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names[part], pa.int64(), mask=~known[part]),
                            pa.array(start + own[:-1], pa.int64()),
                            pa.array(sizes[part], pa.int64()),
                            tokens,
                        ],
                        ["id", "start", "n_tokens", "tokens"],
                    )


def read_ids(files: DataFrame) -> DataFrame:
    """The documents of files listed as by ``write_ids``.

    Gives ``id``; ``start``, the number of token ids in all documents before; ``n_tokens``; and
    ``tokens``, the token ids as little-endian unsigned 32-bit numbers.  No files give no documents.
    """
    first = F.explode(F.expr(f"sequence(0L, documents - 1, {RANGE_DOCUMENTS}L)"))
    ranges = files.where("documents > 0").select("path", "start", "documents", first.alias("first"))
    ranges = ranges.select("path", "start", "first", F.least("documents", F.col("first") + RANGE_DOCUMENTS).alias("last"))
    # Ranges are few and heavy: deal them out evenly.
    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return ranges.repartition(tasks).mapInArrow(_read, "id long, start long, n_tokens long, tokens binary")


def pack_documents(spark: SparkSession, sf_dir: str, end_id: int = 1) -> DataFrame:
    """Write the token ids of every document to packed files, and check them as the files give them back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_ids(write_ids(docs, vocabulary, end_id)).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
