"""SentencePiece encoding that keeps where every piece came from, and decoding.

A text is first normalised through the model's compiled character map: at each position the
longest mapped prefix is replaced, everything else is kept, and each byte of the result
remembers the source byte it stands for.  The normalised text is then segmented, and the
piece borders are carried back through that record, so piece ``i`` covers the source bytes
``[offsets[i], offsets[i + 1])`` of the UTF-8 text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Texts are encoded in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000


class CharacterMap:
    """A model's compiled character map: a double-array trie of source prefixes, and their targets.

    The blob holds the trie's size in bytes (little-endian uint32), the trie's units, and the
    targets as zero-terminated UTF-8 strings that the trie's values point into.
    """

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.targets = blob[4 + size :]

    def _child(self, node: int, byte: int) -> int | None:
        """The node below ``node`` for a byte, or None."""
        unit = self.units[node]
        at = node ^ ((unit >> 10) << ((unit & 0x200) >> 6)) ^ byte
        return at if self.units[at] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and target of the longest mapped prefix of ``text[at:]``, or None."""
        found, node = None, 0
        for end in range(at, len(text)):
            node = self._child(node, text[end])
            if node is None:
                break
            unit = self.units[node]
            if unit & 0x100:
                value = self.units[node ^ ((unit >> 10) << ((unit & 0x200) >> 6))] & 0x7FFFFFFF
                found = end + 1 - at, self.targets[value : self.targets.index(0, value)]
        return found

    def starts(self) -> set[int]:
        """The bytes that some mapped prefix begins with."""
        return {b for b in range(1, 256) if self._child(0, b) is not None} if self.units else set()


class Normaliser:
    """Normalises texts as a model asks for, with the source byte of every resulting byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.mapped = np.zeros(256, bool)
        self.mapped[list(self.map.starts())] = True
        self.trim = spec.remove_extra_whitespaces
        self.prefix = spec.add_dummy_prefix

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and their source positions with the end position last."""
        raw = np.frombuffer(text, np.uint8)
        source = np.arange(len(raw) + 1)
        if self.mapped[raw].any():
            text, source = self._mapped(text, raw)
            raw = np.frombuffer(text, np.uint8)
        if self.trim:
            kept = raw != 0x20
            kept[1:] |= raw[:-1] != 0x20
            if len(raw):
                kept[0] = raw[0] != 0x20
            last = np.flatnonzero(raw != 0x20)
            kept[last[-1] + 1 if len(last) else 0 :] = False
            end = source[last[-1] + 1] if len(last) else source[-1]
            raw, source = raw[kept], np.append(source[:-1][kept], end)
        if self.prefix and len(raw):
            raw, source = np.insert(raw, 0, 0x20), np.insert(source, 0, source[0])
        return raw.tobytes(), source

    def _mapped(self, text: bytes, raw: np.ndarray) -> tuple[bytes, np.ndarray]:
        parts, sources, done = [], [], 0
        for at in np.flatnonzero(self.mapped[raw]).tolist():
            if at < done or not (hit := self.map.longest(text, at)):
                continue
            length, target = hit
            parts += [text[done:at], target]
            sources += [np.arange(done, at), np.full(len(target), at)]
            done = at + length
        parts.append(text[done:])
        sources.append(np.arange(done, len(text) + 1))
        return b"".join(parts), np.concatenate(sources)


class Encoder:
    """Encodes and decodes texts with one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as f:
            blob = f.read()
        model = ModelProto.FromString(blob)
        self.normalise = Normaliser(model.normalizer_spec)
        self.decoder = SentencePieceProcessor(model_proto=blob)
        # The segmenter gets text that is normalised already and must not change it again.
        spec = model.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        # A piece's bytes in the normalised text, where a space is one byte.  A raw byte piece
        # counts as none and an unknown piece is measured by its surface.
        kinds = ModelProto.SentencePiece.Type
        self.width = np.array([len(p.piece.replace(SPACE, " ").encode()) for p in model.pieces])
        self.byte = np.full(len(model.pieces), -1)
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte[i] = int(p.piece[3:5], 16)
        self.unknown = [i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN]

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and source offsets (one more than ids) of each text."""
        normal = [self.normalise(t) for t in texts]
        found = self.segmenter.encode([t for t, _ in normal], num_threads=1, return_type="numpy")
        return [
            (ids, self._offsets(ids, text, source))
            for ids, (text, source) in zip(found, normal, strict=True)
        ]

    def _offsets(self, ids: np.ndarray, text: bytes, source: np.ndarray) -> np.ndarray:
        if any((ids == u).any() for u in self.unknown) or SPACE.encode() in text:
            # Rare: unknown pieces have any width, and a literal space mark is three bytes long.
            found = self.segmenter.encode(text, return_type="proto").pieces
            ends = np.cumsum([len(p.surface.encode()) for p in found], dtype=np.int64)
        else:
            width, byte = self.width[ids], self.byte[ids]
            if (raw := byte >= 0).any():
                # The last byte piece of a character stands for all of it, the others for nothing.
                width[raw] = 0
                lead = np.flatnonzero(raw & ((byte < 0x80) | (byte >= 0xC0)))
                size = 1 + (byte[lead] >= 0xC0) + (byte[lead] >= 0xE0) + (byte[lead] >= 0xF0)
                width[lead + size - 1] = size
            ends = np.cumsum(width)
        return source[np.append(0, ends)].astype(np.int32)


#: One per model file and Python process.
encoder = lru_cache(maxsize=4)(Encoder)


def _slices(texts: list[bytes]) -> Iterator[slice]:
    """Consecutive slices of about SLICE_BYTES each."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > SLICE_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    yield slice(start, len(texts))


def _encoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    coder = encoder(model)
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1).to_pylist()
        for part in _slices(texts):
            found = coder.encode(texts[part])
            n = np.cumsum([0] + [len(ids) for ids, _ in found])
            none = np.empty(0, np.int32)
            ids = pa.array(np.concatenate([none] + [ids for ids, _ in found]))
            offsets = pa.array(np.concatenate([none] + [at for _, at in found]))
            yield pa.RecordBatch.from_arrays(
                [
                    keys[part.start : part.stop],
                    pa.ListArray.from_arrays(pa.array(n, pa.int32()), ids),
                    pa.ListArray.from_arrays(pa.array(n + np.arange(len(n)), pa.int32()), offsets),
                ],
                ["id", "pieces", "offsets"],
            )


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's text as SentencePiece ids, with the source bytes that every piece covers.

    Returns ``id``, ``pieces array<int>`` and ``offsets array<int>``: piece ``i`` covers the
    text's UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``.  No begin or end ids are
    added.  Rows are encoded on their own: repeated rows give repeated results, other columns
    are ignored whatever their names, and an empty table gives no rows.  A null text counts as
    empty and has no pieces; a null id stays null.  ``model`` is the path of the model file on
    every machine.
    """
    rows = docs.select(
        docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_encoded, model=model), f"id {kind}, pieces array<int>, offsets array<int>"
    )


def _decoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    coder = encoder(model).decoder
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            pieces = part.column("pieces")
            ids, borders = pieces.values.to_numpy(), pieces.offsets.to_numpy()
            # As slices of one array: lists of numbers take longer to make than to decode.
            texts = coder.decode(np.split(ids[: borders[-1]], borders[:-1])[1:], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"]
            )


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (any table with a column ``pieces array<int>``) with the text of those pieces.

    The text is added as column ``decoded``, in place of one of that name.  Null pieces count
    as none and give an empty text.
    """
    rows = encoded.drop("decoded")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(partial(_decoded, model=model), f"{kinds}, decoded string")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # The digests need no offsets, so these are not passed through the decoder.
    return digests(decode(encode(docs, model).select("id", "pieces"), model))


def digests(decoded: DataFrame) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the decoded text."""
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces").cast("array<string>"), ",").cast("binary"), 256).alias(
            "ids_sha256"
        ),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
