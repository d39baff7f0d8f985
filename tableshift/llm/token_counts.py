"""Token counts by byte-pair merging, without making the tokens.

A word's count is its initial symbols minus the merges that its pairs allow; no identifier is
looked up or kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.merging import count_merged

#: Counts of this many words are remembered in a Python process, then forgotten together.
REMEMBERED_WORDS = 400_000
#: Longer words are counted afresh each time.
REMEMBERED_LENGTH = 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordCounts(dict):
    """Tokens per lower-cased word, counted when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int], vocabulary: set[str], suffix: str):
        self.ranks, self.vocabulary, self.suffix = ranks, vocabulary, suffix
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.suffix
        known = self.vocabulary
        n = count_merged([s for s in symbols if s in known], self.ranks)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


class Counter:
    """Counts the tokens of texts for a vocabulary file of lower-cased words with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        model = spec["model"]
        if (
            steps != ["NFC", "Replace", "Lowercase"]
            or [x["type"] for x in splits] != ["Split", "ByteLevel"]
            or (splits[0]["behavior"], splits[0]["invert"]) != ("Removed", True)
            or model["type"] != "BPE"
        ):
            raise ValueError(f"{path} is not a byte-level vocabulary of lower-cased words")
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.counts = WordCounts(ranks, set(model["vocab"]), model["end_of_word_suffix"] or "")
        marks = [regex.escape(x["content"]) for x in spec["added_tokens"]]
        self.marks = regex.compile("|".join(marks)) if marks else None

    def __call__(self, text: str) -> int:
        marks = 0
        parts = [text]
        if self.marks and "<" in text:
            parts = self.marks.split(text)
            marks = len(parts) - 1
        count = self.counts.__getitem__
        # A capital sigma is lowered by itself here, whatever stands around it.
        return marks + sum(
            sum(map(count, self.words.findall(normalize("NFC", p).replace("Σ", "σ").lower())))
            for p in parts
        )


#: One per vocabulary file and Python process.
counter = lru_cache(maxsize=4)(Counter)


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    count = counter(vocabulary)
    for batch in batches:
        found = [count(x.as_py()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(found, pa.int64())],
            ["id", "n_bytes", "n_tokens"],
        )


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    Strings of special tokens inside a text count as one token each; none is added.  Rows are
    counted on their own: repeated rows give repeated results, other columns are ignored
    whatever their names, and an empty table gives no rows.  A null text counts as empty, with
    no tokens; a null id stays null.  ``vocabulary`` is the path of the vocabulary file on every
    machine.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_counted, vocabulary=vocabulary), f"id {kind}, n_bytes long, n_tokens long"
    )


def count_document_tokens(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(docs, vocabulary).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
