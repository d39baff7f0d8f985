import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tableshift.llm import pieces

TEXTS = [
    None,
    "",
    " ",
    "  two  blanks ",
    "Plain words.\nAnd a line\tmore",
    "naïve café ▁ mark ▁▁x",
    "日本語 🦜🦜 \u0000 é  end",
    "x" * 5000 + " " * 300 + "é" * 700,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_spans_and_texts_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(
        [(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string"
    )
    found = {r.id: r for r in pieces.decode(pieces.encode(docs, model), model).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row, text = found[i], text or ""
        assert row.pieces == library.encode(text)
        assert row.decoded == library.decode(row.pieces)
        assert len(row.offsets) == len(row.pieces) + 1
        spans = library.encode(text, return_type="proto").pieces
        raw = text.encode()
        for p, start, end in zip(spans, row.offsets, row.offsets[1:], strict=False):
            assert p.surface.encode() == raw[start:end]
    digest = pieces.digests(pieces.decode(pieces.encode(docs, model), model)).where("doc_id = 4").first()
    ids = library.encode(TEXTS[4])
    assert digest.n_tokens == len(ids)
    assert digest.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert digest.decoded_sha256 == hashlib.sha256(TEXTS[4].encode()).hexdigest()


def test_empty_table_gives_no_rows(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(docs, model), model).count() == 0


def test_many_rows_decode_to_their_own_texts(spark, model):
    texts = [None if i % 7 == 0 else "" if i % 5 == 0 else f"row {i}" for i in range(1300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encoded = pieces.encode(docs, model).selectExpr("id", "if(id % 7 = 0, null, pieces) as pieces")
    found = {r.id: r.decoded for r in pieces.decode(encoded, model).collect()}
    assert found == {i: t or "" for i, t in enumerate(texts)}


def _units(keys: dict[bytes, int]) -> np.ndarray:
    """A small double-array trie over the keys, each placed where no other one stands."""
    trie: dict = {}
    for key, value in keys.items():
        node = trie
        for b in key:
            node = node.setdefault(b, {})
        node[0] = value
    units, used = np.zeros(1 << 16, np.uint32), {0}

    def place(node: dict, at: int) -> None:
        base = next(o for o in range(256, 1 << 16, 256) if all((at ^ o ^ b) not in used for b in node))
        used.update(at ^ base ^ b for b in node)
        units[at] |= (base << 10 if base < 1 << 21 else 0) | (0x100 if 0 in node else 0)
        for b, child in node.items():
            if b == 0:
                units[at ^ base] = child | 0x80000000
            else:
                units[at ^ base ^ b] |= b
                place(child, at ^ base ^ b)

    place(trie, 0)
    return units


def test_longest_mapped_prefix_is_replaced_and_traced_to_its_source():
    units = _units({b"ab": 0, b"abc": 2, "é".encode(): 5})
    blob = np.uint32(units.nbytes).tobytes() + units.tobytes() + b"x\0yz\0e\0"
    spec = ModelProto().normalizer_spec
    spec.precompiled_charsmap, spec.add_dummy_prefix = blob, True
    spec.remove_extra_whitespaces = True
    text, source = pieces.Normaliser(spec)("  ab  abcd aé ".encode())
    assert text == b" x yzd ae"
    assert source.tolist() == [2, 2, 4, 6, 6, 9, 10, 11, 12, 14]
