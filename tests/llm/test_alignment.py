import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tableshift.llm import alignment
from tableshift.llm.token_counts import byte_symbols

TEXTS = [
    None,
    "",
    " ",
    "Plain words, and some more words.",
    "Plain words, and some more words.",
    "two  blanks\n\n\tand a tab \n",
    "a literal ▁ mark",
    "日本語 🦜🦜 naïve don't \x00 é",
    "<|endoftext|> </s> <0x41>",
    "xkqz" * 50 + " words words words 12345678",
    "  é",
]


def plain_groups(a: list[bytes], b: list[bytes]) -> list[tuple[range, range]]:
    """Places of the tokens between two bytes at which a token of each list ends."""
    groups, i, j, first, at = [], 0, 0, (0, 0), (0, 0)
    while i < len(a) or j < len(b):
        if at[0] <= at[1]:
            at, i = (at[0] + len(a[i]), at[1]), i + 1
        else:
            at, j = (at[0], at[1] + len(b[j])), j + 1
        if at[0] == at[1]:
            groups.append((range(first[0], i), range(first[1], j)))
            first = i, j
    return groups


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def expected(files):
    """What each text of TEXTS should give, by walking along both token lists."""
    library, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    value = {c: i for i, c in enumerate(byte_symbols())}
    rows, counts = [], Counter()
    for text in TEXTS:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text or "")
        a_bytes = [bytes(value[c] for c in library.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a = b = a_bytes = b_bytes = []
        groups = plain_groups(a_bytes, b_bytes)
        found = [(a[i], b[j]) for x, y in groups for i in x for j in y]
        counts.update(set(found))
        shown = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        rows.append((len(a), len(b), len(groups), found, hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [
        (*x[:3], len(x[3]), sum(counts[p] == highest[p[0]] for p in x[3]), sum(counts[p] for p in x[3]), x[4]) for x in rows
    ]


@pytest.mark.parametrize("most_sent", [0, 7, 300_000])
def test_alignment_equals_walking_along_both_lists(spark, files, expected, most_sent):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    aligned = alignment.align(docs.repartition(3), *files)
    found = alignment.score(aligned, most_sent).collect()
    assert {r.id: tuple(r)[1:] for r in found} == dict(enumerate(expected))
    assert len(found) == len(TEXTS)
    # A text with a literal space mark, which one tokenizer takes for a blank, has no tokens.
    assert expected[6] == (0, 0, 0, 0, 0, 0, "") and expected[8][0] > 0


def test_slices_and_groups_of_any_size_give_the_same(files, expected, monkeypatch):
    rows = pa.record_batch([pa.array(range(len(TEXTS))), pa.array([(t or "").encode() for t in TEXTS])], ["id", "text"])
    for slice_bytes, large in ((1, 0), (100, 1), (10**6, 10**9)):
        monkeypatch.setattr(alignment, "SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(alignment, "LARGE", large)
        found = [r for b in alignment._aligned([rows], *files) for r in b.to_pylist()]
        assert [(r["n_a"], r["n_b"], r["n_groups"], sum(x["n"] for x in r["links"])) for r in found] == [x[:4] for x in expected]


def test_empty_table_gives_no_rows(spark, files):
    aligned = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.score(aligned).count() == 0
