import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableshift.llm.merging import count_merged
from tableshift.llm.token_counts import count_tokens, counter


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark, vocabulary):
    texts = [
        None,
        "",
        "  ",
        "It's THE end, isn't it? 12345",
        "ΟΔΟΣ İstanbul é ﬁ 日本語 🦜",
        "a<|endoftext|>b <|startoftext|><|endoftext",
        "x1" * 9000,
        "y" * 30000,
        "twice",
        "twice",
    ]
    docs = spark.createDataFrame(
        [(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int"
    )
    library = Tokenizer.from_file(vocabulary)
    rows = {r.id: r for r in count_tokens(docs, vocabulary).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), text
        assert rows[i].n_bytes == len((text or "").encode())
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_any_text_counts_as_in_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if not hasattr(test_any_text_counts_as_in_the_library, "library"):
        test_any_text_counts_as_in_the_library.library = Tokenizer.from_file(path)
    library = test_any_text_counts_as_in_the_library.library
    assert counter(path)(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_lowest_rank_merges_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2}
    assert count_merged(list("abc"), ranks) == 1
    assert count_merged(list("abcab"), ranks) == 2
    assert count_merged([], ranks) == 0
