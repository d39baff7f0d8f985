import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableshift.llm import word_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying each period at each place."""
    n, found = len(words), set()
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.add((start, len(run), period))
            start = end - period + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


# Texts of few different words, in which passages repeat.
PARTS = st.tuples(st.lists(st.integers(0, 3), max_size=7), st.integers(1, 9))
TEXTS = st.lists(st.lists(PARTS, max_size=5).map(lambda x: [w for part, n in x for w in part * n]), max_size=4)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_runs_equal_those_found_by_trying_all_periods(texts):
    text = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    runs = word_runs.runs_of(np.array([w for x in texts for w in x], np.int64), text)
    starts = np.cumsum([0] + [len(x) for x in texts])
    want = [(s + at, s + at + length, p) for at, x in zip(starts, texts) for s, length, p in plain_runs(x)]
    assert list(zip(*(x.tolist() for x in runs), strict=True)) == want


@pytest.fixture(scope="module")
def texts():
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return [
        None,
        "",
        " \t\n",
        "one word",
        "la " * 6,
        "la " * 5,
        "start " + "to be or not " * 4 + "to be that  is\nthe question",
        "é x ü\x0b" * 9,  # a no-break space does not part words
        "no no no no no no yes " * 5,
        fibonacci[-1],
        "no no no no no no yes " * 5,
    ]


def test_each_text_gets_its_runs_and_collapses_to_one_period(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = word_runs.find_runs(docs.coalesce(1))
    rows = {r.doc_id: r for r in word_runs.summarise(found).collect()}
    lists = {r.id: r for r in found.collect()}
    assert len(rows) == len(lists) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in lists[i].runs] == runs
        assert lists[i].collapsed == collapsed(words, runs)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        row = rows[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_a_very_long_run_is_found_whole():
    words = np.tile(np.arange(70_000), 5)
    runs = word_runs.runs_of(words, np.zeros(len(words), int))
    assert [x.tolist() for x in runs] == [[0], [350_000], [70_000]]
    runs = word_runs.runs_of(np.zeros(1_000_000, int), np.zeros(1_000_000, int))
    assert [x.tolist() for x in runs] == [[0], [1_000_000], [1]]


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_runs.find_runs(docs).count() == 0
    assert word_runs.find_runs(docs, collapse=False).columns == ["id", "runs"]
