import random

import numpy as np
import pytest

from tableshift.llm import near_duplicates as near
from tableshift.llm.sketches import sketch


def shingle_set(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def components(rows):
    """Smallest reachable id by comparing every pair."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    label = {i: i for i, _ in sets}
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {x: low if y == high else y for x, y in label.items()}
    return {i: (len(s), label[i]) for i, s in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edits of several sizes, short, blank and null ones."""
    draw = random.Random(11)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three four five", "one two three four five"]
    for _ in range(40):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(6, 160))]
        texts.append(" ".join(base))
        for _ in range(draw.randrange(7)):
            edited = [f"x{draw.randrange(99)}" if draw.random() < 0.02 else w for w in base]
            texts.append(draw.choice([" ", "\t"]).join(edited))
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("part", [None, 3])
def test_components_equal_comparing_all_pairs(spark, rows, monkeypatch, part):
    if part:  # as if every bucket and group were very large
        monkeypatch.setattr(near, "PART_TEXTS", part)
        monkeypatch.setattr(near, "PART_SHINGLES", 200)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bands string")
    found = {r.id: (r.n_shingles, r.component_id) for r in near.find_components(docs).collect()}
    assert found == components(rows)


def test_one_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text, 1), (3, text + " more", 1), (3, text + " more", 1), (None, text, 1), (9, "other", 1), (7, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    kept = near.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3, 7, 9]
    assert near.drop_duplicates(docs.limit(0)).count() == 0


def test_equal_coordinates_follow_similarity():
    draw = np.random.default_rng(2)
    for size in (1, 3, 40, 5000):
        for similarity in (0.3, 0.75, 1.0):
            shared = round(size * similarity)
            rest = (size - shared + 1) // 2
            errors = []
            for _ in range(30):
                x = draw.integers(0, 2**63, shared + 2 * rest).astype(np.uint64)
                a, b = x[: shared + rest], np.concatenate([x[:shared], x[shared + rest :]])
                if len(a) and len(b):
                    errors.append((sketch(a, 240) == sketch(b, 240)).mean() - shared / len(x))
            assert abs(np.mean(errors)) < 0.02
            assert np.std(errors) < 0.035
