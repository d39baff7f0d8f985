from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tableshift.llm.mixing import mix


def expected_targets(sizes, weights, total, repeats):
    """Shares by weight, capped one after another."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = total * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > repeats * sizes[s]}
        for s in over or free:
            target[s] = min(weight[s] * level, repeats * sizes[s])
        if not over:
            break
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("total", [0.4, 1.5, 2.0])
def test_taken_words_come_near_their_targets(spark, total):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{min(i % 11, 6)}") for i in range(6000)]
    rows += [(7000, None, "s1"), (7001, " \n", None), (7002, "one two", None), (None, "no id", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mix", F.lit(1))
    docs = docs.withColumn("plan", F.lit("kept"))
    found = mix(docs, [5, 2, 1], total, 2).cache()
    assert found.columns == ["doc_id", "text", "source", "plan", "mix"]
    assert found.count() == len(rows)
    sizes, taken, targets, most = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in found.collect():
        assert r.mix.size == len((r.text or "").split())
        assert 0 <= r.mix.copies <= 2
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        most[r.source] = max(most[r.source], r.mix.size)
        targets[r.source] = r.mix.target
    want = expected_targets(sizes, [5, 2, 1], total, 2)
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= most[s]
    again = {r.doc_id: r.mix.copies for r in mix(docs.repartition(7), [5, 2, 1], total, 2).collect()}
    assert again == {r.doc_id: r.mix.copies for r in found.collect()}


def test_longer_documents_are_likelier_to_be_drawn(spark):
    rows = [(i, "w " * (4 if i % 2 else 400), "s") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    share = {
        r["long"]: r["share"]
        for r in mix(docs, [1], 0.3, 1)
        .groupBy((F.col("mix.size") > 100).alias("long"))
        .agg(F.avg("mix.copies").alias("share"))
        .collect()
    }
    assert share[True] == pytest.approx(0.3, abs=0.03)
    assert share[False] == pytest.approx(0.3 * 4 / 10, abs=0.03)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "s")] * 5, "doc_id long, text string, source string")
    assert len({r.mix.copies for r in mix(docs, [1], 1.5, 2).collect()}) == 1
    assert mix(docs.limit(0), [1]).count() == 0
