import numpy as np
from pyspark.sql import functions as F

from tableshift.llm.neighbours import fit_tree, search


def exact(rows, queries, k):
    """The k best rows of each query by comparing all."""
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {}
    for q, v in rows:
        if q in queries:
            scores = matrix @ np.array(v, float)
            order = [i for i in np.lexsort((ids, -np.round(scores, 9))) if ids[i] != q][:k]
            found[q] = [int(ids[i]) for i in order]
    return found


def answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_recall_reaches_what_was_calibrated(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) / 2).astype("float32").tolist()) for i in range(4000)]
    rows += [(i, rows[7][1]) for i in range(5000, 5600)]  # a very common vector
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = answers(search(docs, F.col("vec_id") % 20 == 0, k=10))
    want = exact(rows, {i for i, _ in rows if i % 20 == 0}, 10)
    assert found.keys() == want.keys()
    hits = [len({*found[q]} & {*want[q]}) / 10 for q in want]
    assert np.mean(hits) >= 0.93
    assert all(found[q] == want[q] for q in range(5000, 5600, 20))


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0])]
    rows += [(6, [1.0, None]), (7, [inf, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (20, [-1.0, 0.5])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    found = search(docs, F.col("vec_id") % 20 == 0, k=3)
    assert answers(found) == {0: [2, 1, 20], 20: [0, 1, 2]}
    assert found.where("query_id = 0 and vec_id = 2").first().score == 2.0
    assert search(docs.limit(1), F.lit(True)).count() == 0
    assert search(docs.limit(0), F.lit(True)).count() == 0


def test_equal_vectors_make_one_leaf():
    assert fit_tree(np.ones((500, 4))).children == [[]]


def test_queries_in_small_leaves_get_all_their_rows(spark):
    # Many tight clusters of six: the ten nearest of a vector lie in several leaves.
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(150, 8)) * 9
    rows = [(i, (centres[i // 6] + draw.normal(size=8) / 100).tolist()) for i in range(900)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = answers(search(docs, F.col("vec_id") % 20 == 0, k=200, recall=0.01))
    assert len(found) == 45 and {len(v) for v in found.values()} == {200}
