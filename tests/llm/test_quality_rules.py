import random
import re

import pytest
from pyspark.sql import functions as F

from tableshift.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The same counts in plain Python."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_counts_equal_plain_python(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a b c d e f g h", "a " * 9, "é|x y\n\né|x y\r\n#"]
    texts += [
        "".join(draw.choice(["a ", "b ", "C\n", "d\t", "\n"]) for _ in range(draw.choice([12, 40, 90])))
        for _ in range(60)
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in rows.select("text", rules.measures(F.col("text")).alias("m")).collect():
        assert r.m.asDict() == counted(r.text), r.text


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: bad ones have many symbols, or are in capitals and long."""
    draw = random.Random(3)
    rows = []
    for i in range(1500):
        kind = i % 5
        words = [f"word{draw.randrange(9999)}" for _ in range(draw.randrange(25, 200))]
        if kind == 0:
            words = [f"{w}##" if draw.random() < 0.8 else w for w in words]
        if kind == 1:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), int(kind > 1), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, counts string")


def test_rules_hold_on_documents_not_learned_from(spark, labelled):
    known = labelled.where("doc_id % 4 > 0").select("doc_id", "quality")
    found = rules.learn_from_documents(labelled, known)
    assert 1 <= len(found.rules) <= 8
    assert "bad if " in str(found)
    judged = rules.judge(labelled, found)
    assert judged.columns == labelled.columns
    judged = judged.join(labelled.select("doc_id", F.col("quality").alias("truth")), "doc_id").where("doc_id % 4 = 0")
    right = judged.where("quality.kept = (truth = 1)").count()
    assert right >= 0.95 * judged.count()


def test_odd_rows_and_no_labels(spark, labelled):
    none = rules.learn_from_documents(labelled, labelled.limit(0).select("doc_id", "quality"))
    assert none.rules == []
    texts = [None, "", "few words", "one two three four five six seven eight nine " * 4, " ".join(map(str, range(30)))]
    rows = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    kept = [r.quality.kept for r in rules.judge(rows, none).orderBy("doc_id").collect()]
    assert kept == [False, False, False, False, True] * 2
    assert rules.judge(rows.limit(0), none).count() == 0
