import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_takes_effect_and_keeps_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = corpus_pipeline.materialize(stage(spark, docs, sf001), "test")[0]
        assert path.columns == columns, name
        docs = path
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] != counts[4]
    assert docs.where("text rlike 'token = \"?[0-9a-f]{40}'").count() == 0
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.columns == ["doc_id", "pieces", "offsets"]
    assert last.count() == counts[-1]
