"""From raw documents to encoded training text, in five stages.

``STAGES`` lists them by name; each takes the session, the documents that the stage before kept and
the folder of the input tables.  ``run`` applies them in order and writes what each one returns to
the shared folder, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm import mixing, near_duplicates, pieces, quality_rules, secret_scan
from tableshift.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the base check and the rules learned from the labelled ones."""
    rules = quality_rules.learn_from_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.judge(docs, rules).where("quality.kept").drop("quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; every document stays."""
    clean = secret_scan.redact(secret_scan.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that every source has its share of the words."""
    mixed = mixing.mix(docs, weights=[5, 2, 1], total=1.5, repeats=2)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))
    return mixed.select(*docs.columns, copies.alias("copy")).drop("copy")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with the bytes of the text that each covers."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, model).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
