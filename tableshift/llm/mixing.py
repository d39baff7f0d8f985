"""Mixing sources to target weights, in words, by Pareto order sampling.

Every source gets a share of the words by its weight, up to a number of repeats.  Within a
source each document is first taken whole as often as that is certain.  The rest of the target
is filled by a sample of fixed size in words with unequal chances: documents are ranked by the
odds of a random number divided by the odds of their own inclusion chance, and the front of
that order is taken.

Only one small table comes out of the sums: the chances per source and size class, and the rank
at which each source's order is cut.  Texts are scanned against it and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.llm.columns import unused, word_count
from tableshift.session import materialize

#: The order of a source is first summed over this many ranges of ranks; only the documents of
#: the range that holds the cut are then put in order.
RANGES = 4096


def filled(items: DataFrame, group: str, amount: str) -> DataFrame:
    """Adds ``share``: each group's ``amount`` split among its items by ``weight`` up to ``cap``.

    What a capped item cannot take goes to the others by weight; if all are capped, each takes
    its cap.  Items (``item`` names them) are few per group: sources, or size classes.
    """
    every = Window.partitionBy(group)
    order = every.orderBy(F.col("cap") / F.col("weight"), "item")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The amount per weight if exactly the items before this one are capped.
    level = (F.col(amount) - capped) / open_weight
    fits = F.when(level * F.col("weight") <= F.col("cap"), level)
    return (
        items.withColumn("level", fits)
        .withColumn("level", F.max("level").over(every))
        .withColumn("share", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap"))
        .drop("level")
    )


def _chances(classes: DataFrame, weights: list[float], total: float, repeats: int) -> DataFrame:
    """Targets per source, and per size class the certain copies and the chance of one more."""
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum(F.col("words").cast("double")).alias("cap")
    )
    # The list of sources is short, so one task can number it.
    turn = Window.partitionBy("all").orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sources.withColumn("all", F.lit(0))
        .withColumn("item", F.row_number().over(turn))
        .withColumn("weight", cycle[(F.col("item") - 1) % len(weights)])
        .withColumn("amount", F.sum("cap").over(Window.partitionBy("all")) * total)
        .withColumn("cap", F.col("cap") * repeats)
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("share") / F.col("source_size"))).otherwise(0)
    targets = filled(sources, "all", "amount").select(
        F.col("source").alias("_source"),
        "source_size",
        F.col("share").alias("target"),
        F.least(whole, F.lit(repeats)).cast("int").alias("whole"),
    )
    items = (
        classes.join(targets, classes["source"].eqNullSafe(targets["_source"]))
        .drop("_source")
        .withColumn("amount", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("item", F.col("class"))
        .withColumn("cap", F.col("words").cast("double"))
        # Longer documents are likelier to be drawn, in proportion to their size class.
        .withColumn("weight", F.greatest("cap", F.lit(1e-9)) * (F.col("class") + 1))
    )
    inclusion = F.when(F.col("cap") > 0, F.col("share") / F.col("cap")).otherwise(0.0)
    certain = inclusion >= 1 - 1e-9
    return filled(items, "source", "amount").select(
        "source",
        "class",
        "source_size",
        "target",
        (F.col("whole") + certain.cast("int")).alias("certain"),
        F.when(certain, 0.0).otherwise(inclusion).alias("inclusion"),
        F.sum(F.when(certain, 0.0).otherwise(F.col("share"))).over(Window.partitionBy("source")).alias("rest"),
    )


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the last (rank, chance) that the sample takes: ``source``, ``cut``."""
    slot = F.floor(F.col("rank") * RANGES).cast("int")
    ranked = ranked.where("inclusion > 0").withColumn("slot", F.least(slot, F.lit(RANGES - 1)))
    ranges = ranked.groupBy("source", "slot").agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest"), F.max(F.struct("rank", "chance")).alias("last")
    )
    order = Window.partitionBy("source").orderBy("slot")
    ranges = ranges.withColumn("upto", F.sum("words").over(order)).withColumn("before", F.col("upto") - F.col("words"))
    full = ranges.where("upto <= rest").select("source", F.col("last").alias("cut"))
    border = ranges.where("upto > rest and before < rest").select(
        F.col("source").alias("_source"), F.col("slot").alias("_slot"), "before"
    )
    here = ranked["source"].eqNullSafe(border["_source"]) & (ranked["slot"] == border["_slot"])
    inside = Window.partitionBy("source").orderBy("rank", "chance")
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    part = (
        ranked.join(border, here)
        .withColumn("middle", middle)
        # The document on the border is taken if that brings the sum nearer to the target.
        .where("middle <= rest")
        .select("source", F.struct("rank", "chance").alias("cut"))
    )
    return full.unionByName(part).groupBy("source").agg(F.max("cut").alias("cut"))


def mix(
    docs: DataFrame,
    weights: list[float],
    total: float = 1.5,
    repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """All rows of ``docs`` with ``mix``, a struct that says how often the mix takes each.

    ``mix`` (in place of any column of that name) holds ``size`` (words), ``source_size``,
    ``target`` (words wanted from the row's source) and ``copies``.  The sources in code-point
    order, null last as a source of its own, take the ``weights`` in turn and share ``total``
    times all words; no source gives more than ``repeats`` times its words and no row more than
    ``repeats`` copies.  The random numbers come from ``seed``, id and text, so reruns agree;
    rows equal in both are taken or left together.  Null and blank texts have size 0 and fill no
    target.  An empty table gives no rows.
    """
    size = word_count(docs[text_col])
    size_class = _size_class(size)
    # A number in (0, 1) from 52 bits of a hash.
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]), 12)
    chance = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
    sized, _ = materialize(
        docs.select(docs[source_col].alias("source"), size.alias("size"), chance.alias("chance")).withColumn(
            "class", _size_class(F.col("size"))
        ),
        "mix-sizes",
    )
    classes = sized.groupBy("source", "class").agg(F.sum("size").alias("words"))
    chances, _ = materialize(_chances(classes, weights, total, repeats), "mix-chances")
    of_class = chances.withColumnsRenamed({"source": "_source", "class": "_class"})
    rank = _rank(F.col("chance"), F.col("inclusion"))
    ranked = (
        sized.join(of_class, sized["source"].eqNullSafe(of_class["_source"]) & (sized["class"] == of_class["_class"]))
        .withColumn("rank", rank)
        .select("source", "size", "chance", "rank", "inclusion", "rest")
    )
    cuts = _cuts(ranked).withColumnRenamed("source", "_source")
    plan = chances.join(cuts, chances["source"].eqNullSafe(cuts["_source"]), "left").drop("_source")
    plan, _ = materialize(plan, "mix-plan")

    own = unused(docs, "plan")
    plan = plan.select(F.struct(*plan.columns).alias(own))
    here = docs[source_col].eqNullSafe(plan[own]["source"]) & (size_class == plan[own]["class"])
    of = F.col(own)
    drawn = (of["inclusion"] > 0) & (
        F.struct(_rank(chance, of["inclusion"]).alias("rank"), chance.alias("chance")) <= of["cut"]
    )
    taken = F.struct(
        size.alias("size"),
        of["source_size"].alias("source_size"),
        of["target"].alias("target"),
        (of["certain"] + F.coalesce(drawn, F.lit(False)).cast("int")).alias("copies"),
    )
    kept = [docs[c] for c in docs.columns if c != "mix"]
    return docs.join(plan, here).select(*kept, taken.alias("mix"))


def _size_class(size: Column) -> Column:
    """0 for no words, 1 for one, 2 for two or three, and so on by powers of two."""
    return F.when(size > 0, F.floor(F.log2(size.cast("double"))) + 1).otherwise(0).cast("int")


def _rank(chance: Column, inclusion: Column) -> Column:
    """A document's place in the Pareto order, as a number in (0, 1): the smallest come first."""
    odds = chance / (1 - chance) * (1 - inclusion) / inclusion
    return F.when(inclusion > 0, odds / (1 + odds))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    mixed = F.col("mix")
    return mix(docs, weights=[5, 2, 1], total=1.5, repeats=2).select(
        "doc_id",
        mixed["size"].alias("size"),
        mixed["source_size"].alias("source_size"),
        mixed["target"].alias("target"),
        (mixed["size"] * mixed["copies"]).alias("taken"),
    )
