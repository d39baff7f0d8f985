"""Quality filtering with a decision list learned from labelled documents.

Documents are described by counts over their whole text.  Sequential covering then learns which
ranges of these statistics mark bad documents: a rule grows by the threshold that gains most on
one part of the labelled documents, loses the thresholds that do not hold up on the other part,
and the documents that it covers are set aside before the next rule grows.  The result is an
ordered list of readable conditions, applied as one Spark conditional expression.

Spark does all counting: a growing step is one grouped count over the labelled statistics, and
only these counts reach the driver.
"""

from __future__ import annotations

from itertools import pairwise
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.columns import WHITE_SPACE, once, unused, word_list
from tableshift.session import materialize

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in the windows that count as repeated passages.
WINDOW = 8
#: Thresholds tried for each statistic, at equal shares of the labelled documents.
STEPS = 24


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window which the text holds twice or more, each counted once."""

    def windows(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - WINDOW, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
        )

    def starts(ordered: Column) -> Column:
        """Where the windows with an equal neighbour in hash order start."""

        def start(x: Column, i: Column) -> Column:
            beside = [F.get(ordered, i + k)["hash"].eqNullSafe(x["hash"]) for k in (-1, 1)]
            return F.when(beside[0] | beside[1], x["start"])

        found = F.transform(ordered, start)
        return F.sort_array(F.filter(found, lambda start: start.isNotNull()))

    def covered(all_windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(all_windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        )
        return F.aggregate(
            once(ordered, starts),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda seen, start: F.struct(
                (start + WINDOW).alias("end"),
                (seen["words"] + F.least(F.lit(WINDOW), start + WINDOW - seen["end"])).alias("words"),
            ),
            lambda seen: seen["words"],
        )

    def counted(all_windows: Column) -> Column:
        # Most texts repeat nothing and need no ordering.
        repeats = F.size(F.array_distinct(all_windows)) < F.size(all_windows)
        return F.when(repeats, covered(all_windows)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, once(once(hashes, windows), counted)).otherwise(0)


def measures(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs; all are 0 for a null or blank text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals`` (A to Z),
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``
    (in passages of eight words that occur twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    of_words = once(
        word_list(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))
    )
    of_lines = once(
        lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))
    )
    counts = {
        "n_words": of_words["n"],
        "word_chars": F.length(_without(text, WHITE_SPACE)),
        "n_symbols": F.length(text) - F.length(_without(text, SYMBOLS)),
        "n_capitals": F.length(text) - F.length(_without(text, CAPITALS)),
        "n_lines": of_lines["n"],
        "n_dup_lines": of_lines["n"] - of_lines["different"],
        "n_repeat_words": of_words["repeated"],
    }
    return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])


def statistics(counts: Column) -> dict[str, Column]:
    """What the rules' thresholds apply to, as doubles, from the struct of :func:`measures`."""

    def share(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "word length": share("word_chars", "n_words"),
        "symbols per word": share("n_symbols", "n_words"),
        "share of capitals": share("n_capitals", "word_chars"),
        "words per line": share("n_words", "n_lines"),
        "share of repeated lines": share("n_dup_lines", "n_lines"),
        "share of repeated words": share("n_repeat_words", "n_words"),
    }


class Condition(NamedTuple):
    """A threshold on one statistic."""

    statistic: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:g}"

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.statistic]
        return value > self.value if self.above else value <= self.value


class DecisionList(NamedTuple):
    """Rules in the order in which they were learned; a document that meets one is bad."""

    rules: list[list[Condition]]

    def keeps(self, counts: Column) -> Column:
        """True for documents that no rule rejects, from the struct of :func:`measures`."""
        values, verdict = statistics(counts), F.lit(True)
        for rule in reversed(self.rules):
            verdict = F.when(_all(rule, values), False).otherwise(verdict)
        return verdict

    def __str__(self) -> str:
        return "\n".join(["bad if " + " and ".join(map(str, r)) for r in self.rules] + ["else good"])


def _all(rule: list[Condition], values: dict[str, Column]) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.holds(values)
    return met


def _gain(bad: int, n: int, all_bad: int, all_n: int) -> float:
    """FOIL's information gain of a condition that keeps ``bad`` of ``n`` rows."""
    return bad * (log2(bad / n) - log2(all_bad / all_n)) if bad else 0.0


def _grown(rows: DataFrame, names: list[str], cuts: list[list[float]], least: int, most: int):
    """Conditions added one by one, each the one with the largest gain; () if none gains."""
    rule: list[Condition] = []
    values = {name: F.col("values")[i] for i, name in enumerate(names)}
    while len(rule) < most:
        # How many rows, and how many bad ones, lie between two thresholds of each statistic.
        slots = rows.where(_all(rule, values)).select("bad", F.posexplode("slots").alias("of", "slot"))
        counted = slots.groupBy("of", "slot").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).collect()
        table = {(r.of, r.slot): (r.n, r.bad) for r in counted}
        all_n, all_bad = (sum(x[k] for (of, _), x in table.items() if of == 0) for k in (0, 1))
        best, found = 0.0, None
        for of, values_of in enumerate(cuts):
            n = bad = 0
            for slot, cut in enumerate(values_of):
                n, bad = (a + b for a, b in zip((n, bad), table.get((of, slot), (0, 0)), strict=True))
                for above, m, b in ((False, n, bad), (True, all_n - n, all_bad - bad)):
                    if b >= least and (gain := _gain(b, m, all_bad, all_n)) > best + 1e-9:
                        best, found = gain, Condition(names[of], above, cut)
        if not found:
            break
        rule.append(found)
    return rule


def learn(
    labelled: DataFrame,
    counts_col: str,
    bad_col: str,
    most_rules: int = 8,
    most_conditions: int = 3,
    least_precision: float = 0.95,
    least_rows: int = 5,
) -> DecisionList:
    """Learns the rules that mark bad documents from counts and a boolean label per row.

    A rule stays if at least ``least_precision`` of the rows that it covers in the part kept for
    pruning are bad, and at least ``least_rows`` are.  Rows with a null label are left out; without
    bad rows the list is empty and keeps everything.
    """
    values = statistics(F.col(counts_col))
    names = list(values)
    rows = labelled.where(F.col(bad_col).isNotNull()).select(
        F.col(bad_col).cast("int").alias("bad"), F.array(*values.values()).alias("values")
    )
    rows = rows.withColumn("pruning", F.pmod(F.xxhash64(F.col("values")), F.lit(3)) == 0)
    rows, _ = materialize(rows, "labelled")
    quantiles = [i / STEPS for i in range(STEPS + 1)]
    marks = rows.agg(
        *[F.percentile_approx(F.col("values")[i], quantiles, 10_000).alias(f"q{i}") for i in range(len(names))]
    ).first()
    # A threshold lies halfway between two values, so that it keeps away from both.
    cuts = [[(a + b) / 2 for a, b in pairwise(sorted({*(q or [])}))] for q in marks]
    slots = [sum((F.col("values")[i] > c).cast("int") for c in cut) + F.lit(0) for i, cut in enumerate(cuts)]
    rows = rows.withColumn("slots", F.array(*slots))
    rows, _ = materialize(rows, "labelled")

    by_name = {name: F.col("values")[i] for i, name in enumerate(names)}
    rules: list[list[Condition]] = []
    while len(rules) < most_rules:
        rule = _grown(rows.where("not pruning"), names, cuts, least_rows, most_conditions)
        if not rule:
            break
        # Of the rule's beginnings, keep the one that does best on rows it did not grow on.
        heads = [rule[: k + 1] for k in range(len(rule))]
        held = rows.where("pruning").agg(
            *[F.count_if(_all(h, by_name)).alias(f"n{k}") for k, h in enumerate(heads)],
            *[F.count_if(_all(h, by_name) & (F.col("bad") == 1)).alias(f"bad{k}") for k, h in enumerate(heads)],
        ).first()
        worth = [(2 * held[f"bad{k}"] - held[f"n{k}"]) / max(held[f"n{k}"], 1) for k in range(len(heads))]
        k = worth.index(max(worth))
        if held[f"bad{k}"] < max(least_rows, least_precision * held[f"n{k}"]):
            break
        rules.append(heads[k])
        rows = rows.where(~_all(heads[k], by_name))
    return DecisionList(rules)


def learn_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_rows: int = 20_000,
    seed: int = 17,
) -> DecisionList:
    """Learns from documents whose id has a ``quality`` (1 good, 0 bad) in ``labels``.

    At most ``most_rows`` labels take part, chosen by a hash of their id.  Repeated ids count as
    often as they occur; ids without a document, and null ids, count as absent.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select(F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64(F.lit(seed), "_id"), "_id", "bad")
        .limit(most_rows)
    )
    # The table of chosen labels has at most ``most_rows`` rows of two numbers.
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("_id")
    )
    return learn(rows.select("bad", measures(F.col("text")).alias("counts")), "counts", "bad")


def judge(
    docs: DataFrame,
    rules: DecisionList,
    text_col: str = "text",
    least_words: int = 20,
    most_repeated: int = 30,
) -> DataFrame:
    """``docs`` with ``quality``: a struct of all :func:`measures`, ``base_failed`` and ``kept``.

    The base check fails texts of fewer than ``least_words`` words, thus null and blank ones, and
    texts with more than ``most_repeated`` percent of their words in repeated passages.  Others are
    kept unless a rule rejects them.  Rows are judged on their own, so repeated rows get the same
    verdict.  ``quality`` takes the place of a column of that name.
    """
    counts = unused(docs, "counts")
    rows = docs.withColumn(counts, measures(docs[text_col]))
    of = F.col(counts)
    failed = (of["n_words"] < least_words) | (100 * of["n_repeat_words"] > most_repeated * of["n_words"])
    quality = of.withField("base_failed", failed).withField("kept", ~failed & rules.keeps(of))
    return rows.withColumn("quality", quality).drop(counts)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts of every document and whether the base check and the learned rules keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rules = learn_from_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return judge(docs, rules).select("doc_id", *[F.col("quality")[n].alias(n) for n in names])
