"""Judging URLs by rules, and by boosted trees on their wording where no rule fits.

The trees see only the URL: lengths, depth, digits, entropy, parameters, and how common and how
often blocked its host's last label is.  They are trained on URLs with a known verdict, which may
be those that the rules decide.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.columns import unused
from tableshift.session import materialize

#: Hosts' last labels are counted in this many groups by hash.
SUFFIX_GROUPS = 256
FEATURES = [
    "url_length",
    "host_length",
    "path_length",
    "host_labels",
    "path_depth",
    "digit_ratio",
    "mark_ratio",
    "host_hyphens",
    "entropy",
    "parameters",
    "has_fragment",
    "is_secure",
    "suffix_length",
    "suffix_share",
    "suffix_blocked",
]


class Rule(NamedTuple):
    """Allows or blocks a host and its subdomains where the path starts with the rule's."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z lowered."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct ``rule, verdict``, or null.  Of equals the first wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        text = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(fits, text).otherwise(found)
    return found


def _suffix_group(host: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -1)), F.lit(SUFFIX_GROUPS)).cast("int")


def _counted(text: Column, characters: str) -> Column:
    """How many of the text's characters match the class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]", ""))


def lexical_features(url: Column, share: list[float], blocked: list[float]) -> list[Column]:
    """The columns named in ``FEATURES``, as doubles; a null URL counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host, path = host_of(url), path_of(url)
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.split(url, "")
    counts = F.transform(
        F.array_distinct(letters), lambda c: (F.length(url) - F.length(F.replace(url, c))) / size
    )
    entropy = F.aggregate(
        F.filter(counts, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p)
    )
    group = _suffix_group(host)
    found = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_labels": _counted(host, "."),
        "path_depth": _counted(path, "/"),
        "digit_ratio": _counted(url, "0-9") / size,
        "mark_ratio": _counted(url, "^A-Za-z0-9") / size,
        "host_hyphens": _counted(host, "-"),
        "entropy": entropy,
        "parameters": F.when(F.contains(url, F.lit("?")), _counted(url, "&") + 1).otherwise(0),
        "has_fragment": F.contains(url, F.lit("#")),
        "is_secure": F.startswith(url, F.lit("https")),
        "suffix_length": F.length(F.substring_index(host, ".", -1)),
        "suffix_share": F.array(*[F.lit(x) for x in share])[group],
        "suffix_blocked": F.array(*[F.lit(x) for x in blocked])[group],
    }
    return [F.coalesce(found[name].cast("double"), F.lit(0.0)).alias(name) for name in FEATURES]


class UrlModel(NamedTuple):
    """Boosted trees with the suffix statistics that their features need."""

    trees: GBTClassificationModel | None
    share: list[float]
    blocked: list[float]
    #: The verdict where there are no trees because all known URLs had the same one.
    usual: str

    def judge(self, urls: DataFrame, url_col: str, verdict_col: str) -> DataFrame:
        """``urls`` with ``verdict_col``: ``block`` where the trees find that likelier, else ``allow``."""
        if self.trees is None:
            return urls.withColumn(verdict_col, F.lit(self.usual))
        features, raw, chance = (unused(urls, n) for n in ("features", "raw", "chance"))
        names = [unused(urls, n) for n in FEATURES]
        columns = lexical_features(urls[url_col], self.share, self.blocked)
        rows = urls.withColumns(dict(zip(names, columns, strict=True)))
        rows = VectorAssembler(inputCols=names, outputCol=features).transform(rows)
        trees = self.trees.copy().setFeaturesCol(features).setRawPredictionCol(raw)
        rows = trees.setProbabilityCol(chance).setPredictionCol("").transform(rows)
        verdict = F.when(vector_to_array(F.col(chance))[1] > 0.5, "block").otherwise("allow")
        return rows.withColumn(verdict_col, verdict).drop(features, raw, chance, *names)


def train(
    labelled: DataFrame,
    url_col: str = "url",
    verdict_col: str = "verdict",
    most_rows: int = 20_000,
    trees: int = 12,
    depth: int = 4,
    seed: int = 17,
) -> UrlModel:
    """Fits the trees on URLs whose verdict (``allow`` or ``block``) is known.

    The suffix statistics cover all rows.  The trees are fitted on at most ``most_rows`` distinct
    URLs, chosen by a hash.  Rows with a null URL or another verdict are left out.  If all rows
    agree, that verdict is given to every URL; with no rows it is ``allow``.
    """
    rows = labelled.where(F.col(verdict_col).isin("allow", "block") & F.col(url_col).isNotNull()).select(
        F.col(url_col).alias("url"), (F.col(verdict_col) == "block").cast("double").alias("label")
    )
    groups = (
        rows.groupBy(_suffix_group(host_of(F.col("url"))).alias("group"))
        .agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
        .collect()
    )
    total, blocked = sum(g.n for g in groups), sum(g.blocked for g in groups)
    usual = "block" if blocked * 2 > total else "allow"
    shares, rates = [0.0] * SUFFIX_GROUPS, [blocked / max(total, 1)] * SUFFIX_GROUPS
    for g in groups:
        shares[g.group] = g.n / total
        rates[g.group] = (g.blocked + blocked / total) / (g.n + 1)
    if blocked in (0, total):
        return UrlModel(None, shares, rates, usual)
    sample = rows.distinct().orderBy(F.xxhash64(F.lit(seed), "url"), "url", "label").limit(most_rows)
    sample, _ = materialize(
        sample.select(*lexical_features(F.col("url"), shares, rates), "label"), "url-features"
    )
    sample = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, stepSize=0.3).fit(sample)
    return UrlModel(fitted, shares, rates, usual)


def judge(urls: DataFrame, rules: list[Rule], url_col: str = "url", **training: int) -> DataFrame:
    """``urls`` with ``judged``, a struct of ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  The URLs that rules decide train the trees, which decide
    the others; ``training`` goes to :func:`train`.  ``judged`` takes the place of a column of
    that name.  Rows are judged on their own, so repeated rows get the same verdict; a null URL
    has an empty host and path.  An empty table gives no rows.
    """
    urls = urls.drop("judged") if url_col != "judged" else urls
    found, verdict = unused(urls, "found"), unused(urls, "verdict")
    host, path = host_of(urls[url_col]), path_of(urls[url_col])
    ruled = urls.withColumn(found, longest_rule(host, path, rules))
    known = ruled.select(ruled[url_col].alias("url"), ruled[found]["verdict"].alias("verdict"))
    rows = train(known, **training).judge(ruled, url_col, verdict)
    judged = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.col(found)["rule"].alias("rule"),
        F.coalesce(F.col(found)["verdict"], F.col(verdict)).alias("verdict"),
    )
    return rows.withColumn("judged", judged).drop(found, verdict)


#: Which languages and sections of the crawled hosts are wanted.
CRAWL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, CRAWL_RULES).select("page_id", "judged.*")
