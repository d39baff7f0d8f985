import pytest
from pyspark.sql import functions as F

from tableshift.llm.url_filter import Rule, judge, train

RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("allow", "shop.example.org", "/es/"),
]


def verdicts(spark, urls):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = rows.withColumn("features", F.lit(1)).withColumn("judged", F.lit(2)).withColumn("entropy", F.lit(3))
    found = judge(rows, RULES, trees=2)
    assert found.columns == ["page_id", "url", "features", "entropy", "judged"]
    return [r.judged for r in found.orderBy("page_id").collect()]


def test_the_longest_rule_decides(spark):
    found = verdicts(
        spark,
        [
            "http://EXAMPLE.org/es/1?x=/fr/",
            "http://www.example.org/en/",
            "https://a.shop.example.org/es/",
            "http://badexample.org/es/1",
            "http://x.org",
            "a://b://c.org/d#e",
            "no scheme",
            None,
            "",
        ],
    )
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("example.org", "/es/1", "example.org/es/"),
        ("www.example.org", "/en/", "org/"),
        ("a.shop.example.org", "/es/", "shop.example.org/es/"),
        ("badexample.org", "/es/1", "org/"),
        ("x.org", "", None),
        ("b:", "//c.org/d", None),
        ("", "", None),
        ("", "", None),
        ("", "", None),
    ]
    assert [r.verdict for r in found[:4]] == ["block", "allow", "allow", "allow"]
    assert {r.verdict for r in found} <= {"allow", "block"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up URLs: blocked ones have many digits and parameters."""
    n = F.col("id")
    bad = F.concat(F.lit("http://a"), n * 7919 % 9973, F.lit("x.info/"), n * 104729, F.lit("?a=1&b=2&c="), n)
    good = F.concat(F.lit("https://www.site.net/"), F.element_at(F.split(F.lit("news,about,help"), ","), (n % 3 + 1).cast("int")), F.lit("/page"), n % 10)
    return spark.range(3000).select(
        F.when(n % 3 == 0, bad).otherwise(good).alias("url"),
        F.when(n % 3 == 0, "block").otherwise("allow").alias("verdict"),
        (n % 5 == 0).alias("held_out"),
    )


def test_trees_judge_held_out_urls(spark, labelled):
    model = train(labelled.where("not held_out"), trees=5, most_rows=1500)
    found = model.judge(labelled.where("held_out"), "url", "guess")
    assert found.where("guess = verdict").count() >= 0.95 * found.count()


def test_one_sided_or_missing_labels(spark, labelled):
    assert train(labelled.where("verdict = 'block'")).usual == "block"
    assert train(labelled.limit(0)).judge(labelled.limit(1), "url", "guess").first().guess == "allow"
    assert judge(labelled.limit(0).select("url"), RULES).count() == 0
