import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tableshift.llm import page_text
from tableshift.llm.page_text import extract

# A made-up page with everything that does not belong to an article.
PAGE = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style>
<script>var a="</p><p>no";</script></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href="/">Home {i}</a></li></ul></nav><div class="cookie-notice">We use</div>
<{box}><h1>Head&nbsp;{i} &amp; more</h1><p>First <b>bold</b>,
   line<br>two<p>Unclosed &lt;{i}&gt;<!-- <p>hidden</p> -->
<aside>Aside</aside><ul><li>Item</li></ul><form>Mail<input></form>
<div class="comments"><p>Nice post {i}</p></div></{end}>
<div id="sidebar">Side</div><footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("box", ["article", "div class='content'"])
def test_the_article_comes_out_whole(spark, box):
    rows = [(i, f"http://a.org/{i}", PAGE.format(i=i, box=box, end=box.split()[0])) for i in range(12)]
    rows += [(20, "http://a.org/x", "<p>No &amp template</p>"), (21, None, None), (22, "http://b.org", "")]
    rows += [(23, "http://c.org", rows[3][2]), (3, "http://a.org/3", rows[3][2])]
    rows += [(24, "http://d.org", '<body class="has-sidebar"><p>Text</p><article class="comment">Me too</article></body>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    found = [(r.id, r.text) for r in extract(pages).collect()]
    assert len(found) == len(rows)
    texts = dict(found)
    for i in range(12):
        assert texts[i] == f"Head {i} & more\nFirst bold, line two\nUnclosed <{i}>\nItem"
    assert texts[20] == "No & template"
    assert texts[21] == texts[22] == ""
    assert texts[23] == texts[3]
    assert texts[24] == "Text"
    assert extract(pages.limit(0)).count() == 0


def texts_of(spark, htmls):
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(htmls)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.id)]


def test_text_that_pages_share_is_left_out_whatever_its_name(spark):
    page = """<body><div class="q1"><a>Home</a> <a>About us</a></div><ul><li>Start</ul>
<div id="post-{i}"><h1>Title {i}</h1><p>Story number {i} of this site.</p><div class="x7">Join our club</div></div>
<div>All rights kept</div></body>"""
    assert texts_of(spark, [page.format(i=i) for i in range(9)]) == [
        f"Title {i}\nStory number {i} of this site." for i in range(9)
    ]
    # One article at several addresses is not the template of its host.
    assert texts_of(spark, [page.format(i=1)] * 9)[0].count("Story number 1") == 1


@pytest.mark.parametrize(
    "start",
    ["div class='content has-sidebar'", "article class='post no-comments'", "div id='related-works'", "form action='/'"],
)
def test_a_marked_container_of_the_whole_article_is_kept(spark, start):
    page = "<body><{start}><h1>Title {i}</h1><p>A long story, number {i}.</p><div class='share'>Tell {i}</div></{end}></body>"
    for count in (1, 5):
        found = texts_of(spark, [page.format(start=start, end=start.split()[0], i=i) for i in range(count)])
        assert found == [f"Title {i}\nA long story, number {i}." for i in range(count)]


@pytest.mark.parametrize(
    "html",
    [
        "<p class='notice'>Note<p>Article text",
        "<ul><li class='ad'>Note<li>Article text</ul>",
        "<dl><dt class='ad'>Note<dd>Article text</dl>",
        "<table><tr class='ad'><td>Note<tr><td>Article text</table>",
        "<ul><li class='menu'>Note<ul><li>More</li></ul>Note</li><li>Article text</ul>",
    ],
)
def test_a_marked_element_without_end_tag_ends_where_the_next_begins(spark, html):
    assert texts_of(spark, [f"<body><div>{html}</div></body>"]) == ["Article text"]


def _post(i: int) -> str:
    """A made-up post of four sections."""
    words = [f"word{i}x{k}" for k in range(60)]
    return "".join(f"<section><p>{' '.join(words[k : k + 15])}</p></section>" for k in range(0, 60, 15))


def test_posts_shown_again_on_archive_pages_stay(spark):
    frame = "<html><head><title>t</title></head><body><div class=top>Home of the site and its pages</div>{}<div>Written by us all</div></body></html>"
    posts = [f"<div>{_post(i)}</div>" for i in range(24)]
    shown = [*posts, *("".join(posts[m : m + 6]) for m in range(0, 24, 6)), *("".join(posts[t::5]) for t in range(5))]
    pages = [(i, f"http://blog.example/{i}", frame.format(x)) for i, x in enumerate(shown)]
    found = {r.id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(24):
        words = [f"word{i}x{k}" for k in range(60)]
        assert found[i] == "\n".join(" ".join(words[k : k + 15]) for k in range(0, 60, 15))
    assert all("Home of" not in t and "Written by" not in t for t in found.values())
    assert len(found[24].split("\n")) == 24


def test_a_head_ends_where_the_body_begins(spark):
    pages = [
        "<html><head><title>t</title><body><p>Text one</p></body></html>",
        "<head><meta charset=utf-8><title>t</title><p>Text one",
        "<head><title>t</title>\n<style>x</style>Text one",
        "<title>t</title><p>Text one",
    ]
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.text for r in page_text.extract(rows).collect()} == {"Text one"}


def test_deep_and_badly_nested_pages_take_linear_time():
    began = time.process_time()
    for html in (
        "<div>" * 50_000 + "deep",
        "<p><table>" + "<div>x</i>" * 50_000,
        "<ul>" + "<li><div>" * 25_000 + "</span>" * 25_000,
    ):
        parts = page_text.Page(html).parts()
        assert len(parts["up"]) > 25_000
    assert time.process_time() - began < 30


def _plain_template(pages: list[dict]) -> tuple[set[int], set[int]]:
    """What a host's template leaves out and keeps, by counting over its pages one after another."""
    different = {p["page"]: p for p in pages}
    seen = defaultdict(dict)
    for name, page in different.items():
        for t in page["tokens"]:
            seen[t["token"]][name] = t
    classes, out, kept = defaultdict(list), set(), set()
    for token, on in seen.items():
        if token and len(on) >= max(3, len(different) / 2):
            classes[frozenset((name, t["n"]) for name, t in on.items())].append(token)
    for places, tokens in classes.items():
        total = sum(different[name]["total"] for name, _ in places)
        share = {t: sum(x["chars"] for x in seen[t].values()) / total for t in tokens}
        marks = {t for t in tokens if any(x["mark"] for x in seen[t].values())}
        whole = sum(s for t, s in share.items() if t not in marks)
        for t in tokens:
            if t in marks:
                (out if share[t] < page_text.MOST else kept).add(t)
            elif share[t] <= 0.5 and (whole <= 0.5 or len(places) >= 0.9 * len(different)):
                out.add(t)
    return out, kept


def test_templates_equal_a_plain_count(spark):
    draw = random.Random(4)
    blocks = [f"<div class='{c}'>{'block %d ' % i * draw.randint(1, 9)}</div>" for i, c in enumerate(["", "menu", "x", "ad", ""] * 3)]
    pages = []
    for i in range(60):
        often = [b for k, b in enumerate(blocks) if draw.random() < (0.2, 0.5, 0.95)[k % 3]]
        pages.append((i, f"http://h{i % 3}/", "<body>" + "".join(often) + f"<article>own text {i // 4}</article></body>"))
    parsed = [(f"h{i % 3}", page_text.Page(html).parts()) for i, _, html in pages]
    rows = [(host, p["page"], p["total"], [tuple(t.values()) for t in p["tokens"]]) for host, p in parsed]
    frame = spark.createDataFrame(
        rows, "host string, page long, total long, tokens array<struct<token:bigint,mark:boolean,n:int,chars:bigint>>"
    )
    found = {r.host: (set(r.out), set(r.kept)) for r in page_text.templates(frame).collect()}
    assert found == {h: _plain_template([p for host, p in parsed if host == h]) for h in ("h0", "h1", "h2")}
    assert all(out for out, _ in found.values())
