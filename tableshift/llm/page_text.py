"""The main text of web pages, found by deducing the template that a host's pages share.

Pages of one host are made from one template.  What belongs to it occurs equally often on the same
pages, so tokens that share a vector of occurrences over the host's pages form a class.  The tokens
are whole parts of a page: a layout container with its own text, without the containers in it.  Parts
are elements of a tree, so they nest whatever class they are in.  Classes on at least half of the pages
are the template, and the parts whose text differs between pages are its slots, which are read.  Text
on fewer pages is an article, also if archive pages show it again.

Names and tags that commonly mark menus, notices and the like are a help where the text of such a part
differs between pages.  They do not count for a part that holds most of the text.

Vectors are compared by a digest that Spark aggregates, so a host may have any number of pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.url_filter import host_of
from tableshift.session import materialize

#: Containers that lay out a page.  Each is a part of it.
LAYOUT = set("html body main article section div nav aside header footer form".split())
#: Containers that are parts if they have a name or stand in the body itself, else text of the part around them.
LISTS = set("ul ol dl table".split())
CONTAINERS = LAYOUT | LISTS
#: Elements that end a line of text.
BLOCKS = CONTAINERS | set(
    "head p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre figure figcaption address hr title fieldset details summary".split()
)
#: Elements that hold no part of an article, wherever they stand.
UNWANTED = set(
    "head title nav aside footer script style noscript template iframe object svg button select textarea".split()
)
#: Elements that may stand in a head; any other one begins the body.
IN_HEAD = set("head title base link meta script style noscript template".split())
#: Containers of a whole page, whose class may name a part that it has.
WHOLE = {"html", "body", "main"}
#: Words in a class or id that mark a part as unwanted, unless they say what the part has or lacks.
UNWANTED_NAMES = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!without-)"
    r"(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|disclaimer|footer|menu|"
    r"nav|navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsored|widget)(?![a-z])"
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be left out: the start tags that end them, and the elements that shield them.
_ROWS = {"tr", "tbody", "thead", "tfoot"}
_LISTED = (LAYOUT - {"div"}) | LISTS
ENDED_BY = {
    "p": (BLOCKS - set("head li dt dd tr caption title summary".split()), {"table", "td", "th", "button", "object"}),
    "li": ({"li"}, _LISTED),
    "dt": ({"dt", "dd"}, _LISTED),
    "dd": ({"dt", "dd"}, _LISTED),
    "td": ({"td", "th"} | _ROWS, {"table"}),
    "th": ({"td", "th"} | _ROWS, {"table"}),
    "tr": (_ROWS, {"table"}),
}
ENDS = {tag: {old: shields for old, (new, shields) in ENDED_BY.items() if tag in new} for tag in BLOCKS | _ROWS | {"td", "th"}}
#: A marked part with this share of the text is no menu or notice.
MOST = 0.8
#: What is known of a part, as bits.
MARKED, ARTICLE, LARGE = 1, 2, 4


def _digest(*names: str) -> int:
    return int.from_bytes(blake2b("\0".join(names).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Page(HTMLParser):
    """Collects a page's text in pieces, each with its line and the part that it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, part, and whether they are unwanted.
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        #: Where open elements stand, by their tag; "*" stands for all containers.
        self.at: defaultdict[str, list[int]] = defaultdict(list)
        #: For each part the one around it, its tag, a digest of the tags down to it, and whether it is in an article.
        self.up, self.tags, self.paths, self.articles = [-1], [""], [0], [False]
        self.names, self.flags = [""], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.line = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_piece()

    def _end_piece(self) -> None:
        if self.text:
            # Blanks at the ends stay, as a line may have several pieces.
            text = re.sub(r"\s+", " ", "".join(self.text))
            self.text.clear()
            self.pieces.append((self.open[-1][1], self.line, text))

    def _end_line(self) -> None:
        self._end_piece()
        self.line += 1

    def _open(self, tag: str, part: int, unwanted: bool) -> None:
        for kind in (tag, "*") if tag in CONTAINERS else (tag,):
            self.at[kind].append(len(self.open))
        self.open.append((tag, part, unwanted))

    def _end_element(self, at: int) -> None:
        self._end_piece()
        for tag, _, _ in self.open[at:]:
            for kind in (tag, "*") if tag in CONTAINERS else (tag,):
                self.at[kind].pop()
        del self.open[at:]

    def _last(self, tag: str) -> int:
        """Where the innermost open element of a kind stands, or 0."""
        return self.at[tag][-1] if self.at[tag] else 0

    def _end_implied(self, tag: str) -> None:
        """Ends the open elements that this start tag ends."""
        if tag not in IN_HEAD and (head := self._last("head")):
            self._end_element(head)
        for old, shields in ENDS.get(tag, {}).items():
            if (at := self._last(old)) and all(self._last(s) < at for s in shields):
                self._end_element(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag == "br" or tag in ("td", "th"):
            self.text.append(" ")
        self._end_implied(tag)
        if tag in VOID:
            return
        _, part, unwanted = self.open[-1]
        unwanted |= tag in UNWANTED
        if not unwanted:
            names = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
            marked = tag == "form" or bool(names and tag not in WHOLE and UNWANTED_NAMES.search(names))
            # The heading of an article belongs to it, that of a page does not.
            marked |= tag == "header" and not self.articles[part]
            in_body = self.tags[part] == "body"
            if marked or tag in LAYOUT or (tag in LISTS and (names or in_body)):
                self._end_piece()
                self.up.append(part)
                self.tags.append(tag)
                self.paths.append(_digest(str(self.paths[part]), tag))
                self.articles.append(self.articles[part] or tag in ("article", "main"))
                self.names.append(re.sub(r"\d+", "0", names))
                self.flags.append(MARKED * marked | ARTICLE * (tag in ("article", "main")))
                part = len(self.up) - 1
        self._open(tag, part, unwanted)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        # Only the end of a block ends the containers in it.
        if (at := self._last(tag)) and (tag in BLOCKS or self._last("*") <= at):
            self._end_element(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._end_element(len(self.open) - 1)
        if not self.open[-1][2]:
            self.text.append(data)

    def parts(self) -> dict[str, list]:
        """The page's parts and tokens, by the names in ``PARSED``."""
        own = [[] for _ in self.up]
        for part, _, text in self.pieces:
            own[part].append(text)
        texts = [" ".join("".join(x).split()) for x in own]
        held = [len(t) for t in texts]
        for part in range(len(held) - 1, 0, -1):
            held[self.up[part]] += held[part]
        marks, shared, tokens, chars = [], [], Counter(), Counter()
        for part, (path, text) in enumerate(zip(self.paths, texts)):
            marked = self.flags[part] & MARKED
            marks.append(_digest("mark", str(path), self.names[part]) if marked else None)
            shared.append(_digest("text", str(path), text) if text else None)
            if marked and held[part] >= MOST * held[0]:
                self.flags[part] |= LARGE
            for token, size in ((marks[-1], held[part]), (shared[-1], len(text))):
                if token is not None:
                    tokens[token] += 1
                    chars[token] += size
        marked = set(marks)
        return {
            "up": self.up,
            "flags": self.flags,
            "marks": marks,
            "shared": shared,
            "part": [p for p, _, _ in self.pieces],
            "line": [n for _, n, _ in self.pieces],
            "text": [t for _, _, t in self.pieces],
            # The page itself is a token too, which every page has.
            "tokens": [{"token": 0, "mark": False, "n": 1, "chars": held[0]}]
            + [{"token": t, "mark": t in marked, "n": n, "chars": chars[t]} for t, n in tokens.items()],
            "page": _digest(*(t for t, f in zip(texts, self.flags) if not f & MARKED)),
            "total": held[0],
        }


_TOKEN = pa.struct([("token", pa.int64()), ("mark", pa.bool_()), ("n", pa.int32()), ("chars", pa.int64())])
_KINDS = {
    **dict.fromkeys(("up", "flags", "part", "line"), pa.list_(pa.int32())),
    **dict.fromkeys(("marks", "shared"), pa.list_(pa.int64())),
    "text": pa.list_(pa.string()),
    "tokens": pa.list_(_TOKEN),
    "page": pa.int64(),
    "total": pa.int64(),
}
PARSED = (
    "up array<int>, flags array<int>, part array<int>, line array<int>, marks array<bigint>, shared array<bigint>, "
    "text array<string>, tokens array<struct<token:bigint,mark:boolean,n:int,chars:bigint>>, page bigint, total bigint"
)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            rows = batch.slice(start, 200)
            pages = [Page(html.as_py()).parts() for html in rows.column("html")]
            kept = [rows.column(c) for c in ("id", "url", "host")]
            made = [pa.array([p[name] for p in pages], kind) for name, kind in _KINDS.items()]
            yield pa.RecordBatch.from_arrays([*kept, *made], ["id", "url", "host", *_KINDS])


def templates(parsed: DataFrame, most_pages: float = 0.5, least_pages: int = 3, nearly_all: float = 0.9) -> DataFrame:
    """``host``, and what its template says of tokens: ``out`` are left out, ``kept`` are not.

    Tokens with equal occurrences over a host's pages are a class.  A class is of the template if it is on
    ``most_pages`` of the pages, and on ``least_pages`` at least.  Pages with the same text count once, so an
    article that a host has at several addresses is not its template.  Neither is a class that makes up
    most of the text of its pages, unless these are ``nearly_all``.  A marked part is left out unless it
    holds most of the text of the pages it is on.

    A page has so many tokens on average, and no more than twice as many can be on half of the pages.  So
    the lists stay short however many pages a host has.
    """
    once_each = (
        parsed.select("host", "page", "total", F.explode("tokens").alias("t"))
        .groupBy("host", "t.token", "page")
        .agg(*(F.max(c).alias(c.rpartition(".")[2]) for c in ("t.mark", "t.n", "t.chars", "total")))
    )
    vectors = (
        once_each.groupBy("host", "token")
        .agg(
            F.count("*").alias("pages"),
            # Equal for tokens that occur equally often on the same pages, in any order of rows.
            F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
            F.max("mark").alias("mark"),
            F.sum("chars").alias("chars"),
            F.greatest(F.sum("total"), F.lit(1)).alias("total"),
        )
        .where(F.col("pages") >= least_pages)
    )
    vectors, _ = materialize(vectors, "occurrences")
    # The page itself is a token too, which tells how many pages a host has.
    hosts = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    share = F.col("chars") / F.col("total")
    classes = (
        vectors.where("token <> 0")
        .join(hosts, "host")
        .where(F.col("pages") >= most_pages * F.col("all_pages"))
        .groupBy("host", "vector", (F.col("pages") >= nearly_all * F.col("all_pages")).alias("nearly_all"))
        .agg(
            F.sum(F.when(F.col("mark"), 0.0).otherwise(share)).alias("class_share"),
            F.collect_list(F.struct("token", "mark", share.alias("share"))).alias("tokens"),
        )
    )
    template = (F.col("share") <= 0.5) & (F.col("nearly_all") | (F.col("class_share") <= 0.5))
    return (
        classes.select("host", "nearly_all", "class_share", F.inline("tokens"))
        .withColumn("is_out", F.when(F.col("mark"), F.col("share") < MOST).otherwise(template))
        .groupBy("host")
        .agg(
            F.collect_list(F.when(F.col("is_out"), F.col("token"))).alias("out"),
            F.collect_list(F.when(F.col("mark") & ~F.col("is_out"), F.col("token"))).alias("kept"),
        )
    )


def _article(row: dict) -> str:
    """The text of a page's slots, one line for each block."""
    out, kept = set(row["out"] or ()), set(row["kept"] or ())
    dropped, inside = [], []
    for up, flags, mark, shared in zip(row["up"], row["flags"], row["marks"], row["shared"]):
        # Without word from the host's template, the page's own share of text decides.
        gone = bool(flags & MARKED) and mark not in kept and (mark in out or not flags & LARGE)
        above = up >= 0 and dropped[up][0]
        dropped.append((gone or above, gone or above or shared in out))
        inside.append(bool(flags & ARTICLE) or (up >= 0 and inside[up]))
    pieces = [x for x in zip(row["part"], row["line"], row["text"]) if not dropped[x[0]][1]]
    # An article that is marked as such is enough if it holds most of what is left.
    article = [x for x in pieces if inside[x[0]]]
    if 2 * sum(len(x[2]) for x in article) >= sum(len(x[2]) for x in pieces):
        pieces = article
    lines: dict[int, list[str]] = {}
    for _, line, text in pieces:
        lines.setdefault(line, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(x).split()) for x in lines.values())))


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            rows = batch.slice(start, 200)
            texts = [_article(row) for row in rows.drop_columns(["id", "url"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"]
            )


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text`` of each page: the blocks of its article, one in a line.

    Character references are decoded and white space within a block is one blank.  Pages of a host
    with too few of them for a template give all their wanted text.  Pages with a null or odd URL share the empty
    host.  A null or empty page gives an empty text; repeated rows give repeated results; other
    columns are ignored; an empty table gives no rows.
    """
    rows = pages.select(
        pages[id_col].alias("id"),
        pages[url_col].alias("url"),
        host_of(pages[url_col]).alias("host"),
        F.coalesce(pages[html_col], F.lit("")).alias("html"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    parsed, _ = materialize(
        rows.mapInArrow(_parsed, f"id {kind}, url string, host string, {PARSED}"), "parsed-pages"
    )
    found, _ = materialize(templates(parsed), "templates")
    needed = ["id", "url", "up", "flags", "marks", "shared", "part", "line", "text", "out", "kept"]
    return parsed.join(found, "host", "left").select(*needed).mapInArrow(_articles, f"id {kind}, url string, text string")


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    found = extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")
    )
