"""Finding secrets in texts: by known patterns, and by tests for random-looking strings.

Long strings of letters and digits are either words, names and paths, or keys.  The symbols of a
key are drawn evenly and independently.  A battery of tests tells the two apart: a chi-squared
statistic of how evenly the alphabet of the string's encoding is used, the joins between neighbours,
the number of runs above and below the middle of that alphabet, and the correlation of neighbours.

The chi-squared statistic and the joins are held against ordinary text of the same length, which gives
one chance that such text looks this random.  Runs and correlation sort out regular strings, such as an
alphabet, that no text resembles either.  Longer strings give it away more surely, so the chance
depends on the length.  Over all strings of an encoding and a range of lengths, the cut is then set so that no
more than a given share of the strings found should be ordinary text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.columns import once

#: Kinds found by pattern, with the least length of the match or of its second group.
ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = [("assign", ASSIGNED, 2, 12), ("access", r"AKIA[A-Z0-9]{14,}", 0, 18), ("hex", r"[0-9a-f]{16,}", 0, 16)]
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]
#: Strings that the tests look at.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Encodings in the order in which they are tried: pattern, symbols in order of value, and how often
#: two symbols of ordinary text written with them are equal.  English letters are equal in 0.065.
ENCODINGS = [
    ("digits", "^[0-9+/]+$", "0123456789+/", 0.12),
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.15),
    ("letters", "^([a-z]+|[A-Z]+)$", "abcdefghijklmnopqrstuvwxyz", 0.065),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.055),
]
#: Letters that often follow a letter in words of European languages.
FOLLOWERS = (
    "abcdgilmnprstu belu caehiklot daeio eacdefilmnprstx fior ge haeiort iabcdefglmnorst ke laefilostuy "
    "maeiop nacdegiost ocdflmnprstu paelort qu raeinorst scehiopstu taehiorstuy uelnprstx vaei wahi"
).split()
#: Joins of neighbours: of letters and digits; from one sort to another, but for a capital before small
#: letters; of letters of one word; and of such letters that often follow each other.
JOINED = r"(?<=[A-Za-z0-9])[A-Za-z0-9]"
CHANGED = r"(?<=[a-z])[A-Z0-9]|(?<=[0-9])[A-Za-z]|(?<=[A-Z])[0-9]"
LETTERS = r"(?<=[A-Za-z])[a-z]|(?<=[A-Z])[A-Z]"
COMMON = "|".join(
    f"(?<=[{x[0]}{x[0].upper()}])[{x[1:]}]|(?<={x[0].upper()})[{x[1:].upper()}]" for x in FOLLOWERS
)
#: The share of changes among joins and of common joins among those of letters, in ordinary names,
#: paths and long words, and in random strings.
CHANGES, COMMONS = (0.09, 0.45), (0.785, 0.22)
#: Chances are counted in steps of this part of a power of ten.
STEPS = 5
SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Adding up a list copies the sums so far for each value, so long lists are added up in parts of this size.
PART = 128


def _running_sums(values: Column) -> Column:
    """For each value of an array the sum of those before it."""

    def sums(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))

        def add(seen: Column, value: Column) -> Column:
            return F.struct((seen["sum"] + value).alias("sum"), F.array_append(seen["before"], seen["sum"]).alias("before"))

        return F.aggregate(values, start, add, lambda seen: seen["before"])

    def in_parts(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b))
        inner = F.zip_with(parts, sums(totals), lambda part, before: F.transform(sums(part), lambda x: x + before))
        return F.flatten(inner)

    firsts = F.sequence(F.lit(1), F.size(values), F.lit(PART))
    parts = F.transform(firsts, lambda first: F.slice(values, first, F.lit(PART)))
    return F.when(F.size(values) <= PART, sums(values)).otherwise(once(parts, in_parts))


def _matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Where the pattern matches, in code points, if the group is long enough, each with the matched ``text``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found

    def placed(both: Column) -> Column:
        # What lies between the matches gives their places.
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(both))
        pieces = F.zip_with(gaps, both, lambda gap, x: F.struct(F.length(gap).alias("gap"), F.length(x["all"]).alias("size")))

        def spans(pieces: Column) -> Column:
            before = once(F.transform(pieces, lambda x: x["gap"] + x["size"]), _running_sums)
            starts = F.zip_with(before, pieces, lambda at, x: at + x["gap"])
            return F.zip_with(
                starts,
                both,
                lambda at, x: F.struct(
                    at.alias("start"),
                    F.lit(kind).alias("kind"),
                    (at + F.length(x["all"])).alias("end"),
                    x["all"].alias("text"),
                    (F.length(x["part"]) >= least).alias("long_enough"),
                ),
            )

        return F.when(F.size(both) > 0, F.filter(once(pieces, spans), lambda x: x["long_enough"]))

    return once(F.zip_with(found, parts, lambda a, b: F.struct(a.alias("all"), b.alias("part"))), placed)


def _spans(matches: Column) -> Column:
    """Matches without their text; none for null."""
    return F.coalesce(F.transform(matches, lambda x: F.struct(x["start"], x["kind"], x["end"])).cast(SPAN), F.array().cast(SPAN))


def _below(z: Column) -> Column:
    """The standard normal chance of a value below z (Abramowitz and Stegun 7.1.26)."""
    factors = (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)

    def tail(t: Column) -> Column:
        return F.aggregate(F.array(*map(F.lit, factors)), F.lit(0.0), lambda total, a: (total + a) * t)

    def chance(z: Column) -> Column:
        half = once(1 / (1 + 0.3275911 * F.abs(z) / 2**0.5), tail) * F.exp(-z * z / 2) / 2
        return F.when(z < 0, half).otherwise(1 - half)

    return once(z, chance)


def _total(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def _text_chance(x: Column) -> Column:
    """The chance that ordinary text of this length uses its alphabet as evenly as the string."""
    # An alphabet is short, however long the string is.
    symbols = F.array_distinct(F.split(x["s"], "(?!^)"))
    squares = _total(symbols, lambda c: F.pow(x["n"] - F.length(F.replace(x["s"], c, F.lit(""))), F.lit(2)))
    shift = (x["size"] * x["equal"] - 1) * (x["n"] - 1)
    mean, spread = x["size"] - 1 + shift, F.sqrt(2 * (x["size"] - 1 + 2 * shift))
    return _below((squares * x["size"] / x["n"] - x["n"] - mean) / spread)


def _evidence(string: Column, encoding: Column) -> Column:
    """The logarithm of how much likelier the string's joins are among random symbols than in text."""

    def weighed(pattern: str, of: str, rates: tuple[float, float]) -> Column:
        text, chance = rates
        found, others = F.regexp_count(string, F.lit(pattern)), F.regexp_count(string, F.lit(of))
        return found * math.log(chance / text) + (others - found) * math.log((1 - chance) / (1 - text))

    # Letters of one case have no changes, whether they are random or not.
    changes = F.when(encoding == "letters", 0.0).otherwise(weighed(CHANGED, JOINED, CHANGES))
    return changes + weighed(COMMON, LETTERS, COMMONS)


def _both_chance(even: Column, string: Column, encoding: Column) -> Column:
    """The chance that ordinary text is as even and has as unlikely joins, by Fisher's rule for two tests."""

    def combined(product: Column) -> Column:
        return product * (1 - F.log(product))

    # Text reaches a likelihood ratio of x with a chance of 1 / x at most.
    joins = F.exp(-F.greatest(_evidence(string, encoding), F.lit(0.0)))
    # Digits have no joins that tell.
    return once(
        even, lambda e: F.when(encoding == "digits", e).otherwise(once(F.greatest(e * joins, F.lit(1e-100)), combined))
    )


def _runs_chance(x: Column) -> Column:
    """The chance that random symbols have as odd a number of runs above and below the middle."""
    signs = F.transform(x["values"], lambda v: (v > 0).cast("int"))

    def chance(signs: Column) -> Column:
        pairs = F.zip_with(F.slice(signs, F.lit(2), F.size(signs)), signs, lambda a, b: F.abs(a - b))
        counts = F.struct(
            _total(signs, lambda v: v.cast("double")).alias("high"),
            _total(pairs, lambda v: F.coalesce(v, F.lit(0)).cast("double")).alias("changes"),
        )
        return once(counts, compared)

    def compared(c: Column) -> Column:
        def odd(mean: Column) -> Column:
            spread = F.greatest(mean * (mean - 1) / (x["n"] - 1), F.lit(1e-9))
            return 2 * _below(-F.abs((c["changes"] - mean) / F.sqrt(spread)))

        return once(2 * c["high"] * (x["n"] - c["high"]) / x["n"], odd)

    return once(signs, chance)


def _serial_chance(x: Column) -> Column:
    """The chance that neighbours among random symbols are as strongly correlated."""
    values = x["values"]
    products = F.zip_with(F.slice(values, F.lit(2), F.size(values)), values, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    variance = (x["size"] * x["size"] - 1) / 12
    return 2 * _below(-F.abs(_total(products, lambda p: p) / (variance * F.sqrt(x["n"] - 1))))


def battery(string: Column) -> Column:
    """``encoding``, ``length``, and the chances ``text``, ``runs`` and ``serial`` of a string."""
    encoding = F.lit(None)
    for name, pattern, symbols, equal in reversed(ENCODINGS):
        found = F.struct(
            F.lit(name).alias("name"),
            F.lit(symbols).alias("symbols"),
            F.lit(float(len(symbols))).alias("size"),
            F.lit(equal).alias("equal"),
        )
        encoding = F.when(string.rlike(pattern), found).otherwise(encoding)

    def prepared(e: Column) -> Column:
        s = F.translate(string, "-_=", "+/")
        s = F.when(e["name"] == "base64", s).otherwise(F.lower(s))
        # Symbols by their place in the alphabet, counted from its middle.
        values = F.transform(F.split(s, "(?!^)"), lambda c: F.instr(e["symbols"], c) - (e["size"] + 1) / 2)
        # Nothing but padding may leave no symbols.
        n = F.greatest(F.length(s), F.lit(2)).cast("double")
        inputs = F.struct(
            string.alias("string"), e["name"].alias("name"), s.alias("s"), n.alias("n"), values.alias("values"), e["size"].alias("size"), e["equal"].alias("equal")
        )
        return once(inputs, tested)

    def tested(x: Column) -> Column:
        return F.struct(
            x["name"].alias("encoding"),
            x["n"].alias("length"),
            F.when(F.length(x["s"]) < 2, 1.0).otherwise(_both_chance(_text_chance(x), x["string"], x["name"])).alias("text"),
            _runs_chance(x).alias("runs"),
            _serial_chance(x).alias("serial"),
        )

    return once(encoding, prepared)


def _stratum(tested: Column) -> Column:
    """The encoding with the binary order of the length."""
    return F.concat_ws(":", tested["encoding"], F.floor(F.log2(tested["length"])).cast("string"))


def _step(tested: Column) -> Column:
    """The chance of ordinary text as a whole number of steps: the larger, the less likely."""
    fits = (tested["runs"] > 0.001) & (tested["serial"] > 0.001)
    steps = F.floor(-STEPS * F.log10(F.greatest(tested["text"], F.lit(1e-12))))
    return F.when(fits, steps).otherwise(0).cast("int")


def false_discovery_cuts(counts: dict[str, dict[int, int]], share: float) -> dict[str, int]:
    """The least step that counts as random in each stratum, by Benjamini and Hochberg's rule.

    A cut at a step finds all strings from it on; the step's chance times all strings is how many
    ordinary ones to expect among them, which may be ``share`` of those found.
    """
    cuts = {}
    for stratum, steps in counts.items():
        n, found = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            found += steps[step]
            if step > 0 and 10 ** (-step / STEPS) * n <= share * found:
                cuts[stratum] = step
    return cuts


def find_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``start, kind, end`` in order of start and kind.

    ``start`` and ``end`` (exclusive) count code points and ``kind`` is a place in ``KINDS``.  The
    matches of the patterns stay whatever the tests say; random strings are added where no pattern
    matched, with at most ``false_share`` of them expected to be ordinary text.  Rows are scanned on
    their own, so repeated rows get the same spans; null and empty texts have none.  ``secrets``
    takes the place of a column of that name.
    """
    rows = docs.drop("secrets") if text_col != "secrets" else docs
    text = F.coalesce(rows[text_col], F.lit(""))
    strings = F.regexp_extract_all(text, F.lit(STRING), F.lit(0))
    tested = rows.select(F.explode(strings).alias("s")).select(battery(F.col("s")).alias("t"))
    counted = tested.groupBy(_stratum(F.col("t")).alias("stratum"), _step(F.col("t")).alias("step")).count()
    counts: dict[str, dict[int, int]] = {}
    # At most sixty steps for each encoding and order of length.
    for r in counted.collect():
        counts.setdefault(r.stratum, {})[r.step] = r["count"]
    cuts = false_discovery_cuts(counts, false_share)

    known = [_spans(_matches(text, p, kind, group, least)) for kind, (_, p, group, least) in enumerate(PATTERNS)]
    base = F.sort_array(F.concat(*known))
    added = _matches(text, STRING, len(PATTERNS), 0, 20)

    def is_random(span: Column) -> Column:
        return F.coalesce(once(battery(span["text"]), lambda t: _step(t) >= _cut(t, cuts)), F.lit(False))

    def apart(span: Column, spans: Column) -> Column:
        return ~F.exists(spans, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    found = once(
        base,
        lambda b: F.sort_array(
            F.concat(b, _spans(F.filter(added, lambda x: apart(x, b) & is_random(x))))
        ),
    )
    return rows.withColumn("secrets", found)


def _cut(tested: Column, cuts: dict[str, int]) -> Column:
    found = F.lit(None).cast("int")
    for stratum, step in cuts.items():
        found = F.when(_stratum(tested) == stratum, step).otherwise(found)
    return found


def redact(found: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``found`` without its ``secrets``, which ``mark`` replaces in the text.

    Secrets that overlap get one mark.  Texts without secrets stay as they are, null ones too.
    """
    text = found[text_col]
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        apart = (span["start"] >= done["at"]) & (span["end"] > done["at"])
        kept = F.when(apart, F.concat(done["text"], before, F.lit(mark))).otherwise(done["text"])
        return F.struct(kept.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, finish)).otherwise(text)
    return found.withColumn(text_col, clean).drop("secrets")


def _is(kind: int):
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    text = F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"]))
    return F.array_join(text, ",")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: how many the patterns find, their digest, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    of_kind = [
        F.size(F.filter("secrets", _is(kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(KINDS[:-1])
    ]
    base = F.filter("secrets", lambda x: x["kind"] < len(PATTERNS))
    return find_secrets(docs).select(
        "doc_id",
        *of_kind,
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
