"""Passages that repeat themselves, found as runs of words in a grammar of the texts.

A run is a stretch of words with a smallest period, repeated several times, that neither neighbour
carries on.  The word numbers are compressed by pair replacement: pairs that occur more often than
those they overlap become symbols, round after round, until a stretch is a single symbol.  Every run
then crosses the middle of the smallest symbol that holds it, so runs are computed once for each
symbol and moved to all places that the symbol stands for.  Among runs with equal periods the longest
ones are kept.

One grammar serves all texts of a batch, so their common passages are looked at once.  Each window of
five words in a run recurs one period away; stretches without recurring windows are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.batches import slices, spread
from tableshift.llm.sketches import STEP, mixed

#: Words of a window.  A run has at least LEAST words and FOLD periods, so all its windows recur.
WINDOW, LEAST, FOLD = 5, 6, 4
#: Texts are looked at together in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4_000_000


class Runs(NamedTuple):
    """Places of the first word and behind the last one, and the smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def recurring(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the stretches whose windows may all occur again in their text."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return np.empty(0, int), np.empty(0, int)
    key = mixed(text[:n].astype(np.uint64) * STEP)
    for k in range(WINDOW):
        key = mixed((key + STEP) ^ words[k : n + k].astype(np.uint64))
    found = text[:n] == text[WINDOW - 1 :]
    cells = 1 << (4 * n).bit_length()
    for shift in (0, 32):
        # Windows that share a cell with no other one occur once.
        cell = ((key >> np.uint64(shift)) & np.uint64(cells - 1)).astype(np.int64)
        found &= np.bincount(cell[found], minlength=cells)[cell] > 1
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2] + WINDOW - 1
    long_enough = end - start >= LEAST
    return start[long_enough], (end - start)[long_enough]


def _chosen(weight: np.ndarray) -> np.ndarray:
    """Places of pairs that weigh more than the pairs they overlap; of equal neighbours every second.

    Pairs of weight 0 are never chosen.
    """
    edge = np.flatnonzero(np.diff(weight, prepend=-1))
    sizes = np.diff(edge, append=len(weight))
    level = np.concatenate([[-1], weight[edge], [-1]])
    at = np.arange(len(weight))
    offset = at - np.repeat(edge, sizes)
    first, last = offset == 0, offset == np.repeat(sizes, sizes) - 1
    above_left, above_right = np.repeat(level[1:-1] > level[:-2], sizes), np.repeat(level[1:-1] > level[2:], sizes)
    return np.flatnonzero((weight > 0) & (offset % 2 == 0) & (~first | above_left) & (~last | above_right))


def symbols(words: np.ndarray, stretch: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The rounds of pair replacement over stretches of words.

    Each round gives start, middle and end of its symbols, all places where they start, in order of
    symbol, and how many places each one has.
    """
    sign, start, unused = words.astype(np.int64), np.arange(len(words)), int(words.max(initial=0)) + 1
    while len(sign) > 1:
        joined = stretch[1:] == stretch[:-1]
        if not joined.any():
            return
        pair, which, count = np.unique(sign[:-1] * unused + sign[1:], return_inverse=True, return_counts=True)
        count = np.bincount(which, joined, len(pair)).astype(np.int64)
        if (count > 1).any():
            # Equally frequent pairs go in an order by chance, which keeps the grammar flat.
            chance = (mixed(pair.astype(np.uint64)) >> np.uint64(40)).astype(np.int64)
            weight = np.where(count > 1, (count << 24) | chance, 0)[which] * joined
        else:
            weight = joined.astype(np.int64)
        at = _chosen(weight)
        order = np.argsort(which[at], kind="stable")
        _, first, places = np.unique(which[at][order], return_index=True, return_counts=True)
        end = np.append(start, len(words))
        one = at[order][first]
        yield start[one], start[one + 1], end[one + 2], start[at[order]], places
        sign[at[order]] = unused + np.repeat(np.arange(len(first)), places)
        unused += len(first)
        kept = np.ones(len(sign), bool)
        kept[at + 1] = False
        sign, start, stretch = sign[kept], start[kept], stretch[kept]


class Crossing:
    """Finds the runs that cross given places."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.power = np.cumprod(np.r_[np.uint64(1), np.full(len(words), STEP | np.uint64(1))])
        self.sums = np.r_[np.uint64(0), np.cumsum(mixed(words.astype(np.uint64) + STEP) * self.power[:-1])]

    def _square(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the words from a place on are likely to be followed by the same words."""
        left = self.sums[at + period] - self.sums[at]
        return left * self.power[period] == self.sums[at + 2 * period] - self.sums[at + period]

    def _extent(self, start, end, at, period) -> tuple[np.ndarray, np.ndarray]:
        """How far the period that holds from ``at`` on goes within start and end."""
        sizes = end - period - start
        place = spread(start, sizes)
        owner = np.repeat(np.arange(len(start)), sizes)
        differs = self.words[place] != self.words[place + period[owner]]
        first = np.cumsum(sizes) - sizes
        left = differs & (place < at[owner])
        right = differs & (place >= at[owner])
        return (
            np.maximum.reduceat(np.where(left, place + 1, start[owner]), first),
            np.minimum.reduceat(np.where(right, place, (end - period)[owner]), first) + period,
        )

    def __call__(self, start, middle, end) -> tuple[np.ndarray, Runs]:
        """The runs between each start and end that cross the middle, with the place of theirs."""
        owners, found = [], []
        # A run of four periods has two of them on one side of the middle.
        for right in (True, False):
            half = (end - middle if right else middle - start) // 2
            most = np.minimum(half, (end - start) // FOLD)
            owner = np.repeat(np.arange(len(start)), most)
            period = spread(np.ones(len(start), int), most)
            m, words = middle[owner], self.words
            step = period if right else -period
            some = np.flatnonzero((words[m - 1] == words[m - 1 + step]) & (words[m] == words[m + step]))
            owner, period = owner[some], period[some]
            at = middle[owner] if right else middle[owner] - 2 * period
            some = self._square(at, period)
            owner, period, at = owner[some], period[some], at[some]
            while len(owner):
                # The smallest period is one that no smaller one explains.
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                o, p = owner[first], period[first]
                low, high = self._extent(start[o], end[o], at[first], p)
                true = high >= at[first] + 2 * p
                run = true & (high - low >= np.maximum(LEAST, FOLD * p))
                owners.append(o[run])
                found.append(Runs(low[run], high[run], p[run]))
                group = np.repeat(np.arange(len(first)), np.diff(first, append=len(owner)))
                left = ~(true[group] & (at >= low[group]) & (at + 2 * period <= high[group]))
                left[first] = False
                owner, period, at = owner[left], period[left], at[left]
        return np.concatenate(owners or [np.empty(0, int)]), _joined(found)


def _joined(found: list[Runs]) -> Runs:
    return Runs(*(np.concatenate([np.empty(0, int), *x]) for x in zip(*found, strict=True))) if found else Runs(*[np.empty(0, int)] * 3)


def _longest(runs: Runs) -> Runs:
    """The runs that lie in no other one of the same period, by start and period."""
    order = np.lexsort((-runs.end, runs.start, runs.period))
    start, end, period = (x[order] for x in runs)
    # Ends are raised by period, so that the largest end so far is one of the same period.
    raised = end + np.unique(period, return_inverse=True)[1] * (int(end.max(initial=0)) + 1)
    so_far = np.maximum.accumulate(np.r_[-1, raised])[:-1]
    kept = raised > so_far
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def runs_of(words: np.ndarray, text: np.ndarray) -> Runs:
    """The runs of at least six words and four periods within texts.

    ``words`` are numbers from 0, equal for equal words, and ``text`` numbers their texts upwards.
    """
    start, sizes = recurring(words, text)
    place = spread(start, sizes)
    stretch = np.repeat(np.arange(len(start)), sizes)
    words = np.unique(words[place], return_inverse=True)[1] if len(place) else place
    crossing, found = Crossing(words), []
    for first, middle, end, places, counts in symbols(words, stretch):
        large = np.flatnonzero(end - first >= LEAST)
        owner, runs = crossing(first[large], middle[large], end[large])
        owner = large[owner]
        # Each run stands at every place of its symbol.
        times = counts[owner]
        moved = places[spread((np.cumsum(counts) - counts)[owner], times)] - np.repeat(first[owner], times)
        found.append(Runs(np.repeat(runs.start, times) + moved, np.repeat(runs.end, times) + moved, np.repeat(runs.period, times)))
    runs = _joined(found)
    # From places among the stretches back to places among all words.
    return _longest(Runs(place[runs.start], place[runs.end - 1] + 1, runs.period)) if len(place) else runs


class Numbers(dict):
    """A number for each word, given when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _looked_at(batches: Iterator[pa.RecordBatch], collapse: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in slices(map(len, texts), SLICE_BYTES):
            split = [t.split() for t in texts[part]]
            borders = np.cumsum([0] + [len(x) for x in split])
            numbers = Numbers()
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, borders[-1])
            text = np.repeat(np.arange(len(split)), np.diff(borders))
            runs = runs_of(words, text)
            owner = text[runs.start]
            ends = np.searchsorted(owner, np.arange(len(split) + 1))
            columns = [runs.start - borders[owner], runs.end - runs.start, runs.period]
            listed = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN))
            )
            out = [batch.column(0)[part.start : part.stop], listed]
            if collapse:
                # A word goes if it lies in a run behind the run's first period.
                change = np.bincount(runs.start + runs.period, minlength=len(words) + 1) - np.bincount(runs.end, minlength=len(words) + 1)
                kept = np.cumsum(change)[:-1] == 0
                texts_kept = [
                    b" ".join(x if ends[i] == ends[i + 1] else compress(x, kept[borders[i] : borders[i + 1]].tolist()))
                    for i, x in enumerate(split)
                ]
                out.append(pa.array(texts_kept, pa.binary()))
            yield pa.RecordBatch.from_arrays(out, ["id", "runs", "collapsed"][: len(out)])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", collapse: bool = True) -> DataFrame:
    """``id``, the ``runs`` of words in each row's text, and the text ``collapsed`` to one period of each.

    Words are what stands between blanks, tabs and line ends.  A run has its smallest period at least
    four times and at least six words; ``runs`` holds its first word's number from 0, ``length`` and
    ``period`` in words, in order of start and period.  In ``collapsed`` a run keeps its first period
    only and words are joined by one blank; it is left out unless ``collapse``.  Rows are looked at on
    their own: repeated rows give repeated results, other columns are ignored whatever their names, and
    an empty table gives no rows.  Null and empty texts have no words and no runs, and collapse to an
    empty text.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>" + ", collapsed binary" * collapse
    found = rows.mapInArrow(partial(_looked_at, collapse=collapse), schema)
    return found.withColumn("collapsed", F.col("collapsed").cast("string")) if collapse else found


def summarise(found: DataFrame) -> DataFrame:
    """Per text: how many runs it has, the longest one, and digests of all runs and the collapsed text.

    Of equally long runs the first by start and period counts; without runs its columns are null.
    """
    def ordered(run):
        return F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("finer"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(F.transform("runs", ordered))).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.finer")).alias("period"),
        F.expr("longest.length * 1000 div -longest.finer").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
