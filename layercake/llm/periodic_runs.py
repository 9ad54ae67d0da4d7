"""Stretches of words that repeat with a fixed period, found on a grammar of each text.

Re-Pair replaces repeated pairs of neighbouring symbols by a new symbol until no pair is left
twice. The result is a small grammar whose symbols stand for stretches of words. Every run lies
whole in some symbol, across the border of that symbol's two parts, so it is enough to look at
each symbol's border once. What is found there holds wherever the symbol occurs.

Many texts are worked on at once with numpy. A pair is replaced wherever no overlapping pair is
more frequent, which takes few rounds; what is left of a text is joined by a balanced tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.words import map_texts, mix, text_blocks

#: A run repeats its period at least so often.
LEAST_REPEATS = 3
LEAST_WORDS = 24
#: Periods of so many border positions are tried at once.
TRIED_AT_ONCE = 2_000_000

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass(frozen=True)
class Symbols:
    """Symbols of two parts: where one occurrence of each starts, is divided and ends, and all places where it occurs."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    places: np.ndarray
    #: For each place, the number of its symbol; sorted.
    symbol: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all words between ASCII white space, offset of each text's first word); nulls have none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    found = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(found.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return words.filter(found), before[offsets - offsets[0]]


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Small numbers for equal keys."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _chosen(pair: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which pairs to replace: none overlaps a chosen one or one of higher rank. Pairs of rank -1 are none."""
    n = len(pair)
    at = np.arange(n)
    again = np.zeros(n + 1, bool)
    again[1:-1] = (pair[1:] == pair[:-1]) & (rank[1:] >= 0) & (rank[:-1] >= 0)
    before = np.concatenate([[-1], rank[:-1]])
    after = np.concatenate([rank[1:], [-1]])
    # Within a stretch of one repeated symbol every other pair is taken.
    first = np.maximum.accumulate(np.where(again[:-1], 0, at))
    offset = at - first - (before[first] > rank[first])
    return (rank >= 0) & (offset >= 0) & (offset % 2 == 0) & (again[1:] | (after < rank))


def build_grammar(words: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, list[Symbols]]:
    """(where the symbols begin that are left of the texts, the symbols of ``least`` or more words made on the way).

    ``words`` are the numbered words of all texts, ``rows`` the offset of each text. Pairs count within their text.
    """
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end = start + 1
    begins = np.ones(len(words), bool)
    # Whether each symbol and the next are still neighbours that may form a repeated pair.
    joined = np.append(text[1:] == text[:-1], False)[: len(words)]
    names = int(words.max(initial=0)) + 1
    made = []
    while joined.any():
        at = np.flatnonzero(joined)
        codes = _numbered((text[at] * names + symbol[at]) * names + symbol[at + 1])
        counts = np.bincount(codes)
        repeated = counts[codes] >= 2
        joined[at[~repeated]] = False
        # A pair that occurs once never becomes part of a repeated one, so its symbols are left as they are.
        at, codes = at[repeated], codes[repeated]
        pair, rank = np.full(len(joined), -1), np.full(len(joined), -1)
        pair[at] = codes
        rank[at] = (counts[codes] << 32) + (mix(codes.astype(np.uint64)) >> np.uint64(33)).astype(np.int64)
        kept = joined.copy()
        kept[1:] |= joined[:-1]
        symbol, start, end, text, joined, pair, rank = (x[kept] for x in (symbol, start, end, text, joined, pair, rank))
        left = np.flatnonzero(_chosen(pair, rank))
        if not len(left):
            break
        long = left[end[left + 1] - start[left] >= least]
        if len(long):
            long = long[np.argsort(pair[long], kind="stable")]
            _, first, number = np.unique(pair[long], return_index=True, return_inverse=True)
            one = long[first]
            made.append(Symbols(start[one], start[one + 1], end[one + 1], start[long], number))
        begins[start[left + 1]] = False
        symbol[left] = names + pair[left]
        end[left], joined[left] = end[left + 1], joined[left + 1]
        names += len(counts)
        rest = np.ones(len(symbol), bool)
        rest[left + 1] = False
        symbol, start, end, text, joined = (x[rest] for x in (symbol, start, end, text, joined))
    return np.flatnonzero(begins), made


def join_left_over(begins: np.ndarray, rows: np.ndarray) -> Symbols:
    """A balanced tree of symbols over those left of each text."""
    firsts = np.searchsorted(begins, rows)
    counts = np.diff(firsts)
    number = np.arange(len(begins)) - np.repeat(firsts[:-1], counts)
    last = np.repeat(firsts[1:], counts)
    at = np.flatnonzero(number)
    # The lowest bit of a border's number says how high in the tree it is.
    reach = number[at] & -number[at]
    ends = np.append(begins, rows[-1])
    start, end = begins[at - reach], ends[np.minimum(at + reach, last[at])]
    return Symbols(start, begins[at], end, start, np.arange(len(at)))


def _stretch(words: np.ndarray, start: int, end: int, at: int, period: int) -> tuple[int, int]:
    """The longest stretch with this period between ``start`` and ``end`` that holds the words at ``at`` and a period later."""
    right, step = at, 64
    while right < end - period:
        stop = min(right + step, end - period)
        differs = words[right:stop] != words[right + period : stop + period]
        if differs.any():
            right += int(differs.argmax())
            break
        right, step = stop, 4 * step
    left, step = at, 64
    while left > start:
        stop = max(left - step, start)
        differs = (words[stop:left] != words[stop + period : left + period])[::-1]
        if differs.any():
            left -= int(differs.argmax())
            break
        left, step = stop, 4 * step
    return left, right + period


def _candidates(words: np.ndarray, symbols: Symbols, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(symbol, period, place) where a run over the symbol's border may hold the word at the place and a period later.

    At least half of a run lies on one side of the border, where it holds one and a half periods or
    more. There, ``least / 6`` words beside the border equal those one period on.
    """
    width = max(1, least // 6)
    padded = np.concatenate([words, np.zeros(width, words.dtype)]).astype(np.uint64)
    grams = np.zeros(len(words), np.uint64)
    for i in range(width):
        grams = mix(grams + padded[i : i + len(words)] + np.uint64(1))
    for side, part in ((1, symbols.end - symbols.middle), (-1, symbols.middle - symbols.start)):
        most = np.minimum((symbols.end - symbols.start) // LEAST_REPEATS, 2 * part // 3)
        most[(2 * part < least) | (symbols.end - symbols.start < least)] = 0
        able = np.flatnonzero(most)
        starts = np.searchsorted(np.cumsum(most[able]), np.arange(0, most.sum() + 1, TRIED_AT_ONCE))
        for lo, hi in zip(starts, [*starts[1:], len(able)], strict=True):
            some = able[lo:hi]
            symbol = np.repeat(some, most[some])
            period = np.arange(len(symbol)) - np.repeat(np.cumsum(most[some]) - most[some], most[some]) + 1
            at = symbols.middle[symbol] if side > 0 else symbols.middle[symbol] - width
            same = np.flatnonzero(grams[at] == grams[at + side * period])
            symbol, period, at = symbol[same], period[same], at[same]
            at = at if side > 0 else at - period
            # A run's further words on this side must agree as well; a few of them rule most periods out.
            needed = np.maximum((least + 1) // 2, (3 * period + 1) // 2) - period
            for i in range(width, 4 * width):
                other = at + i if side > 0 else at + width - 1 - i
                inside = needed > i
                same = ~inside | (words[np.where(inside, other, 0)] == words[np.where(inside, other + period, 0)])
                symbol, period, at, needed = (x[same] for x in (symbol, period, at, needed))
            yield symbol, period, at


def _border_runs(words: np.ndarray, symbols: Symbols, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbol, start, end, period) of all runs that cross the symbols' borders, as far as they lie inside."""
    tried = [np.concatenate(x) for x in zip(*_candidates(words, symbols, least), strict=True)]
    symbol, period, at = tried if tried else [np.zeros(0, np.int64)] * 3
    order = np.lexsort((period, symbol))
    symbol, period, at = symbol[order], period[order], at[order]
    found: list[tuple[int, int, int, int]] = []
    limits = np.append(np.flatnonzero(np.diff(symbol, prepend=-1)), len(symbol)).tolist()
    for lo, hi in zip(limits, limits[1:], strict=False):
        s = int(symbol[lo])
        start, middle, end = int(symbols.start[s]), int(symbols.middle[s]), int(symbols.end[s])
        periods, places = period[lo:hi], at[lo:hi]
        here: list[tuple[int, int, int]] = []
        while len(periods):
            p, place = int(periods[0]), int(places[0])
            periods, places = periods[1:], places[1:]
            if words[place] != words[place + p]:
                continue
            a, b = _stretch(words, start, end, place, p)
            if b - a < max(least, LEAST_REPEATS * p) or any(x <= a and b <= y for x, y, _ in here):
                # Too short, or a multiple of a smaller period.
                continue
            here.append((a, b, p))
            # Where a longer period fits into this run twice over, it can only be a multiple of this one.
            reach = np.where(places >= middle, b - middle, middle - a)
            other = (periods < 2 * p) | (reach < periods + p)
            periods, places = periods[other], places[other]
        found += [(s, *run) for run in here]
    return tuple(np.array(x, np.int64) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def find_runs(words: np.ndarray, rows: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run in the numbered words of all texts, by start, then period."""
    begins, made = build_grammar(words, rows, least)
    parts = []
    for symbols in [*made, join_left_over(begins, rows)]:
        symbol, start, end, period = _border_runs(words, symbols, least)
        # From the one occurrence that was looked at to all of them.
        lo, hi = np.searchsorted(symbols.symbol, symbol), np.searchsorted(symbols.symbol, symbol, "right")
        times = hi - lo
        place = np.repeat(lo, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        moved = symbols.places[place] - np.repeat(symbols.start[symbol], times)
        parts.append((np.repeat(start, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)))
    start, end, period = (np.concatenate(x) for x in zip(*parts, strict=True))
    # A run also shows in part in symbols that hold only a piece of it; the longest of one period is the run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.ones(len(start), bool)
    whole[1:] = period[1:] * (len(words) + 1) + end[1:] > reach[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def with_runs(documents: DataFrame, *, text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed`` in place of any columns so named.

    A run is a stretch of ``least_words`` words or more that repeats its smallest period three times
    or more and goes on for as long as it can; words between ASCII white space are compared as they
    are. ``runs`` holds (start, length, period), counted in words from 0, by start, then period.
    ``collapsed`` has what is left when each run keeps its first period only, joined by single spaces.
    Null, empty and short texts have no runs; ``collapsed`` is never null. Repeated rows are kept.
    """
    if least_words < LEAST_REPEATS:
        raise ValueError(f"a run has at least {LEAST_REPEATS} words")
    docs = documents.drop("runs", "collapsed").withColumns({"runs": F.lit(None).cast(RUNS), "collapsed": F.lit(None).cast("string")})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            words, rows = split_words(block.column(text_col))
            start, end, period = find_runs(_numbered(words), rows, least_words)
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, start + period, 1)
            np.add.at(gone, end, -1)
            kept = np.cumsum(gone[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[rows]
            lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
            text = np.searchsorted(rows, start, "right") - 1
            values = pa.StructArray.from_arrays([pa.array(x) for x in (start - rows[text], end - start, period)], fields=list(_RUNS.value_type))
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, rows), pa.int32()), values)
            at = block.num_columns - 2
            block = block.set_column(at, "runs", runs.cast(_RUNS))
            yield block.set_column(at + 1, "collapsed", pc.binary_join(lists, " ").cast(pa.string()))

    return map_texts(docs, search, docs.schema)
