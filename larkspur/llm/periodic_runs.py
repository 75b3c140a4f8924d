"""Find stretches of text that repeat with a period, and collapse them to one period.

Two places of a text belong to one class at length L if the same L words follow both.
Taken by falling length, classes only ever merge, so a union-find over ordered
position sets follows them all. Places that become neighbours in a set at length L
and lie at most L words apart start a repetition with exactly that distance as its
smallest period: a smaller one would have put another place between them. It ends
L words after the second place, and its start is the first place that gives this
period and end.

A run has at least 12 words and two periods, so its first place shares six words or
more with the next. Texts in which no six words repeat are done after one sort.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.words import SpanHashes, flat_bytes, mix, slices, words

LEAST_WORDS = 12
LEAST_MATCH = LEAST_WORDS // 2


def _texts_with_repeats(column: pa.Array) -> np.ndarray:
    """Rows in which some six words may occur twice; hashes that agree by chance only add rows."""
    found = words(column)
    rows = found.rows
    starts = np.arange(max(len(rows) - LEAST_MATCH + 1, 0))
    starts = starts[rows[starts] == rows[starts + LEAST_MATCH - 1]]
    keys = SpanHashes(found.ids).of(starts, starts + LEAST_MATCH) ^ mix(rows[starts])
    order = np.argsort(keys)
    return np.unique(rows[starts[order[1:][keys[order[1:]] == keys[order[:-1]]]]])


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of what follows them, and how many symbols each shares with the place before it.

    The last symbol of each text is unique, so nothing matches beyond it. Ranks are refined for twice as
    many symbols each time; only places that still share their rank are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    fresh = np.ones(n, bool)
    fresh[1:] = symbols[order[1:]] != symbols[order[:-1]]
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    ranks = [rank]
    while not fresh.all():
        shared = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))  # slots of classes with two places or more
        places = order[shared]
        ahead = np.minimum(places + (1 << (len(ranks) - 1)), n - 1)
        keys = rank[places].astype(np.int64) * n + rank[ahead]
        moved = np.argsort(keys, kind="stable")
        order[shared], keys = places[moved], keys[moved]
        fresh = np.ones(n, bool)
        fresh[shared[1:]] = keys[1:] != keys[:-1]
        rank = rank.copy()
        rank[order[shared]] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))[shared]
        ranks.append(rank)
    common = np.zeros(n, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        same = ranks[level][order[1:] + common[1:]] == ranks[level][order[:-1] + common[1:]]
        common[1:] += same.astype(np.int64) << level
    return order, common


def _near_places(order: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same, without places that have no match as near as their longest match is long.

    Such a place is in no pair, and cannot stand between two that are: it would be near enough to both.
    """
    n = len(order)
    longest = np.maximum(common, np.append(common[1:], 0))
    group = np.cumsum(common < LEAST_MATCH)
    by_place = np.lexsort((order, group))
    gaps = np.where(np.diff(group[by_place]) == 0, np.diff(order[by_place]), n)
    nearest = np.empty(n, np.int64)
    nearest[by_place] = np.minimum(np.append(n, gaps), np.append(gaps, n))
    kept = np.flatnonzero((nearest <= longest) & (longest >= LEAST_MATCH))
    if not len(kept):
        return kept, kept
    between = np.minimum.reduceat(common[:kept[-1] + 1], np.append(0, kept[:-1] + 1))
    return order[kept], between


def _pairs(order: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(place, next place, shared length) whenever two places near enough become neighbours in a class."""
    classes = list(range(len(order)))
    places = [[p] for p in order.tolist()]

    def find(slot: int) -> int:
        while classes[slot] != slot:
            classes[slot] = slot = classes[classes[slot]]
        return slot

    slots = np.flatnonzero(common[1:] >= LEAST_MATCH) + 1
    slots = slots[np.argsort(-common[slots], kind="stable")]
    for slot, length in zip(slots.tolist(), common[slots].tolist()):
        large, small = find(slot - 1), find(slot)
        if len(places[large]) < len(places[small]):
            large, small = small, large
        into, moving = places[large], places[small]
        at = [bisect(into, p) for p in moving]
        for i, (p, k) in enumerate(zip(moving, at)):
            if k and (not i or at[i - 1] != k) and p - into[k - 1] <= length:
                yield into[k - 1], p, length
            if k < len(into) and (i + 1 == len(at) or at[i + 1] != k) and into[k] - p <= length:
                yield p, into[k], length
        for p, k in zip(reversed(moving), reversed(at)):
            into.insert(k, p)
        classes[small], places[small] = large, None


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as words: rows of (start, length, period), by start, then period."""
    if not texts:
        return []
    lengths = np.array([len(t) for t in texts])
    firsts = np.cumsum(lengths + 1) - lengths - 1
    ids = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    kinds = int(ids.max(initial=0)) + 2
    rows = np.repeat(np.arange(len(texts)), lengths + 1)
    symbols = np.zeros(len(rows), np.int64)
    ends = firsts + lengths
    inside = np.ones(len(rows), bool)
    inside[ends] = False
    symbols[inside] = ids + 1
    symbols += rows * kinds  # the same word in two texts counts as two; 0 of a text ends it
    pairs = np.array(list(_pairs(*_near_places(*_suffixes(symbols)))), np.int64).reshape(-1, 3)
    starts, periods, stops = pairs[:, 0], pairs[:, 1] - pairs[:, 0], pairs[:, 1] + pairs[:, 2]
    order = np.lexsort((starts, periods, stops))
    starts, periods, stops = starts[order], periods[order], stops[order]
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(stops) != 0) | (np.diff(periods) != 0)
    found = np.stack([starts, stops - starts, periods], 1)[first & (stops - starts >= LEAST_WORDS)]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    at = np.searchsorted(found[:, 0], np.append(firsts, len(rows)))
    return [found[at[i]:at[i + 1]] - [firsts[i], 0, 0] for i in range(len(texts))]


def collapsed(text: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by single spaces."""
    if not len(runs):
        return b" ".join(text)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        column = part.column("text")
        data, offsets = flat_bytes(column)
        split = [data[a:z].tobytes().split() for a, z in zip(offsets[:-1], offsets[1:])]
        repeating = _texts_with_repeats(column).tolist()
        runs = dict(zip(repeating, runs_of([split[i] for i in repeating])))
        none = np.zeros((0, 3), np.int64)
        per_text = [runs.get(i, none) for i in range(len(split))]
        flat = np.concatenate(per_text) if per_text else none
        items = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
        bounds = pa.array(np.append(0, np.cumsum([len(r) for r in per_text])), pa.int32())
        yield pa.record_batch({
            "doc_id": part.column("doc_id"), "n_words": pa.array([len(t) for t in split], pa.int64()),
            "runs": pa.ListArray.from_arrays(bounds, items),
            "collapsed_text": pa.array([collapsed(t, r) for t, r in zip(split, per_text)], pa.binary()).cast(pa.string())})


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each of them cut to its first period.

    Needs doc_id and text; other columns are ignored. A run is a longest possible stretch
    of words in which words one period apart are equal, at least 12 words and two periods
    long; the period is its smallest. Returns one row per row of ``docs``: doc_id, n_words,
    runs (start, length and period in words, by start, then period) and collapsed_text (the kept
    words joined by single spaces). Texts are handled whole. An empty or null text has no runs and an
    empty collapsed_text; repeated rows and null ids are judged like others; an empty table gives
    an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_find, "doc_id long, n_words long, "
                                   "runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
