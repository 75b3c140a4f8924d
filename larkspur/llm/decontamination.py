"""Find benchmark items, copied or edited, in training documents.

Seeds are all four-word sequences of the items. Where a document contains one, the
words around it are aligned with the item (Smith-Waterman, whole words), which bears
changed, missing and added words; a copy is found as long as one seed of it is left
unchanged. The places of the rarest seeds are aligned first; texts that share a common phrase
with an item but too few of its words are not aligned at all. Items of fewer than eight words are too short for that and are found as
exact copies of the whole item only. The benchmark is the query set: it is read in
blocks of bounded size, and each block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.llm.words import SpanHashes, Words, slices, words

SEED_WORDS = 4
MIN_ITEM_WORDS = 8
MIN_SCORE = 0.5
BLOCK_BYTES = 16_000_000
ENTRIES = 1_000_000


@dataclass(frozen=True)
class Items:
    """A block of benchmark items: word hashes of each, and its seeds sorted by hash with their places.

    ``codes`` are the places of all items' words in the sorted ``vocabulary``, one item after the
    other from ``first`` on; ``slack`` is how many words places may differ and still share a window.

    ``short`` has, by number of words, the hashes of whole short items, sorted, and which items they are.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]
    vocabulary: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    slack: np.ndarray


def _seed_hashes(ids: np.ndarray, length: int = SEED_WORDS) -> np.ndarray:
    at = np.arange(max(len(ids) - length + 1, 0))
    return SpanHashes(ids).of(at, at + length)


def _short_items(own: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    short = {}
    for length in range(1, MIN_ITEM_WORDS):
        which = np.array([i for i, x in enumerate(own) if len(x) == length], np.int64)
        if len(which):
            hashes = np.concatenate([_seed_hashes(own[i], length) for i in which])
            order = np.argsort(hashes, kind="stable")
            short[length] = hashes[order], which[order]
    return short


def item_block(rows: list[tuple[int, str]]) -> Items:
    w = words(pc.utf8_lower(pa.array([text for _, text in rows], pa.string())))
    own = [w.ids[a:z] for a, z in zip(w.first[:-1], w.first[1:])]
    seeds = [_seed_hashes(x) if len(x) >= MIN_ITEM_WORDS else np.zeros(0, np.uint64) for x in own]
    sizes = [len(s) for s in seeds]
    flat = np.concatenate([np.zeros(0, np.uint64), *seeds])
    order = np.argsort(flat, kind="stable")
    item = np.repeat(np.arange(len(rows)), sizes)
    place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)]).astype(np.int64)
    vocabulary, codes = np.unique(w.ids, return_inverse=True)
    return Items(np.array([i for i, _ in rows], np.int64), own, flat[order], item[order], place[order],
                 _short_items(own), vocabulary, codes, w.first, np.diff(w.first) // 8 + 1)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark, a bounded number of bytes at a time."""
    held, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select(
            F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield item_block(held)
            held, size = [], 0
    if held:
        yield item_block(held)


def _hits(part: pa.RecordBatch, seeds: np.ndarray):
    """Words of a slice and the places where one of the sorted ``seeds`` starts within a text."""
    w = words(pc.utf8_lower(part.column("text")))
    found = _seed_hashes(w.ids)
    rows = w.rows
    known = np.zeros(1 << 20, bool)
    known[(seeds >> np.uint64(44)).astype(np.int64)] = True
    at = np.flatnonzero(known[(found >> np.uint64(44)).astype(np.int64)])
    at = at[rows[at] == rows[at + SEED_WORDS - 1]]
    at = at[np.isin(found[at], seeds)]
    return w, rows, at, found[at]


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score (match 1, change or gap -1) and where it ends in ``text``."""
    at = np.arange(len(text) + 1)
    above, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(text == word, 1, -1))
        above = np.maximum.accumulate(row + at) - at
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def _whole(w: Words, rows: np.ndarray, short: dict) -> dict:
    """The first exact copy of every short item in every text, as (score, share, start, end)."""
    found = {}
    for length, (hashes, which) in short.items():
        here = _seed_hashes(w.ids, length)
        at = np.flatnonzero(np.isin(here, hashes))
        at = at[rows[at] == rows[at + length - 1]]
        low, high = (np.searchsorted(hashes, here[at], side) for side in ("left", "right"))
        for row, start, a, z in zip(rows[at].tolist(), (at - w.first[rows[at]]).tolist(), low.tolist(), high.tolist()):
            for item in which[a:z].tolist():
                found.setdefault((row, item), (length, 1.0, start, start + length))
    return found


def _windows(items: Items, first: np.ndarray, rows: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where an item may stand in a text, by the seeds they share: row, item, window and its rarest seed's number of items.

    Places of a text that lie close together, seen from the item's start, share one window.
    """
    low, high = (np.searchsorted(items.seeds, hashes, side) for side in ("left", "right"))
    many, found = high - low, [np.zeros((0, 4), np.int64)]
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(many) // ENTRIES)) + 1):
        n = many[some]
        entry = np.repeat(low[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = items.item[entry]
        cell = (np.repeat(at[some] - first[rows[at[some]]], n) - items.place[entry]) // items.slack[item]
        tried = np.stack([np.repeat(rows[at[some]], n), item, cell, np.repeat(n, n)], 1)
        tried = tried[np.lexsort(tried.T[::-1])]
        found.append(tried[np.append(True, (tried[1:, :3] != tried[:-1, :3]).any(1))[:len(tried)]])
    return np.concatenate(found)


def _promising(items: Items, w: Words, tried: np.ndarray, min_score: float) -> np.ndarray:
    """The windows of items of which a text has enough words at all, wherever they stand; a phrase in common is not enough."""
    code = np.minimum(np.searchsorted(items.vocabulary, w.ids), len(items.vocabulary) - 1)
    known = items.vocabulary[code] == w.ids
    here, kept = np.zeros(len(items.vocabulary), bool), [tried[:0]]
    tried = tried[np.argsort(tried[:, 0], kind="stable")]
    for mine in np.split(tried, np.flatnonzero(np.diff(tried[:, 0])) + 1):
        if len(mine):
            a, z = w.first[mine[0, 0]], w.first[mine[0, 0] + 1]
            own = code[a:z][known[a:z]]
            here[own] = True
            which, back = np.unique(mine[:, 1], return_inverse=True)
            size = items.first[which + 1] - items.first[which]
            ends = np.cumsum(size)
            word = np.repeat(items.first[which] - ends + size, size) + np.arange(ends[-1])
            shared = np.add.reduceat(here[items.codes[word]].astype(np.int64), ends - size)
            kept.append(mine[(shared >= min_score * size)[back]])
            here[own] = False
    return np.concatenate(kept)


def _leaks(part: pa.RecordBatch, items: Items, min_score: float) -> dict:
    """The best copy of each item in each text of a slice: (row, item) to (score, share, start, end)."""
    w, rows, at, hashes = _hits(part, items.seeds)
    found = _whole(w, rows, items.short)
    tried = _windows(items, w.first, rows, at, hashes)
    if len(tried):
        tried = _promising(items, w, tried, min_score)
    for row, item, cell, _ in tried[np.argsort(tried[:, 3], kind="stable")].tolist():  # rarest seeds first
        own, slack = items.words[item], int(items.slack[item])
        best = found.get((row, item), (0,))[0]
        if best == len(own):
            continue
        added = int((1 - min_score) * len(own)) + 1  # more added words would cost too much of the score
        a = max(cell * slack - added, 0) + int(w.first[row])
        z = min((cell + 1) * slack + len(own) + added + int(w.first[row]), int(w.first[row + 1]))
        if np.isin(own, w.ids[a:z]).sum() < min_score * len(own):
            continue  # too few of the item's words are here, in whatever order
        score, end = align(own, w.ids[a:z])
        if score >= min_score * len(own) and score > best:
            length, back = align(own[::-1], w.ids[a:a + end][::-1])
            offset = int(w.first[row])
            found[row, item] = (score, score / len(own), a + end - back - offset, a + end - offset)
    return found


def _search(items: Items, min_score: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _leaks(part, items, min_score)
            if found:
                keys, values = np.array(list(found)), np.array([v[1:] for v in found.values()])
                yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(keys[:, 0])),
                                       "item_id": items.ids[keys[:, 1]], "score": values[:, 0],
                                       "start_word": values[:, 1].astype(np.int64),
                                       "end_word": values[:, 2].astype(np.int64)})

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents that contain a benchmark item: one row per document and item found in it.

    Needs doc_id and text, and a benchmark with item_id and text; nulls match
    nothing, other columns are ignored. Returns doc_id, item_id, score (alignment
    score over the item's words, 1 for an exact copy) and the words of the document
    it spans. Items of fewer than eight words count only where they stand whole and
    unchanged. Repeated rows and rows without doc_id are searched like any other. Empty
    tables give an empty result. Each block of the benchmark is finished before the
    next is read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, score double, start_word long, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        found = found.unionByName(stored(texts.mapInArrow(_search(items, min_score), schema), "leaks"))
    return found


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents that contain no benchmark item, filtered where they lie."""
    clean = docs
    for items in item_blocks(spark.read.parquet(f"{folder}/benchmark.parquet")):
        clean = clean.mapInArrow(_without_leaks(items), docs.schema)
    return clean


def _without_leaks(items: Items):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            clean = np.ones(part.num_rows, bool)
            clean[[row for row, _ in _leaks(part, items, MIN_SCORE)]] = False
            yield part.filter(pa.array(clean))

    return keep
