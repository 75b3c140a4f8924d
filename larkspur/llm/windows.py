"""Find windows of a text that also occur elsewhere in a corpus.

A window is ``width`` consecutive symbols (bytes or words) of one text. Its
minimiser is the smallest hash among its ``gram``-symbol pieces. Equal windows
have equal minimisers, and consecutive windows mostly share theirs, so a run of
windows with one minimiser travels as one packed string to that minimiser's
bucket. Most of a corpus never travels: a first pass counts minimisers, and
only texts that hold one which occurs more than once are moved.

Texts that are byte for byte equal are settled beforehand by their digest. A
minimiser that occurs very often (a passage shared by much of the corpus) would
make one overlong bucket; its windows are instead sent one by one under their
own hash, which spreads them evenly, and combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import id_marks, stored, with_mark
from larkspur.llm.words import SpanHashes, byte_hashes, flat_bytes, slices, sliding_min, words

# One task easily holds this many packed strings (some 25 MB). Minimisers with more
# occurrences are spread window by window.
BUCKET_LIMIT = 50_000
CHUNK_BYTES = 1_000_000


@dataclass(frozen=True)
class WindowKind:
    """What a window is: ``width`` symbols, bytes or words, with minimisers of ``gram`` symbols.

    With ``across`` a window counts as repeated only if another text has it.
    """

    width: int
    gram: int
    of_words: bool
    across: bool


@dataclass
class Symbols:
    """The symbols of a slice: span hashes, each row's first symbol, and the byte range of each."""

    hashes: SpanHashes
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None

    def cut(self, a: int, z: int) -> bytes:
        """The bytes of symbols a to z (exclusive)."""
        if self.starts is None:
            return self.data[a:z].tobytes()
        return self.data[self.starts[a]:self.ends[z - 1]].tobytes()


def symbols(column: pa.Array, kind: WindowKind) -> Symbols:
    if kind.of_words:
        w = words(column)
        return Symbols(SpanHashes(w.ids), w.first, w.data, w.starts, w.ends)
    data, offsets = flat_bytes(column)
    return Symbols(byte_hashes(data), offsets, data, None, None)


def _minimisers(s: Symbols, kind: WindowKind) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every gram, minimiser of every window (0 where a window leaves its row), row of each symbol."""
    n = int(s.first[-1])
    rows = np.repeat(np.arange(len(s.first) - 1, dtype=np.int32), np.diff(s.first))
    if n < kind.width:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), rows
    at = np.arange(n - kind.gram + 1)
    grams = s.hashes.of(at, at + kind.gram) | np.uint64(1)
    low = sliding_min(grams, kind.width - kind.gram + 1)
    low = np.where(rows[:len(low)] == rows[kind.width - 1:], low, np.uint64(0))
    return grams, low, rows


def _count_minimisers(kind: WindowKind) -> Callable:
    """Per text and minimiser, at how many places it is one: (key, doc_id, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, low, rows = _minimisers(symbols(part.column("text"), kind), kind)
            if not len(low):
                continue
            span = kind.width - kind.gram + 1
            around = np.zeros(len(low) + 2 * (span - 1), np.uint64)
            around[span - 1:span - 1 + len(low)] = low
            places = np.flatnonzero(grams == ~sliding_min(~around, span))
            keys, owner = grams[places], rows[places]
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(new)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.record_batch({"key": keys[at].view(np.int64), "doc_id": ids[owner[at]],
                                   "n": np.diff(np.append(at, len(keys))).astype(np.int32)})

    return count


def _runs(part: pa.RecordBatch, kind: WindowKind, wanted: str):
    """Every run of windows whose minimiser is among its row's ``wanted`` keys: (row, first window, count, key)."""
    s = symbols(part.column("text"), kind)
    _, low, rows = _minimisers(s, kind)
    if not len(low):
        return s, np.zeros((0, 3), np.int64), low
    change = np.ones(len(low), bool)
    change[1:] = (low[1:] != low[:-1]) | (rows[1:len(low)] != rows[:len(low) - 1])
    at = np.flatnonzero(change)
    counts, keys, owner = np.diff(np.append(at, len(low))), low[at], rows[at]
    lists = part.column(wanted)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = np.array([len(x) if x is not None else 0 for x in lists], np.int64)
    salt = lambda row: row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    pairs = flat ^ salt(np.repeat(np.arange(len(sizes)), sizes))
    keep = (keys != 0) & np.isin(keys ^ salt(owner), pairs)
    return s, np.stack([owner[keep], at[keep], counts[keep]], 1), keys[keep]


def _pack(kind: WindowKind) -> Callable:
    """One packed string per run: (key, doc_id, start, piece)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            s, found, keys = _runs(part, kind, "keys")
            if len(found):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.record_batch({
                    "key": keys.view(np.int64), "doc_id": ids[found[:, 0]],
                    "start": found[:, 1] - s.first[found[:, 0]],
                    "piece": pa.array([s.cut(a, a + n + kind.width - 1) for _, a, n in found.tolist()],
                                      pa.binary())})

    return pack


def _spread(kind: WindowKind) -> Callable:
    """One row per window of a very frequent minimiser: (window, doc_id, start)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            s, found, _ = _runs(part, kind, "hot_keys")
            if len(found):
                total = found[:, 2]
                at = np.repeat(found[:, 1] - np.cumsum(total) + total, total) + np.arange(total.sum())
                row = np.repeat(found[:, 0], total)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.record_batch({"window": s.hashes.of(at, at + kind.width).view(np.int64),
                                       "doc_id": ids[row], "start": at - s.first[row]})

    return spread


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by key into chunks that never divide a bucket."""
    held: list[pa.RecordBatch] = []
    size = 0
    for part in slices(batches, "piece", CHUNK_BYTES // 4):
        keys = part.column("key").to_numpy()
        while part.num_rows and held:
            last = held[-1].column("key")[-1].as_py()
            same = int(np.searchsorted(keys, last, side="right"))
            if size < CHUNK_BYTES or same == part.num_rows:
                break
            if same:
                held.append(part.slice(0, same))
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
            part, keys = part.slice(same), keys[same:]
        if part.num_rows:
            held.append(part)
            size += part.get_total_buffer_size() if part.num_rows < 2 else int(
                np.sum(pa.compute.binary_length(part.column("piece")).to_numpy()))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def ranges(doc_ids: np.ndarray, starts: np.ndarray, width: int) -> pa.RecordBatch:
    """Merge removed windows, sorted by text and start, into ranges of symbols (doc_id, start, end)."""
    new = np.ones(len(starts), bool)
    new[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > starts[:-1] + width)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(starts)) - 1
    return pa.record_batch({"doc_id": doc_ids[at], "start": starts[at],
                            "end": starts[last[:len(at)]] + width})


def _judge(kind: WindowKind, classes: Callable) -> Callable:
    """Within whole buckets, the windows that are not the first of their class, as ranges."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _whole_buckets(batches):
            row, offset, label = classes(chunk.column("piece"), kind)
            docs = chunk.column("doc_id").to_numpy()[row]
            starts = chunk.column("start").to_numpy()[row] + offset
            order = np.lexsort((starts, docs, label))
            label, docs, starts = label[order], docs[order], starts[order]
            new = np.ones(len(label), bool)
            new[1:] = label[1:] != label[:-1]
            leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            later = docs > docs[leader]
            if not kind.across:
                later |= (docs == docs[leader]) & (starts > starts[leader])
            docs, starts = docs[later], starts[later]
            order = np.lexsort((starts, docs))
            if len(order):
                yield ranges(docs[order], starts[order], kind.width)

    return judge


def _with_text(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (one per doc_id) with their texts; only texts that may be among them are moved."""
    return with_mark(texts, id_marks(rows)).join(rows, "doc_id")


def repeated_ranges(texts: DataFrame, kind: WindowKind, classes: Callable, left_out: DataFrame) -> DataFrame:
    """Ranges (doc_id, start, end) of symbols covered by windows that an earlier place has too.

    ``texts`` has doc_id and text; those whose doc_id is in ``left_out`` take no part.
    ``classes(pieces, kind)`` labels the windows of packed strings so that equal windows, and
    only they, share a label.
    """
    counted = stored(texts.mapInArrow(_count_minimisers(kind), "key long, doc_id long, n int")
                     .join(left_out, "doc_id", "left_anti"), "window_keys")
    repeated = F.col("lo") < F.col("hi") if kind.across else F.col("total") > 1
    shared = stored(counted.groupBy("key")
                    .agg(F.sum("n").alias("total"), F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
                    .where(repeated).select("key", (F.col("total") > BUCKET_LIMIT).alias("hot")), "window_shared")

    def keys_of(hot: bool, name: str) -> DataFrame:
        found = counted.select("key", "doc_id").join(shared.where(F.col("hot") == hot), "key")
        return stored(found.groupBy("doc_id").agg(F.collect_list("key").alias(name)), f"window_{name}")

    packed = _with_text(texts, keys_of(False, "keys")).mapInArrow(
        _pack(kind), "key long, doc_id long, start long, piece binary")
    in_buckets = (packed.repartition("key").sortWithinPartitions("key")
                  .mapInArrow(_judge(kind, classes), "doc_id long, start long, end long"))
    if shared.where("hot").isEmpty():
        return in_buckets
    single = _with_text(texts, keys_of(True, "hot_keys")).mapInArrow(
        _spread(kind), "window long, doc_id long, start long")
    leaders = single.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("leader"))
    later = (F.col("doc_id") > F.col("leader.doc_id") if kind.across
             else F.struct("doc_id", "start") > F.col("leader"))
    # Written on its own, so that Spark can split the join where many texts have one window.
    alone = stored(single.join(leaders, "window").where(later)
                   .select("doc_id", "start", (F.col("start") + kind.width).alias("end")), "window_alone")
    return in_buckets.unionByName(alone)


def cut_repeats(docs: DataFrame, kind: WindowKind, classes: Callable, cut: Callable, schema: str) -> DataFrame:
    """Apply ``cut`` to every text with what is repeated in it.

    ``cut`` gets batches of doc_id, text, copy (whether a smaller doc_id has exactly this text) and
    spans (the repeated ranges of other texts). Texts in which nothing is repeated
    are cut where they are read; only the others are moved to meet their ranges.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    digests = known.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = stored(digests.join(first.where("first < last"), "digest").where("doc_id > first")
                    .select("doc_id").distinct(), "window_copies")
    found = repeated_ranges(known, kind, classes, copies).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    nothing = F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans")
    changes = stored(found.select("doc_id", F.lit(False).alias("copy"), "spans").unionByName(
        copies.select("doc_id", F.lit(True).alias("copy"), nothing)), "window_changes")
    marks = id_marks(changes)
    changed = with_mark(texts, marks).join(changes, "doc_id", "left").select("doc_id", "text", "copy", "spans")
    whole = with_mark(texts, marks, marked=False).select("doc_id", "text", F.lit(False).alias("copy"), nothing)
    return changed.mapInArrow(cut, schema).unionByName(whole.mapInArrow(cut, schema))


def merged(ends: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint ranges that cover the same symbols; touching ranges join."""
    out: list[list[int]] = []
    for start, end in sorted(ends):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, z) for a, z in out]
