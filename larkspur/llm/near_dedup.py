"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

One-permutation hashing: one hash per shingle sorts it into a bin, the smallest
of each bin is the signature, and empty bins copy a bin chosen by a hash of
their own number (optimal densification). Documents whose signatures agree on a
whole band share a bucket. Each bucket compares its members with two centres,
those that share most buckets with others, instead of with each other, which
covers every pair of a bucket of up to three. Members of larger buckets also
meet in finer ones, whose documents agree on two to six bands in a row, so that
groups mixed in one bucket find centres of their own. Each candidate is then
confirmed on the full shingle sets. The pairs compared grow with the number of
documents, not with the square of a group.

Two documents may be far from every centre but close to each other, as in texts
that share boilerplate. So members of a large bucket that still holds several
groups are joined on their rarest shingles: two sets that are similar enough have
one of these in common (prefix filter), which misses no pair. Members of one group
are linked already and are not compared again.

Documents with equal shingle sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.storage import id_marks, packed_texts, stored, with_mark
from larkspur.llm.words import SLICE_BYTES, SpanHashes, mix, slices, words
from larkspur.operators.graph import connected_components

SHINGLE_WORDS = 5
BINS = 128
BAND_ROWS = 5
BANDS = BINS // BAND_ROWS
MIN_PERCENT = 85
STAGE_MIN_PERCENT = 80
CENTRES = 2
FINER_BANDS = (2, 3, 4, 6)
COUNTER_BITS = 20

_DONORS = (mix(np.arange(BINS * 4096)) >> np.uint64(57)).astype(np.int64).reshape(4096, BINS)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    w = words(texts, lower=True)
    hashes = SpanHashes(w.ids)
    for a, z in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        at = np.arange(a, max(a + 1, z - SHINGLE_WORDS + 1)) if z > a else np.zeros(0, np.int64)
        yield np.unique(hashes.of(at, np.minimum(at + SHINGLE_WORDS, z)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per bin for a non-empty sorted set; the leading bits of a hash are its bin."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    used, at = np.unique(bins, return_index=True)
    values = np.zeros(BINS, np.uint64)
    values[used] = shingles[at]
    filled = np.zeros(BINS, bool)
    filled[used] = True
    empty = np.flatnonzero(~filled)
    turn = 0
    while len(empty):
        donor = _DONORS[turn % len(_DONORS)][empty]
        found = filled[donor]
        values[empty[found]] = values[donor[found]]
        empty = empty[~found]
        turn += 1
    return values


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        counts, whole, bands = [], [], []
        for doc_id, shingles in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"))):
            counts.append(len(shingles))
            if not len(shingles):
                whole.append(doc_id)
                bands.append(np.zeros(0, np.int64))
                continue
            whole.append(int(mix(np.array([shingles.sum(), len(shingles)], np.uint64)).sum().view(np.int64)))
            rows = signature(shingles)[:BANDS * BAND_ROWS]
            starts = np.arange(0, BANDS * BAND_ROWS, BAND_ROWS)
            bands.append((SpanHashes(rows).of(starts, starts + BAND_ROWS) + mix(starts)).view(np.int64))
        yield pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
                               "whole": pa.array(whole, pa.int64()),
                               "bands": pa.array(bands, pa.list_(pa.int64()))})


def _confirm(min_percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release = zstandard.ZstdDecompressor().decompress
        for part in slices(batches, "left", SLICE_BYTES // 4):
            a, b = part.column("a").to_pylist(), part.column("b").to_pylist()
            packed = dict(zip(a + b, part.column("left").to_pylist() + part.column("right").to_pylist()))
            texts = pa.record_batch({"node": list(packed), "text": [release(x).decode() for x in packed.values()]})
            sets = {node: shingles for some in slices([texts])
                    for node, shingles in zip(some.column("node").to_pylist(), shingle_sets(some.column("text")))}
            keep = []
            for left, right in zip(map(sets.get, a), map(sets.get, b)):
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(both > 0 and 100 * both >= min_percent * (len(left) + len(right) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _finer(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members of every bucket that its centres do not cover pair by pair, in buckets that agree on further bands."""
    crowded = shared.where(F.col("size") > CENTRES + 1).select("node", "band").join(nodes, "node")
    around = F.concat("bands", "bands")
    keys = F.array(*[F.xxhash64(F.lit(depth), "band", F.slice(around, F.col("band") + 1, depth)) for depth in FINER_BANDS])
    members = crowded.select(F.explode(keys).alias("bucket"), "node")
    return members.join(members.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket")


def _candidates(members: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of a member and a centre of one bucket; sets too unequal in size to be similar enough are left out."""
    order = Window.partitionBy("bucket").orderBy(F.desc("weight"), "node")
    centre = (members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= CENTRES)
              .select("bucket", F.col("node").alias("centre"), F.col("n_shingles").alias("n_centre")))
    alike = 100 * F.least("n_shingles", "n_centre") >= min_percent * F.greatest("n_shingles", "n_centre")
    return (members.join(centre, "bucket").where((F.col("node") != F.col("centre")) & alike)
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def _likely(texts: DataFrame, ends: DataFrame) -> DataFrame:
    """Texts that may be among ``ends``, so that most others need not be moved to find out."""
    return with_mark(texts.where("doc_id is not null"), id_marks(ends))


def _links(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. Texts travel compressed, a third the size of their sets."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    packed = stored(packed_texts(_likely(texts, ends)).join(ends, "doc_id"), "near_texts")
    left = packed.select(F.col("doc_id").alias("a"), F.col("packed").alias("left"))
    right = packed.select(F.col("doc_id").alias("b"), F.col("packed").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(_confirm(min_percent), "a long, b long"))


def _ungrouped(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Members of every bucket that was not compared pair by pair and holds several components."""
    crowded = shared.where(F.col("size") > CENTRES + 1).select("bucket", "node").join(components, "node")
    mixed = (crowded.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    return crowded.join(mixed, "bucket").select("node", "n_shingles", "component").distinct()


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << COUNTER_BITS, np.int64)
    for part in slices(batches):
        for shingles in shingle_sets(part.column("text")):
            np.add.at(totals, _counters(shingles), 1)
    seen = np.flatnonzero(totals)
    yield pa.record_batch({"counter": seen, "n": totals[seen]})


def _rarest(totals: np.ndarray, min_percent: int):
    """As many of the rarest shingles of each text as a similar set of any size may lack, and one more."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = []
            for shingles in shingle_sets(part.column("text")):
                order = np.lexsort((shingles, totals[_counters(shingles)]))
                most = len(shingles) + min_percent * -len(shingles) // 100 + 1
                found.append(shingles[order[:most]].view(np.int64))
            yield pa.record_batch({"node": part.column("doc_id"), "rarest": pa.array(found, pa.list_(pa.int64()))})

    return rarest


def _rare_pairs(members: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Every pair of members of different components that may be similar enough, by their rarest shingles.

    All sets are sorted alike, rarest shingle first. The first one that a similar pair
    has in common lies early in both sets, and earlier still in the smaller one; what
    follows it bounds how much the two can share. Within a shingle, members of
    its largest component do not meet each other.
    """
    likely = _likely(texts, members.select(F.col("node").alias("doc_id")))
    # A fixed number of counters, shared by shingles of equal leading bits: any order finds all pairs, a good one few others.
    rows = (likely.mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
            .where("n > 1").select(F.col("counter").cast("int"), F.least("n", F.lit(2 ** 31 - 1)).cast("int").alias("n"))
            .toPandas())
    totals = np.zeros(1 << COUNTER_BITS, np.int32)
    totals[rows["counter"]] = rows["n"]
    early = stored(likely.mapInArrow(_rarest(totals, min_percent), "node long, rarest array<long>").join(members, "node")
                   .select("node", "component", "n_shingles", F.posexplode("rarest").alias("place", "shingle")),
                   "near_rarest")
    largest = (early.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                       F.count(F.lit(1)).alias("components"))
               .where("components > 1").select("shingle", "largest"))
    met = early.join(largest, "shingle").withColumn("outside", F.col("component") != F.col("largest")).drop("largest")
    first = F.expr(f"place <= n_shingles - ({2 * min_percent} * n_shingles + {99 + min_percent}) div {100 + min_percent}")
    sides = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    small = met.where(first).select("shingle", F.explode(sides).alias("outside"), F.col("node").alias("a"),
                                    F.col("component").alias("of_a"), F.col("n_shingles").alias("n_a"),
                                    F.col("place").alias("at_a"))
    shared = F.least(F.col("n_a") - F.col("at_a"), F.col("n_shingles") - F.col("place"))
    fits = ((F.col("of_a") != F.col("component")) & (F.struct("n_a", "a") < F.struct("n_shingles", "node"))
            & ((100 + min_percent) * shared >= min_percent * (F.col("n_a") + F.col("n_shingles"))))
    return (small.join(met, ["shingle", "outside"]).where(fits)
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Component of every document in the graph of near-duplicate links.

    Two documents are linked when their sets of five-word shingles (A-Z folded)
    have at least ``min_percent`` of their union in common. Needs a unique integer
    doc_id and text; other columns are ignored. Returns doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (whether that is the
    document itself). A text of one to four words is a single shingle; one without
    words, or null, is linked with nothing. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, whole long, bands array<long>"),
                      "near_sketches")
    nodes = sketches.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    exploded = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    sizes = exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(exploded.join(sizes, "bucket"), "near_buckets")
    result = sketches.join(nodes.drop("bands"), ["whole", "n_shingles"])
    if shared.isEmpty():
        return result.select("doc_id", "n_shingles", F.col("node").alias("component_id"),
                             (F.col("node") == F.col("doc_id")).alias("kept"))
    weights = (shared.groupBy("node").agg(F.sum("size").alias("weight"))
               .join(nodes.select("node", "n_shingles"), "node"))
    members = (shared.select("bucket", "node").unionByName(_finer(shared, nodes.select("node", "bands")))
               .join(weights, "node"))
    pairs = stored(_candidates(members, min_percent), "near_pairs")
    links = stored(_links(pairs, texts, min_percent), "near_links")
    groups = connected_components(links).select("node", "root")
    component = F.coalesce("root", "node")
    components = nodes.select("node", "n_shingles").join(groups, "node", "left").select(
        "node", "n_shingles", component.alias("component"))
    members = stored(_ungrouped(shared, components), "near_ungrouped")
    if not members.isEmpty():
        more = stored(_rare_pairs(members, texts, min_percent).join(pairs, ["a", "b"], "left_anti"), "near_rare_pairs")
        if not more.isEmpty():
            groups = connected_components(links.unionByName(_links(more, texts, min_percent))).select("node", "root")
    return (result.join(groups, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: of each group of documents at least 80 % alike, the one with the smallest doc_id."""
    kept = near_duplicate_groups(docs, STAGE_MIN_PERCENT).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
