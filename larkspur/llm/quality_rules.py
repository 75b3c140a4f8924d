"""Keep or reject documents by countable rules and by how their n-grams are distributed.

Byte n-grams are hashed into a fixed number of buckets. Two multinomials are
counted over them: one over the documents trusted as good, one over the whole
corpus. A document's score is the log-likelihood ratio of the two, divided by
its number of n-grams; text that the corpus holds but trusted documents do not
(symbol noise, tables without prose, shouting) scores well below zero. The same
threshold decides for every document; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import id_marks, with_mark
from larkspur.llm.words import SpanHashes, Words, flat_bytes, mix, slices, words

BUCKET_BITS = 16
GRAM_BYTES = 4
MIN_SCORE = -0.3
PRIOR_GRAMS = 1_000.0
BROADCAST_IDS = 2_000_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def gram_buckets(data: np.ndarray, bits: int = BUCKET_BITS) -> np.ndarray:
    """Bucket of the four bytes that start at each place."""
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.int64)
    x = data.astype(np.uint32)
    x = (x[:-1] << np.uint32(8)) | x[1:]
    x = (x[:-2] << np.uint32(16)) | x[2:]
    return ((x * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for part in slices(batches):
        data, offsets = flat_bytes(part.column("text"))
        buckets = gram_buckets(data)
        own = np.ones(len(data), bool)  # n-grams that end in the text they start in
        for step in range(1, GRAM_BYTES):
            own[np.maximum(offsets[1:] - step, 0)[offsets[1:] > 0]] = False
        own = own[:len(buckets)]
        trusted = np.repeat(part.column("trusted").to_numpy(zero_copy_only=False), np.diff(offsets))[:len(buckets)]
        totals[0] += np.bincount(buckets[own], minlength=totals.shape[1])
        totals[1] += np.bincount(buckets[own & trusted], minlength=totals.shape[1])
    seen = np.flatnonzero(totals[0])
    yield pa.record_batch({"bucket": seen, "corpus": totals[0][seen], "target": totals[1][seen]})


def with_trust(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text of every document and whether it is labelled 1.

    The ids of trusted documents are sent to the texts while they are few enough for
    that; beyond, the texts that may be trusted move to them, and the others stay where they are.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    if trusted.count() <= BROADCAST_IDS:
        marked = texts.join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
        return marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    marks = id_marks(trusted)
    likely = with_mark(texts, marks).join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    return (likely.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
            .unionByName(with_mark(texts, marks, False).select("text", F.lit(False).alias("trusted"))))


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in trusted documents over its share in all of them.

    Both are counted over all their documents. Only the bucket totals, a number fixed
    beforehand, reach the driver. Without trusted documents every ratio is 0.
    """
    rows = (with_trust(docs, labels).mapInArrow(_count_grams, "bucket long, corpus long, target long")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.ones(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    corpus[rows["bucket"]] += rows["corpus"]
    target[rows["bucket"]] += rows["target"]
    common = corpus / corpus.sum()
    # Smoothed with the corpus's own shares, so that a bucket without evidence counts for nothing.
    trusted_share = (target + PRIOR_GRAMS * common) / (target.sum() + PRIOR_GRAMS)
    return (np.log(trusted_share) - np.log(common)).astype(np.float32)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; offsets past the end count as the end."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return np.diff(sums[np.minimum(offsets, len(values))])


def repeated_words(w: Words) -> np.ndarray:
    """Per text, how many words lie in a three-word window that the text has twice or more."""
    n = len(w.ids)
    if n < 3:
        return np.zeros(len(w.first) - 1, np.int64)
    rows, at = w.rows, np.arange(n - 2)
    at = at[rows[:-2] == rows[2:]]
    keys = SpanHashes(w.ids).of(at, at + 3) ^ mix(rows[at])
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    at = at[size[group] > 1]
    covered = np.zeros(n, bool)
    for step in range(3):
        covered[at + step] = True
    return row_sums(covered.astype(np.int64), w.first)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measure(ratios: np.ndarray, min_score: float):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            w = words(part.column("text"))
            data, offsets = flat_bytes(part.column("text"))
            grams = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
            weights = np.append(ratios[gram_buckets(data)], np.zeros(min(len(data), GRAM_BYTES - 1))).astype(float)
            sums = np.concatenate([np.zeros(1), np.cumsum(weights)])
            score = (sums[offsets[:-1] + grams] - sums[offsets[:-1]]) / np.maximum(grams, 1)
            inside = np.zeros(len(data) + 1, np.int64)
            np.add.at(inside, w.starts, 1)
            np.add.at(inside, w.ends, -1)
            letters = np.cumsum(inside[:-1]) * ((data & 0xC0) != 0x80)
            n_words, n_repeat = np.diff(w.first), repeated_words(w)
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_words": n_words, "word_chars": row_sums(letters, offsets),
                "n_symbols": row_sums(_SYMBOL[data], offsets),
                "n_dup_lines": pa.array([repeated_lines(t) for t in part.column("text").to_pylist()], pa.int64()),
                "n_repeat_words": n_repeat, "base_failed": failed, "kept": ~failed & (score >= min_score),
                "score": score})

    return measure


def judge_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Counts, score and verdict of every document.

    Needs doc_id and text (null: no words) and a table of labels with doc_id and
    quality, of which 1 marks trusted documents; null labels are not trusted.
    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them repeated), kept and score.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        _measure(log_ratios(texts, labels), min_score),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, score double")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts of all documents."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents that the rules keep, filtered where they lie."""
    measure = _measure(log_ratios(docs, spark.read.parquet(f"{folder}/labels.parquet")), MIN_SCORE)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for verdict in measure([part]):
                yield part.filter(verdict.column("kept"))

    return docs.mapInArrow(keep, docs.schema)
