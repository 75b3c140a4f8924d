"""Remove byte strings that occur earlier in the corpus, with bucket-pointer refinement.

Only strings that may repeat reach a task (see ``windows``). There the suffixes
of the packed strings are first put in buckets by their leading eight bytes. A
bucket is then refined by sorting its suffixes on the bucket identifiers found
at a later offset; each refinement doubles the depth to which members of a
bucket agree, and its identifiers are what the next one sorts on. A suffix alone
in its bucket is settled and never sorted again, nor is one that points to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larkspur.llm.windows import WindowKind, cut_repeats, merged
from larkspur.llm.words import flat_bytes, slices

STRINGS = WindowKind(width=100, gram=16, of_words=False, across=False)
FIRST_DEPTH = 8


def _buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifier of each key, in key order, and whether its bucket has other members."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    _, bucket, size = np.unique(keys, return_inverse=True, return_counts=True)
    return bucket, size[bucket] > 1


def refined_labels(pieces: pa.Array, kind: WindowKind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and bucket of every suffix that agrees with another one on ``width`` bytes."""
    data, offsets = flat_bytes(pieces)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[1:][rows] - np.arange(len(data))
    lead = data.astype(np.uint64)
    for step in (1, 2, 4):
        lead = (lead[:-step] << np.uint64(8 * step)) | lead[step:]
    at = np.flatnonzero(left[:len(lead)] >= FIRST_DEPTH)
    bucket = np.full(len(data) + kind.width, -1, np.int64)
    depth = FIRST_DEPTH
    labels, crowded = _buckets(lead[at])
    while True:
        at, labels = at[crowded], labels[crowded]
        bucket[:] = -1
        bucket[at] = labels
        if depth == kind.width:
            return rows[at], at - offsets[rows[at]], labels
        deeper = min(2 * depth, kind.width)
        pointer = bucket[at + deeper - depth]
        open_ = (left[at] >= deeper) & (pointer >= 0)
        at, labels = at[open_], labels[open_]
        labels, crowded = _buckets((labels << 32) | pointer[open_])
        depth = deeper


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, copy, spans in zip(*(batch.column(c).to_pylist() for c in
                                                   ("doc_id", "text", "copy", "spans"))):
                data = text.encode()
                gone = merged([(s["start"], s["end"]) for s in spans or ()])
                if copy and len(data) >= width:
                    gone = [(0, len(data))]
                kept, at = [], 0
                for start, end in gone:
                    kept.append(data[at:start])
                    at = end
                kept = b"".join(kept + [data[at:]])
                rows.append((doc_id, len(data), sum(z - a for a, z in gone), len(gone),
                             hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])

    return cut


def remove_repeated_strings(docs: DataFrame, kind: WindowKind = STRINGS) -> DataFrame:
    """Per document, its UTF-8 bytes without those covered by a 100-byte string that starts earlier too.

    Earlier means in a document with a smaller doc_id, or further left in the
    same one. Needs an integer doc_id and text (null: empty); other columns are
    ignored. Rows that are repeated whole are one document and keep a row each; a row
    without doc_id keeps all its bytes and takes none from others. Returns doc_id, n_bytes, n_removed, n_spans (removed
    runs), kept_sha256 and kept_bytes; these are bytes because a cut may fall
    inside a character. Texts under 100 bytes stay whole; an empty table gives
    an empty result.
    """
    return cut_repeats(docs, kind, refined_labels, _cut(kind.width),
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                       "kept_bytes binary")


def run_string_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what ``remove_repeated_strings`` keeps of each document."""
    return remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept_bytes")
