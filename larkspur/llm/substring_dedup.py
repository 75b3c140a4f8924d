"""Remove long word sequences that an earlier document already has.

Super-k-mer partitioning: consecutive 50-word windows that share a minimiser
travel as one packed string to the minimiser's bucket, where sorting brings
equal windows together. ``windows`` does the packing; this module labels the
windows of a bucket and cuts the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larkspur.llm.windows import WindowKind, cut_repeats, merged
from larkspur.llm.words import numbered_words, slices

PASSAGES = WindowKind(width=50, gram=6, of_words=True, across=True)


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for every pair of numbers, equal only for equal pairs."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def window_labels(pieces: pa.Array, kind: WindowKind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and label of every window of packed word strings.

    Windows are told apart by their words, not by hashes: words are numbered, then
    sequences of 2, 4, 8 and more words by the numbers of their halves.
    """
    coded = pieces.dictionary_encode()  # a passage that many texts share is mostly packed alike
    numbers, first = numbered_words(coded.dictionary)
    span = 1
    while span * 2 <= kind.width:
        numbers = _paired(numbers[:-span], numbers[span:])
        span *= 2
    if span < kind.width:
        numbers = _paired(numbers[:len(numbers) - (kind.width - span)], numbers[kind.width - span:])
    code = coded.indices.to_numpy()
    counts = np.maximum(np.diff(first) - kind.width + 1, 0)[code]
    row = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, offset, numbers[first[code][row] + offset]


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, copy, spans in zip(*(batch.column(c).to_pylist() for c in
                                                   ("doc_id", "text", "copy", "spans"))):
                found = text.encode().split()
                gone = [(s["start"], s["end"]) for s in spans or ()]
                if copy and len(found) >= width:
                    gone = [(0, len(found))]
                kept, at = [], 0
                for start, end in merged(gone):
                    kept += found[at:start]
                    at = end
                kept = b" ".join(kept + found[at:])
                rows.append((doc_id, len(found), sum(z - a for a, z in merged(gone)),
                             hashlib.sha256(kept).hexdigest(), kept.decode()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return cut


def remove_repeated_passages(docs: DataFrame, kind: WindowKind = PASSAGES) -> DataFrame:
    """Per document, its words without those covered by a window that an earlier document has.

    Needs an integer doc_id and text (null: no words); other columns are ignored. Rows
    that are repeated whole are one document and keep a row each; a row without doc_id
    keeps all its words and takes none from others. Returns doc_id, n_words, n_removed, kept_sha256 and kept_text, the
    kept words joined by single spaces. Texts shorter than a window stay whole,
    as do windows repeated only within one document. An empty table gives an
    empty result.
    """
    return cut_repeats(docs, kind, window_labels, _cut(kind.width),
                       "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def run_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what ``remove_repeated_passages`` keeps of each document."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept_text")
