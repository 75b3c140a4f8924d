"""Encode texts with a SentencePiece BPE model as shortest paths of a transducer, and decode them.

The transducer is compiled from three parts: the normaliser (one character in,
its normal form out), the pieces, and byte fallback for characters that no piece
covers. Its states are pieces. An arc from one piece to the next exists only if
merging their joint text by the model's scores gives back just these two; a path
made of such arcs is exactly what the model's merges produce for the whole text.
Composing it with an input gives a lattice over the input's characters, and the
path of least cost through it (tropical semiring: costs add, the least one wins)
is the encoding.

No piece continues past a white-space mark, so words are composed one by one and
their paths kept for the next time the word occurs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
KEPT_WORDS = 400_000
KEPT_ARCS = 600_000
KEPT_HEADS = 200_000
HEAD = 6
NEVER = float("inf")

_compiled: dict[str, PieceTransducer] = {}


class PieceTransducer:
    """The compiled model. Models whose pieces join words, or that are not BPE, are refused."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.pieces = [processor.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
                                        or processor.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.cost = {self.pieces[i]: -processor.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in ids if processor.is_byte(i)}
        self.unknown = processor.unk_id()
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) or b"\x18\x02" not in model:
            raise ValueError("only BPE models whose pieces stay within a word are supported")
        self.reach: dict[str, int] = {}  # by its last two characters, how long a piece can be
        for piece in self.ids:
            self.reach[piece[-2:]] = max(self.reach.get(piece[-2:], 1), len(piece))
        self.output = [(self.pieces[i].replace(SPACE, " ").encode() if i in set(plain) else b"") for i in ids]
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        self.normalise = processor.normalize
        self.normal: dict[str, str] = {}
        self.prefix = processor.normalize("a").startswith(SPACE)
        self.arcs: dict[tuple[str, str], bool] = {}
        self.histories: dict[str, list[tuple[float, str, str]]] = {}
        self.paths: dict[str, tuple[int, ...]] = {}
        self.heads: dict[str, list[str | None]] = {}

    def normal_form(self, char: str) -> str:
        """The normaliser's arc for one character, compiled when first needed."""
        form = self.normal.get(char)
        if form is None:
            form = self.normal[char] = self.normalise(f"a{char}a").removeprefix(SPACE)[1:-1]
        return form

    def merges(self, text: str, steps: list | None = None) -> list[str]:
        """Merge neighbours, the cheapest joint piece first and the leftmost of equals, until none is a piece.

        ``steps`` collects the cost of every merge and the outer parts before it.
        """
        parts = list(text)
        while True:
            joint = [self.cost.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            least = min(joint, default=NEVER)
            if steps is not None:
                steps.append((least, parts[0], parts[-1]))
            if least == NEVER:
                return parts
            at = joint.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def history(self, piece: str) -> list[tuple[float, str, str]]:
        """How a piece comes about: before each of its merges, the merge's cost and the outer parts."""
        found = self.histories.get(piece)
        if found is None:
            found = self.histories[piece] = []
            self.merges(piece, found)
        return found

    def joins(self, left: str, right: str) -> bool:
        """Whether there is an arc from ``left`` to ``right``.

        Side by side, both pieces come about as they do alone unless at some point
        joining the parts that touch is the next merge.
        """
        known = self.arcs.get((left, right))
        if known is not None:
            return known
        if len(self.arcs) >= KEPT_ARCS:
            self.arcs.clear()
        before, after = self.history(left), self.history(right)
        i = j = 0
        while True:
            own, other = before[i][0], after[j][0]
            across = self.cost.get(before[i][2] + after[j][1], NEVER)
            if across < own and across <= other:
                known = False
            elif own == other == NEVER:
                known = True
            if known is not None:
                self.arcs[left, right] = known
                return known
            if own <= other:
                i += 1
            else:
                j += 1

    def shortest_path(self, word: str) -> list[str]:
        """Pieces of least total cost from the start to the end of a word that pieces cover.

        The arcs let exactly one path reach each place in the word, so the first
        one found is the cheapest and places are settled from left to right. What
        was settled for the first characters serves every word that starts with them.
        """
        ids, arcs, joins, reach = self.ids, self.arcs, self.joins, self.reach
        head = self.heads.get(word[:HEAD])
        last: list[str | None] = (head or [""]) + [None] * (len(word) + 1 - len(head or [""]))
        for end in range(len(head or [""]), len(word) + 1):
            for start in range(max(end - reach.get(word[max(end - 2, 0):end], 1), 0), end):
                piece = word[start:end]
                if piece in ids:
                    before = last[start]
                    if start and before is None:
                        continue
                    known = not start or arcs.get((before, piece))
                    if known or (known is None and joins(before, piece)):
                        last[end] = piece
                        break
        if head is None and len(word) >= HEAD:
            if len(self.heads) >= KEPT_HEADS:
                self.heads.clear()
            self.heads[word[:HEAD]] = last[:HEAD + 1]
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def word_ids(self, word: str) -> tuple[int, ...]:
        if not word.startswith(SPACE * 2) and all(map(self.ids.__contains__, word)):
            return tuple(map(self.ids.__getitem__, self.shortest_path(word)))
        out: list[int] = []
        for text, covered in self._covered(word):
            if covered:
                path = self.merges(text) if text.startswith(SPACE * 2) else self.shortest_path(text)
                out += [self.ids[p] for p in path]
            else:
                out += [self.bytes.get(b, self.unknown) for b in text.encode()]
        return tuple(out)

    def _covered(self, word: str) -> Iterator[tuple[str, bool]]:
        """Split a word where single characters are no pieces; those go through byte fallback."""
        start = 0
        for i, char in enumerate(word):
            if char not in self.ids:
                if start < i:
                    yield word[start:i], True
                yield char, False
                start = i + 1
        if start < len(word):
            yield word[start:], True

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        for char in set(text):
            form = self.normal_form(char)
            if form != char:  # normal forms stay as they are, so the order does not matter
                text = text.replace(char, form)
        if self.prefix:
            text = SPACE + text
        out: list[int] = []
        paths = self.paths
        for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text):
            path = paths.get(word)
            if path is None:
                if len(paths) >= KEPT_WORDS:
                    paths.clear()
                path = paths[word] = self.word_ids(word)
            out += path
        return out

    def forget(self) -> None:
        """Drop the paths and arcs kept so far; the compiled model stays."""
        self.paths.clear()
        self.arcs.clear()
        self.heads.clear()

    def decode(self, ids: list[int]) -> str:
        """The text of a path's output; bytes that form no character become U+FFFD."""
        data = b"".join(map(self.output.__getitem__, ids))
        return (data[1:] if self.prefix and data[:1] == b" " else data).decode(errors="replace")


def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, once per process."""
    key = hashlib.sha1(model).hexdigest()
    if key not in _compiled:
        _compiled[key] = PieceTransducer(model)
    return _compiled[key]


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the 32k piece model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, round_trip, token_ids.

    round_trip tells whether decoding the ids gives back the text; it fails for
    texts that hold the white-space mark itself. A null text has no tokens. Other
    columns are ignored; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = transducer(model)
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            ids = [codec.encode(t) for t in texts]
            counts = np.array([len(i) for i in ids], np.int64)
            flat = np.fromiter((i for row in ids for i in row), np.int32, int(counts.sum()))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_tokens": counts,
                "round_trip": [codec.decode(i) == t for i, t in zip(ids, texts)],
                "token_ids": pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), flat)})
        codec.forget()  # the worker process outlives the task

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, round_trip boolean, token_ids array<int>")


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents under the default model."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_model())


def encode_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents as token ids."""
    return encode_documents(docs, read_model())
