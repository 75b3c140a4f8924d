"""Find personal data in texts, in plain sight or in disguise.

Plain identifiers are found by pattern. Disguised ones are undone first: small
transducers rewrite lookalike letters, spelled-out digits and bracketed or
spelled "at" and "dot", and keep for every character they write the source
characters it stands for. Identifiers found in the rewritten text are mapped back
to the source through these offsets, so a span always points into the original.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.top_level_domains import TOP_LEVEL_DOMAINS
from larkspur.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")  # from the first digit of a run only
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, and what they look like.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΧ",
                       "aeopcyxijsdhlABEKMHOPCTXIJSaopvikABEZHIKMNOPTX"))
_LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}  # full-width forms of ASCII
_LOOKALIKES |= dict.fromkeys("​‌‍⁠﻿­", "")  # invisible characters
_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"

_STRANGE = re.compile("[" + "".join(map(re.escape, _LOOKALIKES)) + "]")
_SPELLED = re.compile(rf"\b{_DIGIT}(?:[ ,-]+{_DIGIT})+\b", re.I)
_BRACKETED = re.compile(r"[ ]?[\[({<][ ]?(at|dot|punkt|point)[ ]?[\])}>][ ]?", re.I)
# Spelled without brackets, an address must have the whole form "x at y dot z" with a registered top-level domain.
# "at the dot in" has it too, so after an article or the like only endings that are no plain words count.
_ENDING = "(?:" + "|".join(sorted(TOP_LEVEL_DOMAINS, key=len, reverse=True)) + r")\b"
_SURE_ENDING = r"(?:com|org|net|edu|gov|io|info|de|fr|es|uk)\b"
_ARTICLE = "(?:the|an?|this|that|each|every|any|no|one|another|which|my|your|his|her|its|our|their)"
_LABELS = "(?:[A-Za-z0-9-]++ dot )+"
_SAID = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ at "
                   rf"(?:(?!{_ARTICLE} dot ){_LABELS}{_ENDING}|{_LABELS}{_SURE_ENDING})", re.I)
_SAID_ENDING = re.compile(rf"@(?:[A-Za-z0-9-]++(?:\.| dot ))+{_ENDING}", re.I)
# Cheap signs that a text may hold a disguise; each pattern starts with few possible characters.
_BRACKET_HINT = re.compile(r"[\[({<][ ]?(?:at|dot|punkt|point)", re.I)
_DIGIT_HINT = re.compile(rf"[^\w](?=[zotfsen]){_DIGIT}[ ,-]+{_DIGIT}\b")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, each found from its @ so that long runs cost no more than once."""
    end = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            end = found.end()
            yield start, end


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: (kind, start, end) in characters, by start, then kind."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", a, z) for a, z in _emails(text)]
    if "." in text:
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Tape:
    """A rewritten text and, for each of its characters, the source range it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.source = [(i, i + 1) for i in range(len(text))]
        self.edited = bytearray(len(text))

    def rewrite(self, pattern: re.Pattern, output) -> None:
        """Replace every match by ``output(match)``; each character written stands for the whole match."""
        text, source, edited, at = [], [], bytearray(), 0
        for m in pattern.finditer(self.text):
            new = output(m)
            text += [self.text[at:m.start()], new]
            source += self.source[at:m.start()]
            source += [(self.source[m.start()][0], self.source[m.end() - 1][1])] * len(new)
            edited += self.edited[at:m.start()] + b"\1" * len(new)
            at = m.end()
        if at:
            self.text = "".join(text) + self.text[at:]
            self.source = source + self.source[at:]
            self.edited = edited + self.edited[at:]


def _spell(m: re.Match) -> str:
    return "".join(_DIGITS[w.lower()] for w in re.split("[ ,-]+", m.group()))


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only appear once disguises are undone, as spans of the source text."""
    strange = not text.isascii() and _STRANGE.search(text)
    if not strange:
        folded = " " + text.lower()
        if not (" dot " in folded or _BRACKET_HINT.search(text) or _DIGIT_HINT.search(folded)):
            return []
    tape = Tape(text)
    if strange:
        tape.rewrite(_STRANGE, lambda m: _LOOKALIKES[m.group()])
    tape.rewrite(_SPELLED, _spell)
    tape.rewrite(_BRACKETED, lambda m: "@" if m.group(1).lower() == "at" else ".")
    tape.rewrite(_SAID, lambda m: re.sub(" at ", "@", m.group(), flags=re.I))
    tape.rewrite(_SAID_ENDING, lambda m: re.sub(" dot ", ".", m.group(), flags=re.I))
    return [(kind, tape.source[a][0], tape.source[z - 1][1]) for kind, a, z in plain_spans(tape.text)
            if any(tape.edited[a:z])]


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans: those and the disguised ones that reach beyond each of them."""
    plain = plain_spans(text)
    more = [s for s in disguised_spans(text) if not any(a <= s[1] and s[2] <= z for _, a, z in plain)]
    return plain, sorted(plain + more, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = []
        for text in part.column("text").to_pylist():
            plain, spans = all_spans(text or "")
            kinds = [s[0] for s in plain]
            rows.append([*map(kinds.count, KINDS), hashlib.sha256(written(plain).encode()).hexdigest(),
                         written(spans), None if text is None else masked(text, spans)])
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
             *(pa.array(c, pa.string()) for c in columns[4:])],
            ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "masked_text"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document and its text with the findings masked.

    Needs doc_id and text; other columns are ignored. Returns doc_id, the number
    of plainly written identifiers of each kind, base_sha256 (a digest of their
    spans), spans (all findings as kind:start:end in characters) and masked_text.
    A null text has no findings and stays null; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                   "base_sha256 string, spans string, masked_text string")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet")).drop("masked_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents with personal data masked, n_chars counted anew."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [None if t is None else masked(t, all_spans(t)[1]) for t in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array(texts, pa.string()))

    found = docs.mapInArrow(mask, docs.schema)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
