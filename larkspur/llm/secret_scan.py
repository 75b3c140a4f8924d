"""Find secrets in texts: plain ones by pattern, weak ones by the parts that belong with them.

A random-looking word, a login name or an address of a service is no finding on its own.
Within one scope (a stretch of text without an empty line) the parts of a credential
are joined on their positions: an identifier and a secret near each other confirm each
other, and a service address counts near a confirmed secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.words import slices

KINDS = ("assign", "access", "hex", "login", "key", "endpoint")
REACH = 300  # characters between the starts of two parts of one credential
Span = tuple[str, int, int]

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_IS = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(rf"(?:password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_LOGIN = re.compile(rf"\b(?:user(?:_?name|_?id)?|login|account|client_?id|(?:access_?)?key_?id|access_?key)"
                    rf"{_IS}[A-Za-z0-9@._+-]{{3,}}", re.I | re.A)
_LOGIN_HINT = re.compile(r"(?:user|login|account|client|key)[a-z_]*[\"' ]*[:=]")
_KEY = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_KEY_MOST = 128
_ENDPOINT = re.compile(rf"\b(?:[a-z][a-z0-9+.-]{{1,15}}://[^\s\"'<>]+|(?:host|endpoint|server){_IS}[A-Za-z0-9._:-]{{4,}})",
                       re.I | re.A)
_GAP = re.compile(r"\n[ \t\r]*\n")


def plain_spans(text: str, lowered: str) -> list[Span]:
    """Secrets that their own pattern shows."""
    found: list[Span] = []
    if any(name in lowered for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return found


def _free(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those spans that touch none of ``taken``."""
    taken = sorted((a, z) for _, a, z in taken)
    furthest, ends = 0, []
    for _, z in taken:
        furthest = max(furthest, z)
        ends.append(furthest)
    before = [bisect_left(taken, (z,)) for _, _, z in spans]
    return [s for s, k in zip(spans, before) if not k or ends[k - 1] <= s[1]]


def _near(spans: list[Span], others: list[Span], gaps: list[int]) -> list[Span]:
    """Those spans that have one of ``others`` within reach and in the same scope."""
    starts = sorted(a for _, a, _ in others)
    out = []
    for span in spans:
        scope = bisect_right(gaps, span[1])
        low = max(span[1] - REACH, gaps[scope - 1] if scope else 0)
        high = min(span[1] + REACH, gaps[scope] - 1 if scope < len(gaps) else span[1] + REACH)
        if bisect_left(starts, low) < bisect_right(starts, high):
            out.append(span)
    return out


def _is_random(word: str) -> bool:
    return (len(word) <= _KEY_MOST and any(c.isdigit() for c in word)
            and any(c.islower() for c in word) and any(c.isupper() for c in word))


def linked_spans(text: str, lowered: str, plain: list[Span]) -> list[Span]:
    """Weak candidates that complementary parts in their scope confirm."""
    access = [s for s in plain if s[0] == "access"]
    if not access and not _LOGIN_HINT.search(lowered):
        return []
    logins = _free([("login", m.start(), m.end()) for m in _LOGIN.finditer(text)], plain)
    if not access and not logins:
        return []
    endpoints = _free([("endpoint", m.start(), m.end()) for m in _ENDPOINT.finditer(text)], plain + logins)
    keys = _free([("key", m.start(), m.end()) for m in _KEY.finditer(text) if _is_random(m.group())],
                 plain + logins + endpoints)
    secrets = keys + [s for s in plain if s[0] != "access"]
    gaps = [m.end() for m in _GAP.finditer(text)]
    confirmed = _near(secrets, access + logins, gaps)
    return (_near(logins, secrets, gaps) + [s for s in confirmed if s[0] == "key"]
            + _near(endpoints, confirmed, gaps))


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and those with the linked ones."""
    lowered = text.lower()
    plain = plain_spans(text, lowered)
    return in_order(plain), in_order(plain + linked_spans(text, lowered, plain))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = []
        for text in part.column("text").to_pylist():
            plain, spans = all_spans(text or "")
            kinds = [s[0] for s in plain]
            rows.append([*map(kinds.count, KINDS[:3]), written(plain), written(spans)])
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
             *(pa.array(c, pa.string()) for c in columns[3:])],
            ["doc_id", "n_assign", "n_access", "n_hex", "plain_spans", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text, as positions in characters.

    Needs doc_id and text; other columns are ignored. Returns one row per row of ``docs``:
    doc_id, the number of plain secrets of each kind (n_assign, n_access, n_hex), plain_spans
    and spans (plain and linked ones) as kind:start:end by start, then kind. A null text
    has no findings; repeated rows and null ids are judged like others; an empty table
    gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_find, "doc_id long, n_assign long, n_access long, n_hex long, "
                                   "plain_spans string, spans string")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, with a digest of the plain spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain_spans", 256).alias("base_sha256"),
                        "spans")
