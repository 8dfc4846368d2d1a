"""Secret scans: credentials found by their form or by the company they keep.

Strong forms (an assigned secret, an access key id, a long hexadecimal string) are
reported wherever they stand. Weak parts, such as a login name, a random-looking word or
a service address, are common in harmless text: they are joined with the other parts of
the same paragraph and reported only where complementary parts lie within reach.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus

REACH = 200
MASK = "[SECRET]"
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
# Parts that must all lie within reach for a weak part of the kind to be reported.
NEEDS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_WEAK = re.compile(
    r"""(?P<endpoint>\b[a-z][a-z0-9+]{1,9}://[^\s"'<>]+)"""
    r"""|(?P<identifier>\b(?ai:access_?key_?id|client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[\w@.+-]{3,})"""
    r"""|(?P<secret>\b(?ai:pass|pwd|passphrase|private_?key|credential|auth)["']?\x20*[:=]\x20*["']?[^\s"']{6,}"""
    r"""|(?<![\w+/])(?=[a-z+/]*[A-Z0-9])(?=[A-Z+/]*[a-z0-9])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}={0,2})""")
_IDENTIFIER = re.compile(r"(?ai:key_?id|client_?id|name|user|login|account)[\"']?\x20*[:=]")
_BREAK = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Start, end and kind of every part that is reported by its form alone."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def furthest_ends(spans: list[tuple[int, int]]) -> list[int]:
    """For each of the spans, sorted by start, the furthest end of those up to it; a long one may enclose later ones."""
    return list(accumulate((end for _, end in spans), max))


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak parts whose complementary parts lie within ``reach`` characters and the same paragraph."""
    # Every weak report needs an identifier nearby, and few texts have one.
    if not _IDENTIFIER.search(text) and all(kind != "access" for _, _, kind in strong):
        return []
    taken = sorted((start, end) for start, end, _ in strong)
    begun, furthest = [start for start, _ in taken], furthest_ends(taken)
    weak = []
    for m in _WEAK.finditer(text):
        before = bisect_left(begun, m.end())
        if not before or furthest[before - 1] <= m.start():
            weak.append((*m.span(), m.lastgroup))
    if not weak:
        return []
    parts = defaultdict(list)
    for start, end, kind in sorted(strong + weak):
        parts[ROLES.get(kind, kind)].append((start, end))
    starts = {role: [s for s, _ in spans] for role, spans in parts.items()}
    ends = {role: furthest_ends(spans) for role, spans in parts.items()}
    breaks = [m.start() for m in _BREAK.finditer(text)]

    def near(role: str, start: int, end: int) -> bool:
        at = bisect_right(breaks, start)
        low = max(start - reach, breaks[at - 1] if at else 0)
        high = min(end + reach, breaks[at] if at < len(breaks) else len(text))
        last = bisect_left(starts.get(role, []), high) - 1
        return last >= 0 and ends[role][last] > low

    return [(s, e, kind) for s, e, kind in weak if all(near(role, s, e) for role in NEEDS[kind])]


def find_spans(text: str | None) -> list[Span]:
    """All reported spans by start, then kind; positions count characters, the end is exclusive."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by one mark."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column) -> Column:
    """Found secrets of a text column as ``kind:start:end``; an empty array for null or clean texts."""

    @F.pandas_udf("array<string>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[f"{kind}:{start}:{end}" for start, end, kind in find_spans(t)] for t in texts], dtype=object)

    return spans(text)


def mask_secrets(text: Column) -> Column:
    """The text with its secrets masked; null stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else mask_spans(t, find_spans(t)) for t in texts], dtype=object)

    return masked(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of the strong spans and all spans."""
    found = read_corpus(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda kind: f"size(filter(found, s -> startswith(s, '{kind}:')))"
    strong = "filter(found, s -> substring_index(s, ':', 1) IN ('assign', 'access', 'hex'))"
    return found.selectExpr(
        "doc_id", *(f"CAST({of(kind)} AS BIGINT) AS n_{kind}" for kind in ("assign", "access", "hex")),
        f"sha2(array_join({strong}, ','), 256) AS base_sha256", "array_join(found, ',') AS spans")
