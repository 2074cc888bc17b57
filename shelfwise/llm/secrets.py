"""Finding secrets in text: known forms by pattern, unknown ones by their entropy.

Random keys differ from words in how evenly they use their characters. A
window slides over every long unbroken string; the counts of the characters
in it are updated by the one that enters and the one that leaves, and with
them the Shannon entropy. Each class of characters has its own window and
threshold. Strings on an allow-list are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: pattern, group that holds the value, least length of the value.
KNOWN = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Character classes for unknown secrets: name, pattern of a candidate, window, least entropy in bits.
CLASSES = [
    ("digits_and_capitals", r"[A-Z0-9]{20,}", 20, 3.4),
    ("base64", r"[A-Za-z0-9+/_=-]{24,}", 24, 3.9),
]

#: Strings that look random but are not secret: no digit, no letter, example values, paths and dates.
ALLOWED = [r"[^0-9]*", r"[^A-Za-z]*", r"(?i:.*(example|sample|dummy|placeholder|changeme).*)", r"(/[a-z_-]*)+[0-9]*", r"[0-9]{4}-[0-9]{2}-[0-9]{2}.*"]

SPANS = "array<struct<kind:string,start:int,end:int>>"


def random_stretch(value: str, window: int, least: float) -> tuple[int, int] | None:
    """From the start of the first to the end of the last window with at least that entropy."""
    counts: dict[str, int] = {}
    weight, found = 0.0, None
    # The entropy of a window is log2(window) - weight / window, with weight the sum of n * log2(n).
    for i, char in enumerate(value):
        n = counts.get(char, 0)
        counts[char] = n + 1
        weight += (n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0)
        if i >= window:
            old = value[i - window]
            n = counts[old]
            counts[old] = n - 1
            weight += ((n - 1) * log2(n - 1) if n > 1 else 0.0) - n * log2(n)
        if i >= window - 1 and log2(window) - weight / window >= least - 1e-9:
            found = (found[0] if found else i - window + 1, i + 1)
    return found


def covered(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether the spans together leave nothing of that stretch."""
    for first, last in sorted(s for s in spans if s[0] < end and start < s[1]):
        if first > start:
            return False
        start = max(start, last)
    return start >= end


class SecretFinder:
    def __init__(self, allowed: list[str]):
        self.known = [(k, re.compile(p, re.ASCII | (re.I if k == "assign" else 0)), g, n) for k, (p, g, n) in KNOWN.items()]
        self.classes = [(k, re.compile(p), w, h) for k, p, w, h in CLASSES]
        self.allowed = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end (exclusive) in code points, sorted by start and then by kind as listed."""
        found = []
        for order, (kind, pattern, group, least) in enumerate(self.known):
            for m in pattern.finditer(text):
                if m.end(group) - m.start(group) >= least:
                    found.append((m.start(), order, kind, m.end()))
        for order, (_, pattern, window, least) in enumerate(self.classes, len(self.known)):
            for m in pattern.finditer(text):
                if self.allowed and self.allowed.fullmatch(m[0]):
                    continue
                stretch = random_stretch(m[0], window, least)
                if stretch and not covered(m.start(), m.end(), [(s, e) for s, _, _, e in found]):
                    found.append((m.start(), order, "entropy", m.end()))
        return [(kind, start, end) for start, _, kind, end in sorted(found)]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Put ``[SECRET]`` in place of every span; overlapping spans share one."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def find_secrets(docs: DataFrame, *, text_col: str = "text", allowed: list[str] = ALLOWED, into: str = "secrets", clean: str | None = None) -> DataFrame:
    """Add to ``docs`` the column ``into``: the secrets of every whole text.

    Each has a ``kind`` (``assign``, ``access``, ``hex`` or ``entropy``), a
    ``start`` and an ``end`` (exclusive), counted in code points. Spans may
    overlap: a random string with a known form inside has one of its own. With
    ``clean``, that column gets the text with its secrets blanked out; it may
    be the text column itself. Null texts have no secrets and stay null. A
    column that has one of these names already is replaced; all other columns
    pass through unchanged, whatever they are called.
    """
    kind = f"struct<spans:{SPANS},clean:string>"

    @F.udf(kind, useArrow=True)
    def scan(text):
        finder = scan_state.get("finder") or scan_state.setdefault("finder", SecretFinder(allowed))
        spans = finder.spans(text or "")
        return spans, redact(text, spans) if spans and clean else None

    scan_state: dict[str, SecretFinder] = {}
    found = docs.withColumn(into, scan(F.col(text_col)))
    if clean:
        found = found.withColumn(clean, F.coalesce(F.col(into)["clean"], F.col(text_col)))
    return found.withColumn(into, F.col(into)["spans"])


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
