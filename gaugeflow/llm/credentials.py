"""Secrets in text: known credential forms, and strings whose characters look random.

Candidate strings are long runs of key characters.  A window slides over each of them, and its Shannon
entropy is kept up to date from the counts of the characters that enter and leave.  Each character class
(hexadecimal, letters and digits) has its own threshold.  An allow-list suppresses harmless forms.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Known forms by kind: pattern, group whose length counts, least length, and a fast test for texts worth searching.
KNOWN = {
    "assign": (re.compile(ASSIGN + r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 12, "(?i)" + ASSIGN),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18, r"AKIA[A-Z0-9]{14}"),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16, r"[0-9a-f]{16}"),
}
KINDS = (*KNOWN, "entropy")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
CANDIDATE_TEST = r"[A-Za-z0-9+/_=-]{20}"
WINDOW = 20
# Least bits per character of a window, by the characters that the candidate consists of.
HEX_BITS, MIXED_BITS = 3.0, 3.8
# A word as names write it: parts with one capital at most, or capitals only.
WORD = r"(?:(?:[A-Z]?[a-z]++)*+|[A-Z]*+)"
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    rf"{WORD}([/_=-]++{WORD})*",  # words, paths and rules without a digit
    r"[0-9+/_=-]+",  # numbers and dates
    r"([a-z]+[-_/])+[a-z]*[0-9]{0,4}",  # slugs, with a short number at most
    r".*EXAMPLE.*",  # documentation placeholders
)


def _part(count: int) -> float:
    return count * log2(count) if count else 0.0


def largest_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any window of the text."""
    counts: dict[str, int] = {}
    total, best = 0.0, 0.0
    size = min(window, len(text))
    for i, char in enumerate(text):
        before = counts.get(char, 0)
        counts[char] = before + 1
        total += _part(before + 1) - _part(before)
        if i >= size:
            gone = text[i - size]
            total += _part(counts[gone] - 1) - _part(counts[gone])
            counts[gone] -= 1
        if i >= size - 1:
            best = max(best, log2(size) - total / size)
    return best


def covered(start: int, stop: int, spans: list[tuple[int, int]]) -> bool:
    """Whether sorted spans leave nothing of a stretch of text free."""
    for a, b in spans:
        if a > start or start >= stop:
            break
        start = max(start, b)
    return start >= stop


def find_secrets(text: str, kinds: set[str], allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, sorted by start, then kind."""
    spans = []
    for kind in kinds & KNOWN.keys():
        pattern, group, least, _ = KNOWN[kind]
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    if "entropy" in kinds:
        known = sorted((a, b) for _, a, b in spans)
        for m in CANDIDATE.finditer(text):
            bits = HEX_BITS if re.fullmatch(r"[0-9a-fA-F]+", m[0]) else MIXED_BITS
            if covered(*m.span(), known) or allowed.fullmatch(m[0]):
                continue
            if largest_entropy(m[0]) >= bits:
                spans.append(("entropy", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def spans_of(texts: pa.Array, allowed: re.Pattern) -> list[list[tuple[str, int, int]]]:
    tests = {kind: known[3] for kind, known in KNOWN.items()} | {"entropy": CANDIDATE_TEST}
    out: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    worth: dict[int, set[str]] = {}
    for kind, test in tests.items():
        for row in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, test), False)).to_pylist():
            worth.setdefault(row, set()).add(kind)
    for row, kinds in worth.items():
        out[row] = find_secrets(texts[row].as_py(), kinds, allowed)
    return out


def secret_spans(allow: tuple[str, ...] = ALLOWED) -> Callable[[str], Column]:
    """A column function: the spans ``(kind, start, stop)`` of all secrets in a whole text, stop exclusive.

    Null and empty texts have none.  ``allow`` holds patterns; a string that one of them matches in full is
    not reported for its entropy.  Known forms are always reported, and strings that lie within them are not
    reported again; a string that only begins or ends with one is.
    """
    allowed = re.compile("|".join(f"(?:{p})" for p in allow) or r"(?!)")

    @F.arrow_udf("array<struct<kind:string,start:long,stop:long>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans] for spans in spans_of(texts, allowed)]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))

    return find


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, stop in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def without_secrets(allow: tuple[str, ...] = ALLOWED) -> Callable[[str], Column]:
    """A column function: the text with all secrets replaced (see ``secret_spans``); null stays null."""
    allowed = re.compile("|".join(f"(?:{p})" for p in allow) or r"(?!)")

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        found = spans_of(texts, allowed)
        rows = [i for i, spans in enumerate(found) if spans]
        if not rows:
            return texts
        mask = pa.array([bool(spans) for spans in found])
        return pc.replace_with_mask(texts, mask, pa.array([redact(texts[i].as_py(), found[i]) for i in rows], texts.type))

    return clean
