"""Secrets in texts: known shapes, and strings too random to be words.

Three patterns find assignments to password-like names, access keys and long
hexadecimal strings.  Besides, a window slides over every long run of token
characters and measures its Shannon entropy; counts change by one character
in and one out per step.  Windows above the threshold of their character
class join into spans.  A part between marks that holds an allowed string is
passed over, not the rest of its run.

Positions count code points, ends exclusive.  A null or empty text has none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import inf, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.texts import documents, struct_of_text

NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "random_hex", "random_text")

WINDOW = 20
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
MARK = re.compile(r"[+/_=-]")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")


#: Bits per character from which a window counts as random.  Of random windows of small letters and
#: digits, of capitals and digits (base32 included) and of mixed case, about 99 in 100 reach their bits.
HEX_BITS = 3.0
SMALL_BITS = 3.4
CAPITAL_BITS = 3.34
MIXED_BITS = 3.58
#: For all other windows, such as words joined by marks.
OTHER_BITS = 3.9
#: A window of mixed case has so many small letters and capitals at least; names made of words have fewer capitals.
EACH_CASE = 4

#: Strings that mark their part of a run as harmless: alphabets, counting, and usual placeholders.
ALLOWED = ("abcdefghij", "ABCDEFGHIJ", "0123456789", "example", "EXAMPLE", "placeholder")

Span = tuple[int, int, str]


def known_shapes(text: str) -> Iterator[Span]:
    lower = text.lower()
    if any(name in lower for name in NAMES):
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 8:
                yield match.start(), match.end(), "assign"
    for match in ACCESS.finditer(text):
        yield match.start(), match.end(), "access"
    for match in HEX.finditer(text):
        yield match.start(), match.end(), "hex"


def least_bits(window: str, other: float) -> float:
    """Entropy from which a window counts as random, by the class of its characters; ``other`` for no class."""
    if HEX_DIGITS.issuperset(window):
        return HEX_BITS
    small, capitals, digits = (sum(map(kind, window)) for kind in (str.islower, str.isupper, str.isdigit))
    if min(small, capitals) >= EACH_CASE:
        return MIXED_BITS
    if digits and small + digits == WINDOW:
        return SMALL_BITS
    if digits and capitals + digits == WINDOW:
        return CAPITAL_BITS
    return other


def random_windows(run: str) -> Iterator[tuple[int, int]]:
    """Joined windows of ``run`` whose entropy reaches the bits of their class.

    The entropy of a window of w characters is log2(w) minus the sum of
    c * log2(c) over its character counts c, divided by w.
    """
    # Words of any language, however long, have no digits; random letters without digits mix cases.
    other = OTHER_BITS if any(map(str.isdigit, run)) else inf
    weight = [0.0, *(c * log2(c) for c in range(1, WINDOW + 1))]
    counts = Counter(run[:WINDOW])
    total = sum(weight[c] for c in counts.values())
    begin = end = None
    for at in range(len(run) - WINDOW + 1):
        if at:
            out, new = run[at - 1], run[at + WINDOW - 1]
            total += weight[counts[out] - 1] - weight[counts[out]]
            counts[out] -= 1
            total += weight[counts[new] + 1] - weight[counts[new]]
            counts[new] += 1
        bits = log2(WINDOW) - total / WINDOW + 1e-9
        if bits >= HEX_BITS and bits >= least_bits(run[at : at + WINDOW], other):
            if begin is not None and at > end:
                yield begin, end
                begin = None
            begin, end = at if begin is None else begin, at + WINDOW
    if begin is not None:
        yield begin, end


def judged_stretches(run: str, harmless: re.Pattern) -> Iterator[tuple[int, int]]:
    """What is left of ``run`` without the parts between marks that hold a harmless string."""
    begin = part = 0
    while found := harmless.search(run, begin):
        for mark in MARK.finditer(run, begin, found.start()):
            part = mark.end()
        yield begin, part
        after = MARK.search(run, found.end())
        begin = part = after.start() if after else len(run)
    yield begin, len(run)


def random_strings(text: str, harmless: re.Pattern) -> Iterator[Span]:
    for match in RUN.finditer(text):
        for first, last in judged_stretches(match[0], harmless):
            if last - first < WINDOW:
                continue
            stretch = match[0][first:last]
            for begin, end in random_windows(stretch):
                kind = "random_hex" if HEX_DIGITS.issuperset(stretch[begin:end]) else "random_text"
                yield match.start() + first + begin, match.start() + first + end, kind


def scanner(allowed: tuple[str, ...]) -> Callable[[bytes], tuple]:
    order = {kind: i for i, kind in enumerate(KINDS)}
    harmless = re.compile("|".join(map(re.escape, filter(None, allowed))) or "(?!)")

    def of_text(text: bytes) -> tuple:
        whole = text.decode("utf-8", "replace")
        spans = sorted((*known_shapes(whole), *random_strings(whole, harmless)), key=lambda s: (s[0], order[s[2]], s[1]))
        return ([{"kind": kind, "begin": begin, "end": end} for begin, end, kind in spans],)

    return of_text


def scan(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and found spans, an array of (kind, begin, end) in order, of each row."""
    schema = "spans array<struct<kind: string, begin: bigint, end: bigint>>"
    return docs.select(F.col(key), struct_of_text(F.col(text), schema, scanner, allowed)["spans"].alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by shape, a digest of the shaped ones, and all spans as text."""

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.begin, s.end)), ',')"

    base = "filter(spans, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint) as n_{kind}" for kind in KINDS[:3]]
    return scan(documents(spark, tables_dir)).selectExpr(
        "doc_id", *counts, f"sha2({joined(base)}, 256) as base_sha256", f"{joined('spans')} as spans"
    )
