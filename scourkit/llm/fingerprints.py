"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hash of each of its prefixes. The hash of any
span then follows from two of them, so any two spans can be compared at once,
and a binary search finds how far two texts agree from given positions.

A fingerprint keeps the hashes of the whole text and of the short spans that
it falls into. Where a span ends depends only on the characters around, so an
edit changes the spans that it touches and no others, and two texts share what
is in their common spans, wherever these stand.

Short texts have few spans. For them, a fingerprint also has the hashes of
beginnings and ends whose lengths grow by a fixed factor. The same binary
search over these finds how much two texts share at both ends.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from scourkit.llm.common import code_hashes, texts

# Two primes below 2^31 and a base for each: products fit in 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
#: Lengths kept per doubling, and hex digits of each hash.
STEPS, DIGITS = 4, 6
LENGTHS = np.unique(np.rint(2 ** (np.arange(31 * STEPS) / STEPS)).astype(np.int64))
#: A span ends where the hash of the next ``WINDOW`` characters is the least
#: among ``REACH`` neighbours on each side: about every 2 * REACH characters.
WINDOW, REACH = 4, 16
#: Repetitive text has no such places and is cut at this length. It is prime, so
#: that the spans of a repeated passage start at each of its characters in turn.
LONGEST_SPAN = 251
#: A span's length and hash, and their hexadecimal digits.
SPAN, SPAN_DIGITS = np.dtype([("length", "u1"), ("hash", ">u4")]), 10
#: Rows whose texts are compared at a time.
ROWS = 200

_powers: dict[int, np.ndarray] = {}


def _power(base: int, prime: int, count: int) -> np.ndarray:
    """At least ``count`` powers of a base, kept for the next text."""
    have = _powers.get(base, np.ones(1, np.uint64))
    while len(have) < count:
        more = np.uint64(pow(base, len(have), prime))
        have = np.concatenate([have, have * more % np.uint64(prime)])
    _powers[base] = have
    return have


class PrefixHashes:
    """Hashes of all prefixes of a text, by code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.codes, self.length = codes, len(codes)
        self.sums = []
        for base, prime in zip(BASES, PRIMES):
            terms = codes * _power(base, prime, len(codes) + 1)[: len(codes)] % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime)]))

    def spans(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes below 2^62 of the spans between positions: equal for equal
        spans wherever they stand."""
        parts = []
        for base, prime, sums in zip(BASES, PRIMES, self.sums):
            back = _power(pow(base, -1, prime), prime, self.length + 1)[begins]
            parts.append((sums[ends] + np.uint64(prime) - sums[begins]) % np.uint64(prime) * back % np.uint64(prime))
        return parts[0] << np.uint64(31) | parts[1]

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many characters agree from position ``at`` here and
        ``other_at`` there."""
        low, high = 0, min(self.length - at, other.length - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            mine = self.spans(np.array([at]), np.array([at + middle]))
            theirs = other.spans(np.array([other_at]), np.array([other_at + middle]))
            low, high = (middle, high) if mine == theirs else (low, middle - 1)
        return low


def span_borders(codes: np.ndarray) -> np.ndarray:
    """Where the spans of a text begin, and its end."""
    hashes = code_hashes(codes, WINDOW)
    beyond = np.full(REACH, np.iinfo(np.uint64).max, np.uint64)
    least = padded = np.concatenate([beyond, hashes, beyond])
    width = 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    before, after = least[: len(hashes)], least[REACH + 1 :][: len(hashes)]
    inside = padded[REACH : REACH + len(hashes)]
    borders = np.concatenate([[0], np.flatnonzero((inside < before) & (inside <= after)), [len(codes)]])
    pieces = -(-np.diff(borders) // LONGEST_SPAN)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(borders[:-1], pieces) + place * LONGEST_SPAN, len(codes))


def text_fingerprint(text: str) -> str:
    """``length-whole-beginnings-ends-spans`` in hexadecimal."""
    hashes = PrefixHashes(text)
    n = hashes.length
    lengths = LENGTHS[: np.searchsorted(LENGTHS, n)]
    begins = np.concatenate([[0], np.zeros(len(lengths), np.int64), n - lengths])
    ends = np.concatenate([[n], lengths, np.full(len(lengths), n)])
    whole, *kept = hashes.spans(begins, ends).tolist()
    short = "".join([f"{h % 16**DIGITS:0{DIGITS}x}" for h in kept])
    half = len(lengths) * DIGITS
    borders = span_borders(hashes.codes)
    spans = np.empty(len(borders) - 1, SPAN)
    spans["length"] = np.diff(borders)
    spans["hash"] = hashes.spans(borders[:-1], borders[1:]) % np.uint64(1 << 32)
    return f"{n:x}-{whole:016x}-{short[:half]}-{short[half:]}-{spans.tobytes().hex()}"


def _shared(a: str, b: str) -> int:
    """Longest kept length at which both agree."""
    low, high = 0, min(len(a), len(b)) // DIGITS
    while low < high:
        middle = (low + high + 1) // 2
        here = slice((middle - 1) * DIGITS, middle * DIGITS)
        low, high = (middle, high) if a[here] == b[here] else (low, middle - 1)
    return int(LENGTHS[low - 1]) if low else 0


def _in_common_spans(a: str, b: str) -> int:
    """Characters in the spans that both have, each as often as both have it."""
    mine, theirs = (Counter([spans[i : i + SPAN_DIGITS] for i in range(0, len(spans), SPAN_DIGITS)]) for spans in (a, b))
    return sum(int(span[:2], 16) * count for span, count in (mine & theirs).items())


def fingerprint_likeness(a: str, b: str) -> float:
    """Share of the longer text that is in common spans or, if that is more,
    in the common beginning and end; 1 only for equal texts."""
    if a == b:
        return 1.0
    (n, _, head, tail, spans), (m, _, other_head, other_tail, other_spans) = a.split("-"), b.split("-")
    n, m = int(n, 16), int(m, 16)
    shared = max(_in_common_spans(spans, other_spans), _shared(head, other_head) + _shared(tail, other_tail))
    return min(shared, n, m, max(n, m) - 1) / max(n, m)


def fingerprint(text: Column) -> Column:
    """Column expression: the fingerprint of a text; null counts as empty."""

    @arrow_udf("string")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t) for t in texts(column)], pa.string())

    return hashed(text)


def compare_edit(text: Column, edited: Column, other: Column) -> Column:
    """Column expression: the fingerprints of a text and of its edited form,
    and how much the text shares with that form and with another text, as a
    struct; null counts as empty.

    Texts are taken a few rows at a time, and equal ones among them are
    hashed once, such as a text that is also the other text of the row before.
    """

    @arrow_udf("fingerprint string, edited_fingerprint string, near_edited double, near_other double")
    def compared(*columns: pa.Array) -> pa.Array:
        found = []
        for start in range(0, max(1, len(columns[0])), ROWS):
            rows = list(zip(*[texts(c.slice(start, ROWS)) for c in columns]))
            known = {t: text_fingerprint(t) for t in set().union(*rows)}
            prints = [[known[t] for t in row] for row in rows]
            found.append(pa.StructArray.from_arrays(
                [
                    pa.array([a for a, _, _ in prints], pa.string()),
                    pa.array([b for _, b, _ in prints], pa.string()),
                    pa.array([fingerprint_likeness(a, b) for a, b, _ in prints], pa.float64()),
                    pa.array([fingerprint_likeness(a, c) for a, _, c in prints], pa.float64()),
                ],
                ["fingerprint", "edited_fingerprint", "near_edited", "near_other"],
            ))
        return pa.concat_arrays(found)

    return compared(text, edited, other)


def likeness(a: Column, b: Column) -> Column:
    """Column expression: how much two fingerprints' texts share, from 0 to
    1; null if either is null."""

    @arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([None if x is None or y is None else fingerprint_likeness(x, y) for x, y in pairs], pa.float64())

    return compared(a, b)
