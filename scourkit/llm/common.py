"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space and U+0009 to U+000D.
SPACES = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def texts(column: pa.Array) -> list[str]:
    """Python strings of an Arrow text column; null becomes empty."""
    return [x or "" for x in column.to_pylist()]


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of an Arrow text column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def chunks(items: Sequence, budget: int) -> Iterator[Sequence]:
    """Consecutive slices whose lengths add up to about ``budget``; an item
    longer than that comes alone."""
    first, held = 0, 0
    for i, item in enumerate(items):
        if held and held + len(item) > budget:
            yield items[first:i]
            first, held = i, 0
        held += len(item)
    if first < len(items):
        yield items[first:]


def word_count(text: Column) -> Column:
    """Number of words between white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def code_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` code points from each position on."""
    total = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(total)] + np.uint64(size)
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def word_grams(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of all words, each word set between
    two marks, and the number of the word that each belongs to."""
    codes = code_points("".join([f"_{w}_" for w in words]))
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    hashes = code_hashes(codes, size)
    owner = np.repeat(np.arange(len(words)), lengths)[: len(hashes)]
    inside = np.arange(len(hashes)) + size <= np.cumsum(lengths)[owner]
    return hashes[inside], owner[inside]


class WordTable:
    """A row of numbers per word. Rows of new words are computed many at a
    time and kept, up to ``most`` words."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most: int = 200_000):
        self.compute, self.most = compute, most
        self.place: dict[str, int] = {}
        self.rows: np.ndarray | None = None

    def learn(self, texts: Sequence[Iterable[str]]) -> None:
        """Make sure that all words of these texts have a row."""
        if len(self.place) > self.most:
            self.place, self.rows = {}, None
        new = list(set().union(*texts) - self.place.keys())
        if new:
            made = self.compute(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.rows = made if self.rows is None else np.concatenate([self.rows, made])

    def __getitem__(self, words: Iterable[str]) -> np.ndarray:
        return self.rows[list(map(self.place.__getitem__, words))]


#: Groups that hold more than this share of all rows go to every task; there
#: are fewer than 1 / HEAVY of them.
HEAVY = 1 / 2000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join each row with the row of its group; ``size`` is the column of
    ``groups`` with the number of rows of ``rows`` in it, ``total`` their sum.

    Rows of the few large groups stay where they are and only those groups'
    rows are sent around, so no task receives all of a large group."""
    large = F.broadcast(groups.where(F.col(size) > total * HEAVY))
    rest = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size) <= total * HEAVY), key)
    return rows.join(large, key).unionByName(rest)
