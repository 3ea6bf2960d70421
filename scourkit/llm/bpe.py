"""Byte-level BPE encoding and decoding.

Text is cut into pieces (contractions, words, numbers, symbol runs, white
space) and each piece is merged into tokens by rank, which gives the ids of
any byte-level vocabulary that splits text this way.

The cut needs no regular expression. Every character is a transition of a
small automaton whose state says what kind of piece is open. Transitions are
closed under composition and composition is associative, so the state at all
positions of a block comes from one prefix scan over small integers. A piece
starts where the automaton leaves its open piece. The pieces, which repeat a
lot, are merged once and kept in a dictionary.

A null text has no tokens, like an empty one.
"""

from __future__ import annotations

import base64
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from scourkit.llm.common import chunks, free_name, texts

# Character classes. A white-space character right before a visible one is a
# class of its own: a plain space there joins the piece that follows.
OTHER, LETTER, NUMBER, WHITE, JOINED_SPACE, LAST_WHITE, SHORT_MARK, LONG_MARK, END = range(9)

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# No valid text holds a lone surrogate, so one marks the end of each text.
END_MARK = "\ud800"

# States: nothing open, a joined space, a run of letters, numbers, symbols or
# white space, and a contraction with one or two letters to come.
CLOSED, JOINED, LETTERS, NUMBERS, SYMBOLS, BLANKS, ONE_LEFT, TWO_LEFT = range(8)

TOKENS = T.StructType([T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "ends")])
BLOCK = 1 << 20
CACHED_PIECES = 150_000
MATRIX_WIDTH = 40


def _step(state: int, kind: int) -> tuple[int, bool]:
    """Next state, and whether a character of this class starts a piece."""
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT_MARK, LONG_MARK):
        if state in (JOINED, SYMBOLS):
            return SYMBOLS, False
        return (ONE_LEFT if kind == SHORT_MARK else TWO_LEFT), True
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: SYMBOLS, WHITE: BLANKS}.get(kind)
    if run is None:
        return (JOINED if kind == JOINED_SPACE else CLOSED), True
    return run, not (state == run or state == JOINED and run != BLANKS)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flat tables: the composition of transitions f and g at ``16 f + g``,
    the state after f in state s at ``16 f + s``, and whether class k starts
    a piece in state s at ``16 s + k``. Transition k < 9 is class k and 9 is
    the identity; closed under composition there are 16, so one byte holds
    any index."""
    states = range(8)
    functions = [tuple(_step(s, k)[0] for s in states) for k in range(9)]
    functions.append(tuple(states))
    known = {f: i for i, f in enumerate(functions)}
    for f in functions:
        for g in functions[:9]:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    number = dict(known)
    compose, effect, starts = np.zeros((16, 16), np.uint8), np.zeros((16, 16), np.uint8), np.zeros((16, 16), bool)
    compose[:] = [[number[tuple(g[s] for s in f)] for g in functions] for f in functions]
    effect[:, :8] = functions
    starts[:8, :9] = [[_step(s, k)[1] for k in range(9)] for s in states]
    return compose.ravel(), effect.ravel(), starts.ravel()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    table[ord(END_MARK)] = END
    return table


def _scan(kinds: np.ndarray, state: int) -> np.ndarray:
    """State after every character, by a two-level prefix scan: compose
    within columns side by side, carry the state from column to column, then
    apply it to each composed prefix."""
    compose, effect, _ = _automaton()
    width = max(1, int(len(kinds) ** 0.5))
    height = -(-len(kinds) // width)
    identity = 9
    lanes = np.full(width * height, identity, np.uint8)
    lanes[: len(kinds)] = kinds
    lanes = np.ascontiguousarray(lanes.reshape(width, height).T)
    for above, row in zip(lanes, lanes[1:]):
        row[:] = compose[above << 4 | row]
    entry = np.empty(width, np.uint8)
    for lane, whole in enumerate(lanes[-1].tolist()):
        entry[lane] = state
        state = int(effect[whole << 4 | state])
    return effect[lanes << 4 | entry].T.ravel()[: len(kinds)]


def piece_starts(text: str) -> np.ndarray:
    """Positions where a piece starts; memory beyond the text itself and
    this result is bounded by the block size."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    _, _, starts = _automaton()
    found, state = [], CLOSED
    for at in range(0, len(codes), BLOCK):
        code = np.append(codes[at : at + BLOCK + 3], np.full(3, ord(END_MARK), np.uint32))
        kinds = _classes()[code]
        n = min(BLOCK, len(codes) - at)
        here, after = kinds[:n].copy(), kinds[1 : n + 1]
        last = (here == WHITE) & (after != WHITE) & (after != END)
        here[last] = np.where(code[:n][last] == ord(" "), JOINED_SPACE, LAST_WHITE)
        for i in np.flatnonzero(code[:n] == ord("'")).tolist():
            a, b = int(code[i + 1]), int(code[i + 2])
            if a < 128 and chr(a) in "stmd":
                here[i] = SHORT_MARK
            elif a < 128 and b < 128 and chr(a) + chr(b) in ("re", "ve", "ll"):
                here[i] = LONG_MARK
        states = _scan(here, state)
        before = np.append(np.uint8(state), states[:-1])
        found.append(np.flatnonzero(starts[before << 4 | here]) + at)
        state = int(states[-1])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class Vocabulary:
    """Ranks of a byte-level vocabulary, from the bytes of its rank file."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ranks.get(bytes([b]), 0) for b in range(256)], np.int32)
        self.pieces: dict[str, tuple[int, ...]] = {END_MARK: (-1,)}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted pairs of tokens that make a token, and its rank."""
        ranks = self.ranks
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        made = np.fromiter((x for a, b, rank in halves if a is not None and b is not None for x in (a * len(self.lengths) + b, rank)), np.int64)
        order = np.argsort(made[::2])
        return np.append(made[::2][order], np.iinfo(np.int64).max), np.append(made[1::2][order], 0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make, or the vocabulary size."""
        pair = left.astype(np.int64) * len(self.lengths) + right
        pairs, joined = self.pairs
        at = np.searchsorted(pairs, pair)
        return np.where(pairs[at] == pair, joined[at], len(self.lengths))

    def merge(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        """Ids of distinct pieces. Pieces of equal length are the rows of one
        matrix; each round joins, in every row, the neighbours of lowest rank,
        leftmost first, so all rows get narrower together. A row leaves when
        none of its neighbours has a rank."""
        ids, rows = {}, defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                ids[piece] = (self.ranks[data],)
            elif len(data) > MATRIX_WIDTH:
                ids[piece] = self._merge_long(data)
            else:
                rows[len(data)].append((piece, data))
        for width, group in rows.items():
            names = np.array([piece for piece, _ in group], object)
            data = np.frombuffer(b"".join(data for _, data in group), np.uint8)
            tokens = self.single[data].reshape(-1, width)
            ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
            while ranks.size:
                at, lowest = ranks.argmin(axis=1), ranks.min(axis=1)
                done = lowest == len(self.lengths)
                ids.update(zip(names[done], map(tuple, tokens[done].tolist())))
                names, tokens, ranks, at, lowest = (x[~done] for x in (names, tokens, ranks, at, lowest))
                row = np.arange(len(names))
                tokens[row, at] = lowest
                kept = np.ones(tokens.shape, bool)
                kept[row, at + 1] = False
                width -= 1
                tokens = tokens[kept].reshape(len(row), width)
                ranks = ranks[kept[:, 1:]].reshape(len(row), width - 1)
                for side in (at - 1, at):
                    near = (side >= 0) & (side < ranks.shape[1])
                    i, j = row[near], side[near]
                    ranks[i, j] = self._rank(tokens[i, j], tokens[i, j + 1])
            ids.update(zip(names, map(tuple, tokens.tolist())))
        return ids

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one long piece, near-linear in its length thanks to a heap."""
        n = len(piece)
        end, left = list(range(1, n + 1)), list(range(-1, n - 1))
        alive = [True] * n

        def pair(i: int) -> tuple[int, int, int] | None:
            j = end[i]
            rank = self.ranks.get(piece[i : end[j]]) if j < n else None
            return None if rank is None else (rank, i, end[j])

        heap = [p for p in map(pair, range(n)) if p]
        heapify(heap)
        while heap:
            _, i, to = heappop(heap)
            j = end[i]
            if not alive[i] or j >= n or end[j] != to:
                continue
            end[i], alive[j] = to, False
            if to < n:
                left[to] = i
            for k in (left[i], i):
                if k >= 0 and (p := pair(k)):
                    heappush(heap, p)
        return tuple(self.ranks[piece[i : end[i]]] for i in range(n) if alive[i])

    def encode(self, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        joined = END_MARK.join([*documents, ""])
        cuts = piece_starts(joined).tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
        found = list(map(self.pieces.get, pieces))
        if None in found:
            new = self.merge(list({p for p, ids in zip(pieces, found) if ids is None}))
            found = [ids or new[p] for p, ids in zip(pieces, found)]
            if len(self.pieces) > CACHED_PIECES:
                self.pieces = {END_MARK: (-1,)}
            self.pieces.update((p, ids) for p, ids in new.items() if len(p) <= MATRIX_WIDTH)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        ends = np.flatnonzero(ids == -1)
        return ids[ids != -1], np.diff(ends, prepend=-1) - 1

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """Bytes of the tokens, put where the token ends say in one gather."""
        lengths = self.lengths[ids]
        shift = np.repeat(self.begins[ids] - (ends - lengths), lengths)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def tokenize(documents: DataFrame, rank_file: str, text: str = "text", out: str = "tokens", restored: str | None = None) -> DataFrame:
    """``documents`` with a column ``out``: a struct of ``ids`` and ``ends``,
    the tokens of a text and the byte offset in its UTF-8 form where each
    one ends. ``restored`` names a column for the bytes that the tokens
    decode to, for checks of the round trip.

    ``rank_file`` is read here, once, and sent to the tasks (under 1 MB for a
    vocabulary of 50,000). A task holds the output of about a million
    characters at a time."""
    with open(rank_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    kept = documents.withColumn(out, F.lit(None)).drop(out, *([restored] if restored else []))
    source = free_name(documents, "source_text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            at = 0
            for part in chunks(texts(batch.column(batch.num_columns - 1)), BLOCK):
                ids, counts = vocabulary.encode(part)
                reach = np.append(0, np.cumsum(vocabulary.lengths[ids]))
                stops = np.cumsum(counts)
                ends = reach[1:] - np.repeat(reach[stops - counts], counts)
                columns = [c.slice(at, len(part)) for c in batch.columns[:-1]]
                columns.append(pa.StructArray.from_arrays([_lists(ids, counts), _lists(ends, counts)], ["ids", "ends"]))
                if restored:
                    columns.append(pa.array([vocabulary.decode(ids[b - n : b], ends[b - n : b]) for b, n in zip(stops.tolist(), counts.tolist())], pa.binary()))
                at += len(part)
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*kept.schema.fields, T.StructField(out, TOKENS)])
    if restored:
        schema = schema.add(restored, T.BinaryType())
    names = schema.names
    return documents.withColumn(source, F.col(text)).select(*kept.columns, source).mapInArrow(encoded, schema)


def decode(spark: SparkSession, tokens: Column, rank_file: str) -> Column:
    """Column expression: the UTF-8 bytes of a struct that :func:`tokenize`
    made; null for a null struct."""
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @arrow_udf("binary")
    def decoded(ids: pa.Array, ends: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks.value)
        return pa.array(
            [None if i is None or not i.is_valid else vocabulary.decode(i.values.to_numpy(), e.values.to_numpy()) for i, e in zip(ids, ends)],
            pa.binary(),
        )

    return decoded(tokens["ids"], tokens["ends"])
