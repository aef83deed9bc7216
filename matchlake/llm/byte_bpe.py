"""Byte-level BPE encoding and decoding from a rank file, without regular expressions.

Texts are laid out as one array of code points. A class per code point drives a small automaton
that cuts them into pieces: contractions, words, numbers and other runs, each with one leading
space, and white space. Its transition functions compose associatively, so the array is scanned in
many rows at once and the rows are then linked. Each distinct piece is merged once and kept.
"""

from __future__ import annotations

import base64
import unicodedata
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame

from matchlake.llm.texts import map_texts, text_slices

SPACES = "\t\n\v\f\r \x85\xa0                　"

# Symbols: what the automaton reads. The last white-space character before a visible one stands apart
# (SPACE joins the next piece, BREAK stands alone), and so does an apostrophe that opens a contraction.
LETTER, NUMBER, OTHER, SPACE, BREAK, BLANK, SHORT, LONG = range(8)
FIRST = 8  # added at the start of a text
# States: what the piece so far is. TWO and ONE: letters of a contraction still to come.
FRESH, LETTERS, NUMBERS, OTHERS, JOINING, BLANKS, TWO, ONE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether this character starts a piece."""
    if symbol >= FIRST:
        state, symbol = FRESH, symbol - FIRST
    if state in (TWO, ONE):
        return (ONE if state == TWO else FRESH), False
    if symbol in (SHORT, LONG):
        if state in (OTHERS, JOINING):
            return OTHERS, False
        return (ONE if symbol == SHORT else TWO), True
    if symbol == SPACE:
        return JOINING, True
    if symbol == BREAK:
        return FRESH, True
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS}[symbol]
    return run, not (state == run or state == JOINING and symbol != BLANK)


def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' transition functions, their product table, and the piece starts."""
    functions = [tuple(_step(s, symbol)[0] for s in range(8)) for symbol in range(16)]
    index: dict[tuple, int] = {}
    for f in functions:
        index.setdefault(f, len(index))
    found = list(index)
    for f in found:  # grows while it is read
        for g in functions:
            both = tuple(g[s] for s in f)
            if both not in index:
                index[both] = len(index)
                found.append(both)
    table = np.array(found, np.uint8)
    product = np.array([[index.get(tuple(g[s] for s in f), 0) for g in found] for f in found], np.uint16)
    starts = np.array([[_step(s, symbol)[1] for symbol in range(16)] for s in range(8)])
    return np.array([index[f] for f in functions], np.uint16), product, table, starts


OF_SYMBOL, PRODUCT, STATES, STARTS = _automaton()


def _classes() -> np.ndarray:
    kind = {"L": LETTER, "N": NUMBER}
    table = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[ord(c) for c in SPACES]] = BLANK
    return table


_CLASSES: list[np.ndarray] = []


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts as one string and the offset in it at which each piece starts."""
    joined = "".join(texts)
    if not joined:
        return joined, np.zeros(0, np.int64)
    if not _CLASSES:
        _CLASSES.append(_classes())
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = _CLASSES[0][points]
    first = np.zeros(len(points) + 3, bool)
    begin = np.cumsum([0, *map(len, texts)])
    first[begin] = True

    blank = symbols == BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:len(points)])
    symbols[last] = np.where(points[last] == 32, SPACE, BREAK)
    for at in np.flatnonzero(points == 39).tolist():
        after = joined[at + 1:at + 3]
        if after[:1] in ("s", "t", "m", "d") and not first[at + 1]:
            symbols[at] = SHORT
        elif after in ("re", "ve", "ll") and not first[at + 1] and not first[at + 2]:
            symbols[at] = LONG
    symbols[first[:len(points)]] += FIRST
    return joined, np.flatnonzero(STARTS[_states(OF_SYMBOL[symbols]), symbols])


def _states(functions: np.ndarray) -> np.ndarray:
    """The state before every character: a scan inside rows of equal width, then one over the rows."""
    width = max(1, int(len(functions) ** 0.5) // 4)
    rows = -(-len(functions) // width)
    grid = np.full(rows * width, functions[-1], np.uint16)
    grid[:len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = PRODUCT[grid[i - 1], grid[i]]
    state, entry = FRESH, np.zeros(rows, np.uint8)
    for row, f in enumerate(grid[-1].tolist()):
        entry[row] = state
        state = int(STATES[f, state])
    before = np.empty((width, rows), np.uint8)
    before[0] = entry
    before[1:] = STATES[grid[:-1], entry]
    return before.T.reshape(-1)[:len(functions)]


class ByteBpe(dict):
    """Byte-level BPE by a rank file. Maps up to ``keep`` pieces to their ids and starts afresh when full."""

    def __init__(self, path: str, keep: int = 500_000):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.tokens = {i: token for token, i in self.ranks.items()}
        self.keep = keep

    def __missing__(self, piece: str) -> list[int]:
        raw = piece.encode()
        if raw in self.ranks:
            ids = [self.ranks[raw]]
        else:
            ids = self._merge([raw[i:i + 1] for i in range(len(raw))])
        self[piece] = ids
        return ids

    def _merge(self, parts: list[bytes]) -> list[int]:
        """Join the neighbours of lowest rank, the leftmost first, until none has a rank."""
        if len(parts) > 400:
            return self._merge_long(parts)
        none = len(self.ranks)
        ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], none)
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], none)
        return [self.ranks[p] for p in parts]

    def _merge_long(self, parts: list[bytes]) -> list[int]:
        """The same for very long pieces: pairs wait in a heap, joined parts are linked to their neighbours."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if not parts[i] or j == end or self.ranks.get(parts[i] + parts[j]) != rank:
                continue  # one of the two has been joined to another part since
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else end
                if right < end and (rank := self.ranks.get(parts[left] + parts[right])) is not None:
                    heappush(heap, (rank, left))
        return [self.ranks[p] for p in parts if p]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        out = []
        for lo, hi in text_slices(texts, 500_000):
            if len(self) > self.keep:
                self.clear()
            joined, starts = piece_starts(texts[lo:hi])
            ends = np.cumsum([len(t) for t in texts[lo:hi]])
            cuts = [0, *np.searchsorted(starts, ends).tolist()]
            at = [*starts.tolist(), len(joined)]
            pieces = [joined[a:b] for a, b in zip(at, at[1:])]
            for a, b in zip(cuts, cuts[1:]):
                out.append([i for ids in map(self.__getitem__, pieces[a:b]) for i in ids])
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def byte_ends(self, ids: list[int]) -> np.ndarray:
        """Where each token ends in the decoded bytes, so that any range of tokens can be placed in the text."""
        return np.cumsum([len(self.tokens[i]) for i in ids])


_MODELS: dict[str, ByteBpe] = {}


def model(path: str) -> ByteBpe:
    """The model of a rank file, kept for the life of the worker process."""
    if path not in _MODELS:
        _MODELS[path] = ByteBpe(path)
    return _MODELS[path]


def token_ids(documents: DataFrame, ranks: str) -> DataFrame:
    """Ids and byte ends of the tokens of every ``text``. A null or empty text has none."""
    def rows(doc_ids: list, texts: list[str]) -> dict:
        ids = model(ranks).encode(texts)
        return {"doc_id": doc_ids, "ids": ids, "byte_ends": [model(ranks).byte_ends(i).tolist() for i in ids]}

    return map_texts(documents, ["doc_id", "text"], "doc_id long, ids array<int>, byte_ends array<int>", rows)


def round_trip_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode every ``text``, decode the ids, and return the digests of both per document.

    ``ids_sha256`` is over the decimal ids joined by one space, ``decoded_sha256`` over the bytes.
    A null text counts as empty: no tokens, and the digests of nothing.
    """
    def rows(doc_ids: list, texts: list[str]) -> dict:
        bpe = model(ranks)
        encoded = bpe.encode(texts)
        return {
            "doc_id": doc_ids,
            "n_tokens": [len(ids) for ids in encoded],
            "ids_sha256": [sha256(" ".join(map(str, ids)).encode()).hexdigest() for ids in encoded],
            "decoded_sha256": [sha256(bpe.decode(ids)).hexdigest() for ids in encoded],
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(documents, ["doc_id", "text"], schema, rows)
