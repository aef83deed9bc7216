"""Token ids of whole texts from a byte-level ``tokenizers`` file, each distinct chunk encoded once.

Byte-level BPE never merges across the boundary between a visible character and the white space
after it, so a text splits there into chunks (white space and the word behind it) whose ids do not
depend on their neighbours. Words repeat, so a task encodes each distinct chunk once, many of them in
one call, and joins the stored ids; the result equals the library's encoding of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from matchlake.llm.texts import ragged_gather

#: Unicode white space, as the library's split pattern sees it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters of most words. A chunk also ends where such a word does, since letters are split from what follows them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
CHUNK = re.compile(f" ?[{LETTERS}]++(?![^\\W\\d_])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A chunk that the library's split pattern leaves whole.
WORD = re.compile(f" ?[{LETTERS}]+")
#: Byte-level BPE writes each byte as a visible character: printable Latin-1 as itself, the rest from U+0100.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
VISIBLE = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}

#: Code point that stands for each byte; byte 0, which no word holds, becomes the space between words.
_SHOWN = np.array([ord(" "), *(VISIBLE.get(b, b) for b in range(1, 256))], "<u2")

_ENCODERS: dict[str, "LibraryEncoder"] = {}


def encoder(path: str) -> "LibraryEncoder":
    """The encoder of a tokenizer file, kept for the life of the worker process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = LibraryEncoder(path)
    return _ENCODERS[path]


class LibraryEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    The mapping holds the ids of up to about ``keep`` distinct chunks. When it is full, only those of the
    texts at hand stay, among them the frequent ones.
    """

    def __init__(self, path: str, keep: int = 700_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token: one per character
        self.size[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.keep = keep

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text."""
        chunks = [CHUNK.findall(text) for text in texts]
        wanted = set().union(*chunks)
        if len(self) > self.keep:
            stay = {c: self[c] for c in wanted & self.keys()}
            self.clear()
            self.update(stay)
        if new := list(wanted - self.keys()):
            flat, counts = self.ids_of(new)
            ends = 4 * np.cumsum(counts)
            ids = flat.tobytes()
            self.update(zip(new, [ids[lo:hi] for lo, hi in zip((ends - 4 * counts).tolist(), ends.tolist())]))
        return [b"".join(map(self.__getitem__, of_text)) for of_text in chunks]

    def ids_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, one after another, and how many each has."""
        whole = np.array([WORD.fullmatch(c) is not None for c in chunks], bool)
        words = [c for c, w in zip(chunks, whole) if w]
        others = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            [c for c, w in zip(chunks, whole) if not w], add_special_tokens=False)]
        shown = _SHOWN[np.frombuffer("\0".join(words).encode(), np.uint8)]
        first = np.array(self.words.encode_batch_fast([shown.tobytes().decode("utf-16-le")], add_special_tokens=False)[0].ids, np.uint32)
        gaps = np.append(np.flatnonzero(shown == ord(" ")), len(shown)) if words else np.zeros(0, np.int64)
        cuts = np.searchsorted(np.cumsum(self.size[first]), gaps - np.arange(len(words))) + 1
        counts = np.empty(len(chunks), np.int64)
        counts[whole], counts[~whole] = np.diff(cuts, prepend=0), [len(ids) for ids in others]
        order = np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)])
        starts = np.empty(len(chunks), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return ragged_gather(np.concatenate([first, *others]), starts, counts), counts
