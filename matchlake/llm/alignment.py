"""Align the tokens that two tokenizers make of the same text.

Tokens of both kinds are intervals of the text's bytes. They are sorted by start, and a running
maximum of their ends shows where a group closes: where a token starts at or after that maximum,
both tokenizers have ended a token. Inside a group every overlap of an A with a B token is listed;
overlaps that end together are links. How often the corpus links two ids says how they correspond.

Neither tokenizer joins a visible character to a space behind it, so a text is aligned chunk by
chunk, and each distinct chunk only once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchlake.llm.library_ids import SPACE, VISIBLE, LibraryEncoder
from matchlake.llm.texts import arrow_slices, map_texts
from matchlake.session import scratch_path

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align tokens given by their end offsets; both kinds cover the same bytes without gaps.

    Returns the group of every token (A tokens first, then B tokens), and all pairs of an A and a B
    token that overlap, as their numbers.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([a_ends, b_ends])
    for part, own in ((starts[:len(a_ends)], a_ends), (starts[len(a_ends):], b_ends)):
        part[1:], part[:1] = own[:-1], 0
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    first = np.searchsorted(b_ends, starts[:len(a_ends)], side="right")
    count = np.searchsorted(starts[len(a_ends):], a_ends, side="left") - first
    a = np.repeat(np.arange(len(a_ends)), count)
    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return groups, a, b


class Aligner(dict):
    """Aligns texts; maps each distinct chunk to a number of the stored results.

    Holds up to about ``keep`` chunks and starts afresh between slices of texts when full.
    """

    def __init__(self, a_path: str, b_path: str, keep: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.keep = keep
        self.a = LibraryEncoder(a_path)
        visible = {chr(v): b for b, v in VISIBLE.items()} | {chr(b): b for b in range(256) if b not in VISIBLE}
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = bytes(visible[c] for c in token) if all(c in visible for c in token) else token.encode()
        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the piece model joins words across spaces")
        # White space that a piece joins to the character before it does not end a chunk.
        joined = "".join(sorted({re.escape(c) for p in pieces for c in p[1:] if re.match(f"[{SPACE}]", c)}))
        self.chunk = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{joined}][{SPACE}]*(?:[^{SPACE}]+|$))*|[{SPACE}]+")
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.a_text, self.b_text = (np.array([str(i) for i in range(len(t))], object) for t in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.counts = np.zeros((0, 4), np.int64)

    def _restored(self, table: list[bytes], ids: np.ndarray, counts: np.ndarray, chunks: list[str]) -> np.ndarray:
        """Whether the tokens of each chunk hold exactly its bytes."""
        tokens = [table[i] for i in ids.tolist()]
        if b"".join(tokens) == "".join(chunks).encode():
            return np.ones(len(chunks), bool)
        ends = np.cumsum(counts).tolist()
        return np.array([b"".join(tokens[lo:hi]) == c.encode() for lo, hi, c in zip([0, *ends], ends, chunks)])

    def _pieces_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all chunks by the piece model, how many each has, and whether they restore it."""
        # A line feed in front takes the space that the piece model adds to every text.
        ids = self.b.encode(["\n" + c for c in chunks], num_threads=1)
        counts = np.array([len(i) - 2 for i in ids])
        flat = np.array([i for of_chunk in ids for i in of_chunk[2:]], np.int64)
        return flat, counts, self._restored(self.b_bytes, flat, counts, chunks)

    def learn(self, new: list[str]) -> None:
        """Align chunks seen for the first time, all at once."""
        self.update(zip(new, range(len(self), len(self) + len(new))))
        a, n_a = self.a.ids_of(new)
        b, n_b, good = self._pieces_of(new)
        good &= self._restored(self.a_bytes, a, n_a, new)
        a, b, n_a, n_b = a[np.repeat(good, n_a)].astype(np.int64), b[np.repeat(good, n_b)], n_a * good, n_b * good
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        group, left, right = overlaps(a_ends, b_ends)
        together = a_ends[left] == b_ends[right]
        left, right = left[together], right[together]

        # Written form of the groups: A ids, a bar, B ids, a semicolon.
        kind = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((kind, group))
        last = np.ones(len(order), bool)
        last[:-1] = np.diff(group[order] * 2 + kind[order]) != 0
        marks = np.array([",", "|", ";"], object)[np.where(last, 1 + kind[order], 0)]
        written = (np.concatenate([self.a_text[a], self.b_text[b]])[order] + marks).tolist()
        tokens = np.cumsum(n_a + n_b)
        chunk_of_a = np.repeat(np.arange(len(new)), n_a)
        n_links = np.bincount(chunk_of_a[left], minlength=len(new))
        n_groups = np.bincount(chunk_of_a[np.flatnonzero(np.diff(group[:len(a)], prepend=-1))], minlength=len(new))
        pairs = (a[left] * len(self.b_bytes) + b[right]).astype("<u4").tobytes()
        at = np.cumsum(n_links) * 4
        self.groups += ["".join(written[lo:hi]) for lo, hi in zip([0, *tokens.tolist()], tokens.tolist())]
        self.links += [pairs[lo:hi] for lo, hi in zip([0, *at.tolist()], at.tolist())]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, ~good], axis=1)])

    def rows(self, doc_ids: list, texts: list[str]) -> dict:
        """Alignment of each text with a space in front of it."""
        if len(self) > self.keep:
            self.forget()
        chunks = [self.chunk.findall(" " + t) if t else [] for t in texts]
        if new := list(set().union(*chunks) - self.keys()):
            self.learn(new)
        out = {name: [] for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links")}
        for doc_id, of_text in zip(doc_ids, chunks):
            numbers = [self[c] for c in of_text]
            n_a, n_b, n_groups, bad = self.counts[numbers].sum(axis=0).tolist()
            if bad or not numbers:
                values = (doc_id, 0, 0, 0, "", b"")
            else:
                written = "".join([self.groups[i] for i in numbers])[:-1]
                values = (doc_id, n_a, n_b, n_groups, sha256(written.encode()).hexdigest(), b"".join([self.links[i] for i in numbers]))
            for column, value in zip(out.values(), values):
                column.append(value)
        return out


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two tokenizer files, kept for the life of the worker process."""
    if (a_path, b_path) not in _ALIGNERS:
        _ALIGNERS[a_path, b_path] = Aligner(a_path, b_path)
    return _ALIGNERS[a_path, b_path]


def align_documents(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align two tokenizations of every whole text: A of the text behind a space, B of the text.

    ``a_path`` is a byte-level ``tokenizers`` file, ``b_path`` a ``sentencepiece`` model that adds that
    space itself. Reads ``doc_id`` and ``text``. Columns: tokens of each kind, groups, digest of the groups'
    ids, and the links, each as A id times the size of B plus B id (unsigned 32-bit integers). A
    null or empty text has no tokens, nor has one that a tokenizer does not give back byte for byte.
    """
    return map_texts(documents, ["doc_id", "text"], ALIGNED, lambda ids, texts: aligner(a_path, b_path).rows(ids, texts))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids (``pair``, ``n``).

    Of two tokens that end together one ends with the other's bytes, so the vocabularies bound the
    number of pairs, whatever the corpus: each token has at most as many partners as bytes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            for part in arrow_slices(batch):
                found, n = np.unique(np.frombuffer(b"".join(part.column(0).to_pylist()), "<u4"), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
                numbers = np.bincount(place, np.concatenate([numbers, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(numbers)], names=["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, pairs: DataFrame, b_size: int) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is its B id's most frequent one (ties included), ``count_sum``
    adds up how often the corpus has each link's pair. ``pairs`` is bounded (see ``pair_counts``).
    """
    of_b = Window.partitionBy(F.col("pair") % b_size)
    table = pairs.withColumn("best", F.col("n") == F.max("n").over(of_b)).orderBy("pair").toArrow()
    spark = aligned.sparkSession
    shared = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            for part in arrow_slices(batch):
                links = part.column("links").to_pylist()
                place = np.searchsorted(known, np.frombuffer(b"".join(links), "<u4"))
                sizes = np.array([len(x) // 4 for x in links])
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(values[place])]) for values in (best.astype(np.int64), n)]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], pa.array(sizes), *[pa.array(s[ends] - s[ends - sizes]) for s in sums]],
                    names=[*kept, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.select(*kept, "links").mapInArrow(run, f"{fields}, n_links long, n_best long, count_sum long")


def correspondences(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Alignment of every text, with how well its links agree with the corpus."""
    from sentencepiece import SentencePieceProcessor

    path = scratch_path(documents.sparkSession, "alignments")
    align_documents(documents, a_path, b_path).write.option("compression", "zstd").parquet(path)
    aligned = documents.sparkSession.read.schema(ALIGNED).parquet(path)
    return score_links(aligned, pair_counts(aligned), SentencePieceProcessor(model_file=b_path).get_piece_size())
