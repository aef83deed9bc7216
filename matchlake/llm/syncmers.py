"""Document fingerprints from closed syncmers.

A group of ``GROUP`` characters is an anchor if the smallest of its inner groups, by hash, lies at
one of its edges. That depends on the group alone, so two texts that share a passage share its
anchors wherever it stands. A fingerprint keeps, for each of ``BINS`` ranges of anchor hashes, a
byte of the smallest hash, and estimates the share of anchors that two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.texts import arrow_slices, map_texts, text_slices
from matchlake.session import cut_lineage

GROUP, INNER = 16, 4
BINS = 128
_BASE = 0x9E3779B97F4A7C15 | 1


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def anchors(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closed syncmers of the texts: number of the text, character at which it starts, and hash.

    A text shorter than one group is a single anchor; an empty one has none.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(lengths) - lengths
    short = np.flatnonzero((lengths > 0) & (lengths < GROUP))
    whole = np.array([int.from_bytes(sha256(texts[i].encode()).digest()[:8], "little") for i in short], np.uint64)
    if len(points) < GROUP:
        return short, np.zeros(len(short), np.int64), whole

    # Polynomial hashes of groups of 2, 4, 8 and 16 characters, each from two of half the width.
    h, width, inner = _mixed(points + np.uint64(1)), 1, None
    while width < GROUP:
        h = h[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + h[width:]
        width *= 2
        if width == INNER:
            inner = _mixed(h)
    window = GROUP - INNER + 1
    least, width = inner, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    n = len(h)
    least = np.minimum(least[:n], least[window - width:window - width + n])
    chosen = (inner[:n] == least) | (inner[window - 1:window - 1 + n] == least)
    at = np.flatnonzero(chosen)
    owner = np.searchsorted(begins, at, side="right") - 1
    inside = at + GROUP <= begins[owner] + lengths[owner]
    at, owner = at[inside], owner[inside]
    return (np.concatenate([owner, short]), np.concatenate([at - begins[owner], np.zeros(len(short), np.int64)]),
            np.concatenate([_mixed(h[at]), whole]))


def sketches(texts: list[str]) -> np.ndarray:
    """A row of ``BINS`` bytes per text; 0 marks a bin without anchors."""
    out = np.zeros((len(texts), BINS), np.uint8)
    for lo, hi in text_slices(texts, 200_000):
        owner, _, h = anchors(texts[lo:hi])
        least = np.full((hi - lo) * BINS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, owner * BINS + (h >> np.uint64(57)).astype(np.int64), h)
        byte = (least % np.uint64(255) + np.uint64(1)).astype(np.uint8)
        out[lo:hi] = np.where(least == np.iinfo(np.uint64).max, 0, byte).reshape(hi - lo, BINS)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of anchors in common, from 0 to 1, for rows of sketches. Two empty texts are alike."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1)
    return np.where(used == 0, 1.0, 2 * equal / np.maximum(1, used + equal))


def hexed(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows]


def fingerprint(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole ``text``; a null text counts as empty."""
    return map_texts(documents, ["doc_id", "text"], "doc_id long, fingerprint string",
                     lambda ids, texts: {"doc_id": ids, "fingerprint": hexed(sketches(texts))})


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compared(ids: list, texts: list[str], following: list[str]) -> dict:
    """Fingerprints of texts and of the same texts with their last quarter replaced from the following one."""
    cut = [len(t) // 4 for t in texts]
    edited = [t[:len(t) - n] + after[:n] for t, after, n in zip(texts, following, cut)]
    # Each following text is, but for the last, the next row.
    own = sketches([*texts, following[-1]])
    changed = sketches(edited)
    return {
        "doc_id": ids, "n_chars": list(map(len, texts)),
        "edited_sha256": [sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": hexed(own[:-1]), "edited_fingerprint": hexed(changed),
        "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:]),
    }


def compare_with_next(documents: DataFrame) -> DataFrame:
    """How a fingerprint answers to an edit, and to an unrelated text, for every document.

    Documents are taken in ascending ``doc_id`` (nulls first, equal ids by text), the last one
    followed by the first. The edit replaces the last quarter of a text by as many first characters
    of the next one. A null text counts as empty; a single document follows itself.
    """
    fields = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    seam_fields = fields.append(pa.field("part", pa.int32())).append(pa.field("first", pa.string())).append(
        pa.field("last", pa.string()))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each row with the next one of its partition; the seams are left for later."""
        first = held = None
        for batch in batches:
            for part in arrow_slices(batch):
                ids, texts = part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]
                if held is None:
                    first = texts[0]
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids.pop(), texts[-1]
                if ids:
                    out = _compared(ids, texts[:-1], texts[1:])
                    yield pa.RecordBatch.from_pydict(
                        out | {c: [None] * len(ids) for c in ("part", "first", "last")}, schema=seam_fields)
        if held is not None:
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": held[0], "part": TaskContext.get().partitionId(), "first": first, "last": held[1]}], schema=seam_fields)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the last row of each partition with the first of the next."""
        start = held = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if held is None:
                start = row["first"]
            else:
                yield pa.RecordBatch.from_pydict(_compared([held["doc_id"]], [held["last"]], [row["first"]]), schema=fields)
            held = row
        if held is not None:
            yield pa.RecordBatch.from_pydict(_compared([held["doc_id"]], [held["last"]], [start]), schema=fields)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = cut_lineage(ordered.mapInArrow(within, f"{COMPARED}, part int, first string, last string"))
    # One row per partition, whatever the number of documents.
    seams = rows.where("part is not null").select("doc_id", "part", "first", "last").coalesce(1).sortWithinPartitions("part")
    return rows.where("part is null").drop("part", "first", "last").unionByName(seams.mapInArrow(across, COMPARED))
