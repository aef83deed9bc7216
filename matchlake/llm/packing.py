"""Pack documents into fixed-length training sequences with little padding.

Shortest-pack-first over the length histogram: every document becomes full pieces of ``capacity``
ids and one remainder, the lengths of all pieces are counted in Spark, and the packing is worked
out on that histogram alone. Its size depends on ``capacity``, not on the data. Lengths are placed
longest first, each into the packs that hold least so far; if none has room, new packs take as many
pieces of that length as fit. Packs filled alike share one pattern with a count. Pieces then find their place in a pattern by their rank among pieces of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchlake.llm.library_ids import encoder
from matchlake.llm.texts import map_texts
from matchlake.session import cut_lineage

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode whole texts and cut each into pieces of at most ``capacity`` ids.

    Reads ``doc_id`` and ``text``; a null text counts as empty and still has its end id. One row
    per piece: place and number of its ids in the document, their crc32, and the document's ids.
    """
    end = end_id.to_bytes(4, "little")

    def rows(doc_ids: list, texts: list[str]) -> dict:
        out = defaultdict(list)
        for doc_id, ids in zip(doc_ids, encoder(tokenizer).encode(texts)):
            ids += end
            for at in range(0, len(ids), 4 * capacity):
                piece = ids[at:at + 4 * capacity]
                out["doc_id"].append(doc_id)
                out["start"].append(at // 4)
                out["length"].append(len(piece) // 4)
                out["ids_crc32"].append(crc32(piece))
                out["doc_tokens"].append(len(ids) // 4)
        return out

    return map_texts(documents, ["doc_id", "text"], PIECES, rows)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns (count, lengths) that place every length of the histogram exactly once.

    Longest lengths go first, each into the shortest packs that still have room for it. Pieces that
    find no room share new packs, so a very common length does not leave each of its packs half empty.
    """
    packs: dict[int, list[tuple[int, tuple]]] = {}  # by space left: count and lengths so far, last first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for space in sorted((s for s in packs if s >= length), reverse=True):
            # Room that appears below ``space`` while placing is used in the same downward pass.
            left = _place(packs, space, length, left)
            if not left:
                break
        while left:
            spaces = [s for s in packs if s >= length]
            if not spaces:
                full, rest = divmod(left, capacity // length)
                for count, pieces in ((full, capacity // length), (1, rest)):
                    if count and pieces:
                        chain: tuple = ()
                        for _ in range(pieces):
                            chain = (length, chain)
                        packs.setdefault(capacity - pieces * length, []).append((count, chain))
                break
            left = _place(packs, max(spaces), length, left)
    out = []
    for same in packs.values():
        for count, chain in same:
            lengths = []
            while chain:
                lengths.append(chain[0])
                chain = chain[1]
            out.append((count, lengths[::-1]))
    return out


def _place(packs: dict, space: int, length: int, left: int) -> int:
    """Put one ``length`` into each of up to ``left`` packs with this space; return how many remain."""
    same = packs.pop(space, [])
    while same and left:
        count, chain = same.pop()
        put = min(count, left)
        left -= put
        packs.setdefault(space - length, []).append((put, (length, chain)))
        if count > put:
            same.append((count - put, chain))
    if same:
        packs.setdefault(space, []).extend(same)
    return left


def pack_pieces(pieces: DataFrame, capacity: int = 2048, bucket_rows: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read three times, so it should come from files. Ranks within a length are
    counted per bucket of rows and shifted by the buckets before, so that a very common length is
    never sorted in one task. An empty table gives an empty result.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    patterns = packing_patterns(histogram, capacity)

    slots = defaultdict(list)  # by length: number of sequences, the first of them, offset in each
    sequence = 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots[length].append((count, sequence, offset))
            offset += length
        sequence += count
    order = sorted(slots)
    table = np.array([s for length in order for s in slots[length]], np.int64).reshape(-1, 3)
    first = np.cumsum(table[:, 0]) - table[:, 0]
    base = dict(zip(order, (np.cumsum([histogram[n] for n in order]) - [histogram[n] for n in order]).tolist()))

    buckets = max(1, -(-sum(histogram.values()) // bucket_rows))
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    counts = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (keyed.withColumn("_rank", F.row_number().over(within))
              .join(shifts, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_shift") - 1)
              .select(*pieces.columns, "_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            rank = batch.column("_rank").to_numpy(zero_copy_only=False) + np.array([base[n] for n in lengths], np.int64)
            slot = np.searchsorted(first, rank, side="right") - 1
            columns = [batch.column(c) for c in pieces_columns]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(table[slot, 1] + rank - first[slot]), pa.array(table[slot, 2])],
                names=[*pieces_columns, "sequence_id", "offset"])

    pieces_columns = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of every document, with the sequence that holds it and its place there."""
    return pack_pieces(cut_lineage(document_pieces(documents, tokenizer, capacity, end_id)), capacity)
