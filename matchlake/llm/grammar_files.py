"""Token-id files compressed by a grammar per block, with random access to any document.

Re-Pair: in a block of documents, frequent pairs of neighbouring ids are replaced by new symbols,
again and again, until no pair is frequent enough. A file row holds one block: the symbols left
over, the rules, the number of ids that each rule stands for, and per document its symbols and ids.
A document, or a range of ids in it, is decoded from its own symbols alone. Files are Parquet with
binary columns, so Spark writes them, commits them once and reads them from any store.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlake.llm.library_ids import encoder
from matchlake.llm.texts import arrow_slices, ragged_gather

#: Slots of the table that tells which pairs may be frequent.
SLOTS = 1 << 18
BLOCK = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_symbols", pa.list_(pa.int32())), ("doc_tokens", pa.list_(pa.int32())),
    ("first_rule", pa.int32()), ("rules", pa.binary()), ("rule_tokens", pa.binary()),
    ("symbol_bytes", pa.int32()), ("symbols", pa.binary()),
])
BLOCK_DDL = ("part int, start long, n_tokens long, doc_ids array<long>, doc_symbols array<int>, doc_tokens array<int>, "
             "first_rule int, rules binary, rule_tokens binary, symbol_bytes int, symbols binary")


def compress(ids: np.ndarray, lengths: np.ndarray, min_share: float = 2e-5, rules_per_round: int = 8000):
    """Re-Pair over documents of the given ``lengths`` that lie one after another in ``ids``.

    Every round replaces up to ``rules_per_round`` of the most frequent pairs at once, from left to
    right where they overlap. It ends when no pair makes up ``min_share`` of the block. Returns the
    first rule's symbol, the rules as pairs, the symbols, and their number per document.
    """
    symbols, lengths = ids.astype(np.uint32), lengths.astype(np.int64)
    first_rule = next_symbol = int(symbols.max(initial=0)) + 1
    fewest = max(4, min_share * len(ids))
    rules = []
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        inside = np.ones(len(left), bool)
        ends = np.cumsum(lengths)[:-1]
        inside[ends[(ends > 0) & (ends < len(symbols))] - 1] = False  # no pair spans two documents
        # Pairs in a slot that is rarely hit are rare; the others are counted exactly.
        slot = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA6B)) >> np.uint32(14)
        at = np.flatnonzero(inside & (np.bincount(slot[inside], minlength=SLOTS) >= fewest)[slot])
        pairs, place, counts = np.unique(left[at].astype(np.uint64) << np.uint64(32) | right[at], return_inverse=True, return_counts=True)
        top = np.argsort(-counts, kind="stable")[:rules_per_round]
        top = top[counts[top] >= fewest]
        if not len(top):
            break
        code = np.zeros(len(pairs), np.uint32)
        code[top] = np.arange(next_symbol, next_symbol + len(top), dtype=np.uint32)
        rules.append(np.stack([pairs[top] >> np.uint64(32), pairs[top] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        next_symbol += len(top)

        codes = code[place]
        at, codes = at[codes > 0], codes[codes > 0]
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        first = (order - run) % 2 == 0
        at = at[first]
        symbols[at] = codes[first]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        lengths = lengths - np.diff(np.searchsorted(at, bounds))
        symbols = symbols[keep]
    return first_rule, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), symbols, lengths


def expansions(first_rule: int, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids each rule stands for, one after another, and how many they are."""
    out: list[np.ndarray] = []
    for pair in rules.tolist():
        out.append(np.concatenate([
            out[s - first_rule] if s >= first_rule else np.array([s], np.uint32) for s in pair]))
    return np.concatenate(out) if out else np.zeros(0, np.uint32), np.array([len(x) for x in out], np.int64)


def decode(symbols: np.ndarray, first_rule: int, flat: np.ndarray, rule_tokens: np.ndarray) -> np.ndarray:
    """Ids behind ``symbols``, given the expansions of the block's rules."""
    table = np.concatenate([np.arange(first_rule, dtype=np.uint32), flat])
    sizes = np.concatenate([np.ones(first_rule, np.int64), rule_tokens])
    starts = np.cumsum(sizes) - sizes
    return ragged_gather(table, starts[symbols], sizes[symbols])


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``text`` of every row and write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` closes every document. A null text counts as empty; rows with a null ``doc_id`` come
    first, and rows that share a ``doc_id`` follow the order of their texts. An empty table gives
    files without blocks.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in arrow_slices(batch):
                texts = [ids + end for ids in encoder(tokenizer).encode([t or "" for t in piece.column(1).to_pylist()])]
                tokens = np.array([len(t) // 4 for t in texts])
                first, rules, symbols, lengths = compress(np.frombuffer(b"".join(texts), np.uint32), tokens)
                kind = np.uint16 if first + len(rules) <= 1 << 16 else np.uint32
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start, "n_tokens": int(tokens.sum()), "doc_ids": piece.column(0).to_pylist(),
                    "doc_symbols": lengths.tolist(), "doc_tokens": tokens.tolist(), "first_rule": first,
                    "rules": rules.tobytes(), "rule_tokens": expansions(first, rules)[1].astype(np.int32).tobytes(),
                    "symbol_bytes": kind().itemsize, "symbols": symbols.astype(kind).tobytes(),
                }], schema=BLOCK)
                start += int(tokens.sum())

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, BLOCK_DDL).write.parquet(path))


def read_documents(block: dict) -> Iterator[np.ndarray]:
    """Ids of each document of a file row, in file order."""
    first = block["first_rule"]
    rules = np.frombuffer(block["rules"], np.uint32).reshape(-1, 2)
    flat, rule_tokens = expansions(first, rules)
    symbols = np.frombuffer(block["symbols"], f"<u{block['symbol_bytes']}")
    ids = decode(symbols, first, flat, rule_tokens)
    ends = np.cumsum(np.array(block["doc_tokens"], np.int64))
    return (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))


def read_ids(block: dict, document: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the block's n-th document, expanding only the symbols that hold them."""
    first = block["first_rule"]
    rule_tokens = np.frombuffer(block["rule_tokens"], np.int32)
    at = sum(block["doc_symbols"][:document])
    symbols = np.frombuffer(block["symbols"], f"<u{block['symbol_bytes']}")[at:at + block["doc_symbols"][document]]
    sizes = np.where(symbols >= first, rule_tokens[np.maximum(symbols.astype(np.int64) - first, 0)], 1) \
        if len(rule_tokens) else np.ones(len(symbols), np.int64)
    ends = np.cumsum(sizes)
    lo, hi = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    rules = np.frombuffer(block["rules"], np.uint32).reshape(-1, 2).tolist()
    out, stack = [], symbols[lo:hi].tolist()[::-1]
    while stack:
        symbol = stack.pop()
        if symbol >= first:
            stack.extend(rules[symbol - first][::-1])
        else:
            out.append(symbol)
    skip = start - (int(ends[lo - 1]) if lo else 0)
    return np.array(out[skip:skip + stop - start], np.uint32)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    # One row per written part; parts follow the order of doc_id.
    totals = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(totals):
        before[part], total = total, total + totals[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                tokens = np.array(block["doc_tokens"], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": before[block["part"]] + block["start"] + np.cumsum(tokens) - tokens,
                    "n_tokens": tokens,
                    "ids_crc32": pa.array([crc32(ids.tobytes()) for ids in read_documents(block)], pa.int64()),
                })

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
