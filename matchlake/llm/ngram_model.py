"""Score texts with a language model counted on the corpus itself.

The model is a trie of words and the words that follow them. A shard of it holds the followers of some
words: their ids ascend within each word, which makes them one ascending sequence once every word's
are counted from the end of the word before; pointers say where each word's begin. Both are
Elias-Fano coded, beside quantised probabilities. A query finds its word's pointer and searches the
successor of the wanted id from there. The rest of the probability comes from single words:

    p(word | before) = (count(before, word) + prior * p(word)) / (count(before) + prior)

No machine holds the model or its words. Texts are grouped into slices; each slice asks every shard once
for all its words, then for all its pairs, so nothing grows with the corpus but the number of slices
and shards. Followers of a very frequent word are spread over several shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from matchlake.llm.elias_fano import EliasFano
from matchlake.llm.texts import arrow_slices
from matchlake.session import scratch_path

#: Steps of a quantised probability: tenfold is 4096 steps, 65535 stands for a pair not seen in training.
STEPS, UNSEEN = 4096, 65535
#: Hash of the token that ends each text; it is also what stands before a text's first word.
END = 0

SLICES = ("slice long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, "
          "words binary, word_counts binary, tokens binary")


class Followers:
    """One shard of the trie, from the pairs (``before``, ``word``) seen in training.

    ``before`` and ``word`` are ids, sorted by both; ``codes`` are the pairs' quantised probabilities.
    """

    def __init__(self, before: np.ndarray, word: np.ndarray, codes: np.ndarray):
        starts = np.flatnonzero(np.diff(before, prepend=-1))
        ends = np.append(starts[1:], len(before))
        self.before = EliasFano(before[starts])
        self.pointers = EliasFano(np.append(starts, len(before)))
        reach = np.cumsum(word[ends - 1] + 1) if len(starts) else np.zeros(0, np.int64)
        base = np.concatenate([[0], reach[:-1]]) if len(starts) else reach
        self.words = EliasFano(word + np.repeat(base, ends - starts))
        self.codes = codes

    def find(self, before: np.ndarray, run: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Codes of the pairs of each ``before`` with the next ``run`` ids of ``word``."""
        out = np.full(len(word), UNSEEN, np.uint16)
        if not len(self.codes):
            return out
        place = np.minimum(self.before.successor(before), self.before.count - 1)
        known = self.before[place] == before.astype(np.uint64)
        start, end = self.pointers[place].astype(np.int64), self.pointers[place + 1].astype(np.int64)
        base = np.where(start > 0, self.words[np.maximum(start - 1, 0)].astype(np.int64) + 1, 0)
        wanted = word + np.repeat(base, run)
        at = self.words.successor(wanted)
        inside = np.repeat(known, run) & (at < np.repeat(end, run))
        at = np.where(inside, at, 0)
        found = inside & (self.words[at] == wanted.astype(np.uint64))
        out[found] = self.codes[at[found]]
        return out


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**24 as three planes of bytes; the upper ones compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T).tobytes()


def _unpacked(planes: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(planes, np.uint8).reshape(3, -1).astype(np.int64)
    return low + (middle << 8) + (high << 16)


def _words_of(text: bytes) -> list[bytes]:
    return text.lower().split()  # both know ASCII only: A-Z, and the white space \x20 and \x09 to \x0D


def text_slices(documents: DataFrame, held_out: Column, slice_bytes: int) -> DataFrame:
    """Texts as numbered words, many texts a row, with the training count of each distinct word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in arrow_slices(batch, slice_bytes):
                doc_ids, held, texts = (c.to_pylist() for c in part.columns)
                numbers: defaultdict = defaultdict(lambda: len(numbers))
                end = numbers[None]
                rows = [np.array([*map(numbers.__getitem__, _words_of((t or "").encode())), end], np.int64) for t in texts]
                hashes = np.array([END, *(xxhash.xxh3_64_intdigest(w) or 1 for w in list(numbers)[1:])], np.uint64)
                order = np.argsort(hashes)
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                tokens, sizes = place[np.concatenate(rows)], np.array([len(r) for r in rows])
                counts = np.bincount(tokens[~np.repeat(np.array(held, bool), sizes)], minlength=len(order))
                yield pa.RecordBatch.from_pylist([{
                    "slice": number, "doc_ids": doc_ids, "held_out": held, "sizes": sizes.tolist(), "words": hashes[order].tobytes(),
                    "word_counts": counts.astype("<u4").tobytes(), "tokens": _packed(tokens)}], schema)
                number += 1

    schema = pa.schema([
        ("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())),
        ("words", pa.binary()), ("word_counts", pa.binary()), ("tokens", pa.binary())])
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held"), "text")
    return rows.mapInArrow(run, SLICES)


def _cuts(sorted_shards: np.ndarray, shards: int) -> np.ndarray:
    return np.searchsorted(sorted_shards, np.arange(shards + 1))


def _joined(parts: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def count_words(slices: DataFrame, shards: int) -> DataFrame:
    """Per slice and shard the id and the training count of each of the slice's words, in their order.

    ``known`` is the number of distinct training words of the shard, on one of its rows.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["word_counts"], "<u4")
                cuts = np.searchsorted(words, _bounds(shards))  # words are sorted, and a shard is a range of hashes
                yield pa.RecordBatch.from_pydict({
                    "shard": range(shards), "slice": [row["slice"]] * shards,
                    "words": [words[lo:hi].tobytes() for lo, hi in zip(cuts, cuts[1:])],
                    "counts": [counts[lo:hi].tobytes() for lo, hi in zip(cuts, cuts[1:])]}, asked)

    def answer(group: pa.Table) -> pa.Table:
        words, counts = group.column("words").to_pylist(), group.column("counts").to_pylist()
        distinct, place = np.unique(_joined(words, "<u8"), return_inverse=True)
        totals = np.bincount(place, _joined(counts, "<u4"), len(distinct)).astype("<u8")
        cuts = np.cumsum([0, *(len(w) // 8 for w in words)])
        shard = group.column("shard")[0].as_py()
        ids = (np.arange(len(distinct)) * shards + shard).astype("<u4")
        return pa.Table.from_pydict({
            "slice": group.column("slice"), "shard": group.column("shard"),
            "ids": [ids[place[lo:hi]].tobytes() for lo, hi in zip(cuts, cuts[1:])],
            "totals": [totals[place[lo:hi]].tobytes() for lo, hi in zip(cuts, cuts[1:])],
            "known": [int((totals > 0).sum()), *[0] * (len(words) - 1)]}, answered)

    asked = pa.schema([("shard", pa.int32()), ("slice", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
    answered = pa.schema([("slice", pa.int64()), ("shard", pa.int32()), ("ids", pa.binary()), ("totals", pa.binary()), ("known", pa.int64())])
    requests = slices.select("slice", "words", "word_counts").mapInArrow(ask, "shard int, slice long, words binary, counts binary")
    return requests.groupBy("shard").applyInArrow(answer, "slice long, shard int, ids binary, totals binary, known long")


def _bounds(shards: int) -> np.ndarray:
    """Where the ranges of 64-bit hashes begin that the shards hold; the last entry ends the last range."""
    return np.array([*((i << 64) // shards for i in range(shards)), (1 << 64) - 1], np.uint64)


class Pairs:
    """The distinct pairs of neighbouring words in a slice, in the order in which shards get them."""

    def __init__(self, row: dict, shards: int, part: int):
        answers = sorted(row["answers"], key=lambda a: a["shard"])
        self.ids = _joined([a["ids"] for a in answers], "<u4").astype(np.int64)
        self.totals = _joined([a["totals"] for a in answers], "<u8").astype(np.int64)
        self.tokens = _unpacked(row["tokens"])
        self.sizes = np.array(row["sizes"], np.int64)
        before = np.concatenate([[0], self.tokens[:-1]])  # a text's first word stands behind the end of the text before
        n = len(self.ids)
        pairs, self.place = np.unique(before * n + self.tokens, return_inverse=True)
        self.before, self.word = pairs // n, pairs % n
        before, word = self.ids[self.before], self.ids[self.word]
        # Up to ``part`` occurrences of a word stay together; a more frequent one has its followers spread.
        spread = 1 + self.totals[self.before] // part
        shard = ((before * 0x9E3779B1 + (word % spread) * 0x85EBCA6B) & 0x7FFFFFFF) % shards
        self.order = np.lexsort((word, before, shard))
        self.cuts = _cuts(shard[self.order], shards)


def count_pairs(slices: DataFrame, shards: int, part: int, prior: float) -> DataFrame:
    """Per slice and shard the quantised probability of each of the slice's pairs, in the order of ``Pairs``."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = Pairs(row, shards, part)
                training = ~np.repeat(np.array(row["held_out"], bool), pairs.sizes)
                counts = np.bincount(pairs.place[training], minlength=len(pairs.order))[pairs.order].astype("<u4")
                before, word = pairs.before[pairs.order], pairs.ids[pairs.word[pairs.order]].astype("<u4")
                columns = defaultdict(list)
                for lo, hi in zip(pairs.cuts, pairs.cuts[1:]):
                    starts = np.flatnonzero(np.diff(before[lo:hi], prepend=-1))
                    first = before[lo:hi][starts]
                    columns["before"].append(pairs.ids[first].astype("<u4").tobytes())
                    columns["totals"].append(pairs.totals[first].astype("<u8").tobytes())
                    columns["runs"].append(np.diff(np.append(starts, hi - lo)).astype("<u4").tobytes())
                    columns["words"].append(word[lo:hi].tobytes())
                    columns["counts"].append(counts[lo:hi].tobytes())
                yield pa.RecordBatch.from_pydict({"shard": range(shards), "slice": [row["slice"]] * shards, **columns}, asked)

    def answer(group: pa.Table) -> pa.Table:
        column = {c: group.column(c).to_pylist() for c in ("before", "totals", "runs", "words", "counts")}
        runs = _joined(column["runs"], "<u4")
        counts = _joined(column["counts"], "<u4")
        seen = counts > 0
        before = np.repeat(_joined(column["before"], "<u4"), runs)[seen].astype(np.uint64)
        totals = np.repeat(_joined(column["totals"], "<u8"), runs)[seen]
        keys, first, place = np.unique(before << np.uint64(32) | _joined(column["words"], "<u4")[seen], return_index=True, return_inverse=True)
        share = np.bincount(place, counts[seen], len(keys)) / (totals[first] + prior)
        codes = np.minimum(np.rint(-np.log10(share) * STEPS), UNSEEN - 1).astype(np.uint16)
        trie = Followers((keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), codes)
        found = [trie.find(*(np.frombuffer(x, "<u4").astype(np.int64) for x in asked_for)).tobytes()
                 for asked_for in zip(column["before"], column["runs"], column["words"])]
        return pa.Table.from_pydict({"slice": group.column("slice"), "shard": group.column("shard"), "codes": found}, answered)

    asked = pa.schema([("shard", pa.int32()), ("slice", pa.int64()), *((c, pa.binary()) for c in ("before", "totals", "runs", "words", "counts"))])
    answered = pa.schema([("slice", pa.int64()), ("shard", pa.int32()), ("codes", pa.binary())])
    requests = slices.select("slice", "held_out", "sizes", "tokens", "answers").mapInArrow(
        ask, "shard int, slice long, before binary, totals binary, runs binary, words binary, counts binary")
    return requests.groupBy("shard").applyInArrow(answer, "slice long, shard int, codes binary")


def score_texts(documents: DataFrame, held_out: Column, prior: float = 500.0, slice_bytes: int = 8_000_000,
                shard_tokens: int = 2_000_000) -> DataFrame:
    """Log10 probability of every whole text under a model of all texts that are not held out.

    Reads ``doc_id`` and ``text``; a null text counts as empty and has its end token alone. ``held_out``
    is a condition on the documents; null counts as false. Every row is scored, repeated ones too. Words end
    at ASCII white space; A-Z are lower-cased. ``slice_bytes`` and ``shard_tokens`` bound what a task holds;
    raise both with the corpus, so that slices and shards stay few. A slice may have 2**24 distinct words (so
    up to 32 MB), the corpus 2**32. Without training texts all
    words are equally unknown.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "language-model")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    slices = stored(text_slices(documents, held_out, slice_bytes), "slices")
    sizes = F.aggregate(F.arrays_zip("sizes", "held_out"), F.lit(0).cast("long"),
                        lambda n, d: n + F.when(d["held_out"], 0).otherwise(d["sizes"]))
    everything = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, d: n + d)
    train_tokens, tokens = slices.agg(F.sum(sizes), F.sum(everything)).first()
    train_tokens, shards = train_tokens or 0, 1 + (tokens or 0) // shard_tokens

    words = stored(count_words(slices, shards), "words")
    known = words.agg(F.sum("known")).first()[0] or 0
    answers = words.groupBy("slice").agg(F.collect_list(F.struct("shard", "ids", "totals")).alias("answers"))
    asking = slices.join(answers, "slice")
    pairs = stored(count_pairs(asking, shards, shard_tokens, prior), "pairs")
    codes = pairs.groupBy("slice").agg(F.collect_list(F.struct("shard", "codes")).alias("codes"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                seen = Pairs(row, shards, shard_tokens)
                code = np.empty(len(seen.order), np.uint16)
                code[seen.order] = _joined([c["codes"] for c in sorted(row["codes"], key=lambda c: c["shard"])], "<u2")
                alone = (seen.totals + 0.5) / (train_tokens + 0.5 * (known + 1))
                together = np.where(code == UNSEEN, 0.0, 10.0 ** (-code.astype(float) / STEPS))
                together += prior / (seen.totals[seen.before] + prior) * alone[seen.word]
                starts = np.cumsum(seen.sizes) - seen.sizes
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": seen.sizes,
                    "n_known": np.add.reduceat((seen.totals > 0)[seen.tokens].astype(np.int64), starts),
                    "train_tokens": np.full(len(starts), train_tokens),
                    "base_score": np.add.reduceat(np.log10(alone)[seen.tokens], starts),
                    "score": np.add.reduceat(np.log10(together)[seen.place], starts)}, result)

    result = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return asking.join(codes, "slice").select("doc_ids", "held_out", "sizes", "tokens", "answers", "codes").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
