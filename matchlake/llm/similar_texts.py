"""Groups of near-identical texts by the Jaccard similarity of their word n-grams.

The n-grams of a text are hashed into a sketch of parities: each flips one bit. Texts of about the
same size share a band, whose sketches have one word more than a linked pair can have different
n-grams, so the pair agrees in at least one word (pigeonhole). Texts that share a word at the same
place meet there, around a pivot. Each text is first compared within the group of the pivot that it
shares most words with, which joins most families. In the other groups only texts that are not connected
yet are compared. Sketches rule out pairs first, full sets of n-grams decide. No link between unconnected
texts is lost, and the pairs inside a group of copies are never listed.
"""

from __future__ import annotations

import math
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchlake.llm.texts import map_texts, text_slices
from matchlake.session import cut_lineage, scratch_path

BAND = 1.25
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: N-grams of the texts that are compared with each other in one task.
GROUP_SHINGLES = 2_000_000
#: 64-bit words of the sketches that texts are compared by inside a group.
SKETCH_WORDS = 32
#: 64-bit words in which the wanted ids are marked before texts are shuffled; together they take a few MB at most.
ID_WORDS = 1 << 18


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A value per byte: A-Z count as a-z, and 0 marks ASCII white space."""
    values = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()


def shingles(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word n-grams; a shorter text is one n-gram."""
    out: list[np.ndarray] = []
    for lo, hi in text_slices(texts, 300_000):
        raw = [t.encode() + b" " for t in texts[lo:hi]]
        values = np.concatenate([np.zeros(1, np.uint64), _VALUES[np.frombuffer(b"".join(raw), np.uint8)]])
        inside = values > 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        # A word's hash is a difference of running sums, moved to place 0 by the inverse power.
        powers = np.full(len(values), _BASE, np.uint64)
        powers[0] = 1
        sums = np.cumsum(values * np.cumprod(powers))
        powers[1:] = _INVERSE
        hashes = _mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, raw)]))
        for a, b in zip(bounds, bounds[1:]):
            size = min(words, b - a)
            grams = np.ones(b - a - size + 1 if size else 0, np.uint64)
            for i in range(size):
                grams = grams * np.uint64(0xD1342543DE82EF95) + hashes[a + i:a + i + len(grams)]
            out.append(np.unique(_mixed(grams)))
    return out


class Bands:
    """Size bands for links of ``percent`` similarity, and the number of sketch words of each."""

    def __init__(self, percent: int):
        self.percent, self.first = percent, [1]
        while self.first[-1] < 1 << 40:
            self.first.append(max(self.first[-1] + 1, int(self.first[-1] * BAND)))
        self.parts, self.spare, self.sparse = map(list, zip(*map(self._words, self.first, self.first[1:])))

    def _words(self, low: int, top: int) -> tuple[int, int, int]:
        """Words of a band's sketches, how many of them are spare, and with how many n-grams a word counts as sparse.

        Sparse words are shared by chance. Spare words make up for leaving them out.
        """
        needed = self.differing(2 * (top - 1)) + 1
        for sparse in (1, 0):
            parts = needed
            while parts <= 1.3 * needed + 3:
                mean = parts * math.exp(-low / parts) * (1 + sparse * low / parts)
                if parts - mean - 3 * math.sqrt(mean) >= needed:
                    return parts, parts - needed, sparse
                parts += max(1, parts // 50)
        return needed, 0, 0

    def differing(self, total: int) -> int:
        """Most n-grams that can be in just one of two linked sets with ``total`` elements together."""
        return total * (100 - self.percent) // (100 + self.percent)

    def of(self, size: int) -> list[int]:
        """The band of a set, and the next one if it can hold partners; none where only equal sets link."""
        band = bisect_right(self.first, size) - 1
        return [b for b in (band, band + 1)
                if self.parts[b] > self.spare[b] + 1 and (b == band or 100 * size >= self.percent * self.first[b])]


def meeting_places(grams: np.ndarray, band: int, bands: Bands) -> np.ndarray:
    """A hash for each word of the sketch and its position.

    A word covers as many parity bits as n-grams have hashes, so it is kept as the exclusive or of the
    hashes whose bits are set. A linked pair agrees in more words than there are spare ones. So if
    one of the two has no more sparse words than that, they agree in a fuller word too; otherwise
    both keep their sparse words.
    """
    parts = bands.parts[band]
    place = (((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    words = np.zeros(parts, np.uint64)
    np.bitwise_xor.at(words, place, grams)
    places = _mixed(words + _mixed(np.arange(parts, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(band)))
    full = np.bincount(place, minlength=parts) > bands.sparse[band]
    return places[full] if parts - full.sum() <= bands.spare[band] else places


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """An id per set, equal for equal sets."""
    return _mixed(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def parity_sketches(sets: list[np.ndarray], words: int) -> np.ndarray:
    """One row of ``words`` 64-bit words per set, in which each n-gram flips one bit.

    Two sets differ in at least as many n-grams as their sketches differ in bits.
    """
    parities = np.zeros(len(sets) * words, np.uint64)
    every = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * words
    np.bitwise_xor.at(parities, owner + (every & np.uint64(words - 1)).astype(np.int64), np.uint64(1) << (every >> np.uint64(58)))
    return parities.reshape(-1, words)


def sketch_of(grams: np.ndarray) -> bytes:
    """A parity sketch with at least as many bits as the set has n-grams, so that long texts differ in theirs too."""
    return parity_sketches([grams], max(SKETCH_WORDS // 2, 1 << (len(grams) // 64).bit_length())).tobytes()


def folded(sketch: bytes, words: int) -> np.ndarray:
    """The sketch with ``words`` words of the set that ``sketch``, which has no fewer, belongs to."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, words), axis=0)


def sets_of(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``set_id``, ``n_shingles`` and parity ``sketch`` of every whole ``text``."""
    def rows(doc_ids: list, texts: list[str]) -> dict:
        sets = shingles(texts, words)
        return {"doc_id": doc_ids, "set_id": set_ids(sets), "n_shingles": list(map(len, sets)),
                "sketch": list(map(sketch_of, sets))}

    return map_texts(documents, ["doc_id", "text"], "doc_id long, set_id long, n_shingles long, sketch binary", rows)


def with_possible_partner(group: pa.Table, percent: int) -> pa.Table:
    """The rows of ``group`` (sizes ``n``, parity ``sketch``) that can link with a row of another ``part``."""
    bands, group = Bands(percent), group.sort_by("n")
    sizes, parts, sketches = group.column("n").to_numpy(), group.column("part").to_numpy(), group.column("sketch").to_pylist()
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")  # larger sets cannot link
    widths = np.array([len(sketch) // 8 for sketch in sketches])
    found = np.zeros(len(sizes), bool)
    start, rows = 0, np.zeros((0, 0), np.uint64)
    for i, width in enumerate(widths):
        if width != rows.shape[1]:
            start, last = i, np.searchsorted(widths, width, "right") - 1
            rows = np.array([folded(sketch, width) for sketch in sketches[i:ends[last]]])
        others = i + 1 + np.flatnonzero(parts[i + 1:ends[i]] != parts[i])
        apart = np.bitwise_count(rows[others - start] ^ rows[i - start]).sum(axis=1, dtype=np.int64)
        near = others[apart <= bands.differing(sizes[others] + sizes[i])]
        found[near] = True
        found[i] |= len(near) > 0
    return group.filter(pa.array(found)).drop_columns(["n", "sketch"])


def meetings(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id`` and the places ``at`` which it can meet the sets that it links with."""
    def rows(texts: list[str]) -> dict:
        bands, seen, ids, places = Bands(percent), set(), [], []
        sets = shingles(texts, words)
        for grams, set_id in zip(sets, set_ids(sets).tolist()):
            if len(grams) and set_id not in seen:  # copies meet others through one of them
                seen.add(set_id)
                found = [meeting_places(grams, band, bands) for band in bands.of(len(grams))]
                places += found
                ids.append(np.full(sum(map(len, found)), set_id))
        join = lambda arrays: np.concatenate([np.zeros(0, np.int64), *(a.view(np.int64) for a in arrays)])
        return {"set_id": join(ids), "at": join(places) >> 16}  # shorter hashes take less room in the shuffle

    return map_texts(documents, ["text"], "set_id long, at long", rows)


def links_among(sets: list[np.ndarray], parts: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect whatever links connect among distinct ``sets``.

    Sets of the same part are connected already. The first set is compared with all others. Only sets that do not link with it are compared
    further, through parity sketches first and exactly where those allow a link.
    """
    sizes = np.array(list(map(len, sets)))
    bands = Bands(percent)
    group = np.unique(parts, return_inverse=True)[1]
    pairs = []

    def linked(a: int, b: int) -> bool:
        common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 100 * common < percent * (sizes[a] + sizes[b] - common):
            return False
        pairs.append((a, b))
        group[group == group[b]] = group[a]
        return True

    apart = [i for i in range(1, len(sets)) if group[i] != group[0] and not linked(0, i)]
    if len(sets) < 3 or not apart:
        return pairs
    parities = parity_sketches(sets, SKETCH_WORDS)
    for i in apart:
        least = np.bitwise_count(parities ^ parities[i]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero((least <= bands.differing(sizes + sizes[i])) & (group != group[i]))
        for j in near[near > 0]:
            if group[j] != group[i]:
                linked(i, j)
    return pairs


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that edges (``a``, ``b``) lead to, for every other node.

    Every round points the neighbours of each node at the smallest of them, in both directions,
    until nothing changes. A round is written to the checkpoint folder.
    """
    state = None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def with_marked_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents named by the one column of ``ids``, and of a few others.

    Each wanted id sets a bit chosen by its hash. All bits are sent to the documents, so that few texts that nobody
    asked for are shuffled later. A null id counts as a value.
    """
    placed = lambda id: (F.pmod(F.shiftright(F.xxhash64(id.cast("long")), 6), F.lit(ID_WORDS)).alias("_word"),
                         F.pmod(F.xxhash64(id.cast("long")), F.lit(64)).cast("int").alias("_bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))
    marks = ids.select(*placed(F.col(ids.columns[0]))).groupBy("_word").agg(F.bit_or(one).alias("_marks"))
    return documents.select("doc_id", "text", *placed(F.col("doc_id"))).join(F.broadcast(marks), "_word").where(
        F.getbit("_marks", F.col("_bit")) == 1).select("doc_id", "text")


def links_in_groups(documents: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar sets of every group (``pivot``, ``i``, ``j``).

    ``groups`` has ``set_id``, its ``part`` (sets of one part are connected), the ``first_id`` of a document
    with that set, its size ``n`` and parity ``sketch``. Only texts that can have a partner are sent.
    """
    # Written as a table, whose size is known: if it is small, Spark sends it to the texts instead of shuffling them.
    path = scratch_path(documents.sparkSession, "possible-partners")
    groups.groupBy("pivot", "i", "j").applyInArrow(
        lambda group: with_possible_partner(group, percent), "pivot long, i int, j int, set_id long, part long, first_id long"
    ).write.parquet(path)
    chosen = documents.sparkSession.read.parquet(path)
    rows = with_marked_ids(documents, chosen.select("first_id"))
    texts = chosen.join(rows, chosen["first_id"].eqNullSafe(rows["doc_id"])).drop("doc_id", "first_id")

    def compare(table: pa.Table) -> pa.Table:
        wanted, found = table.column("set_id").to_pylist(), shingles([t or "" for t in table.column("text").to_pylist()], words)
        part = dict(zip(wanted, table.column("part").to_pylist()))
        # Rows that share a doc_id bring texts of other sets along.
        sets = {i: grams for i, w, grams in zip(set_ids(found).tolist(), wanted, found) if i == w}
        ids = sorted(sets)
        pairs = links_among([sets[i] for i in ids], [part[i] for i in ids], percent) if ids else []
        return pa.table({"a": pa.array([ids[a] for a, _ in pairs], pa.int64()), "b": pa.array([ids[b] for _, b in pairs], pa.int64())})

    return cut_lineage(texts.groupBy("pivot", "i", "j").applyInArrow(compare, "a long, b long"))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are lower-cased in A-Z and split at ASCII white space. Two documents link when the Jaccard
    similarity of their sets of ``words``-word n-grams is at least ``percent`` %; a shorter text is one
    n-gram. ``component_id`` is the smallest ``doc_id`` that links lead to. A null, empty or blank text
    links with nothing and has its own. Rows without ``doc_id`` take part; their group is named by its other
    members, or null.
    """
    sets = cut_lineage(sets_of(documents, words))
    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"),
                                                                F.any_value("sketch").alias("sketch"))

    place = Window.partitionBy("at")
    stars = cut_lineage(
        meetings(documents, words, percent)
        .select("set_id", F.min("set_id").over(place).alias("pivot"), F.max("set_id").over(place).alias("last"))
        .where("pivot < last").select("pivot", F.explode(F.array("set_id", "pivot")).alias("set_id"))
        .groupBy("pivot", "set_id").agg(F.count("*").alias("shared")))
    bucket = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    blocks = F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)

    # Each text goes to the pivot that it shares most with, in one block; the pivot goes to all its blocks.
    nearest = stars.where("set_id != pivot").groupBy("set_id").agg(F.max_by("pivot", F.struct("shared", "pivot")).alias("pivot"))
    nearest = nearest.select("pivot", "set_id").unionByName(nearest.select("pivot", F.col("pivot").alias("set_id")).distinct())
    members = cut_lineage(nearest.join(classes, "set_id"))
    own = members.join(members.groupBy("pivot").agg(blocks), "pivot").withColumn(
        "i", F.explode(F.when(F.col("set_id") == F.col("pivot"), every).otherwise(F.array(bucket))))
    links = links_in_groups(documents, own.select(
        "pivot", "i", F.col("i").alias("j"), "set_id", F.col("set_id").alias("part"), "first_id", "n", "sketch"), words, percent)

    # Whatever is still apart is compared around every pivot; every pair of blocks in a task of its own.
    roots = connected(links)
    parts = stars.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "pivot", "set_id", F.coalesce("root", "set_id").alias("part"))
    mixed = parts.join(classes.select("set_id", "n"), "set_id").groupBy("pivot").agg(
        blocks, F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("pivot", "blocks")
    dealt = parts.join(mixed, "pivot").join(classes, "set_id").select("*", bucket.alias("own"), F.explode(every).alias("other")).where(
        "blocks = 1 or own != other")
    more = links_in_groups(documents, dealt.select(
        "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "part", "first_id", "n", "sketch"),
        words, percent)

    roots = connected(roots.toDF("a", "b").unionByName(more))
    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()).join(
        classes.withColumnRenamed("set_id", "node"), "node")
    names = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(
        F.col("node").alias("set_id"), "component_id")
    return (sets.join(classes.select("set_id", "first_id"), "set_id", "left").join(names, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.coalesce("component_id", "first_id")).alias("component_id")))


def keep_first(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group, with all its columns.

    Of rows with the same ``doc_id`` and text one stays. Rows without ``doc_id`` cannot be told apart; they stay
    if one of them is the first of a group.
    """
    # An id as text, empty if there is none, so that one shuffle by it serves the join and the repeated rows.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    first = similar_groups(documents, words, percent).where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(
        key.alias("_id")).distinct()
    return (documents.withColumn("_id", key).join(first, "_id", "left_semi").withColumn("_text", F.xxhash64("text"))
            .dropDuplicates(["_id", "_text"]).select(documents.columns))
