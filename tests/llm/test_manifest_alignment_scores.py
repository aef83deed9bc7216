"""Dataset manifest, token alignment and text scores against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import alignment, manifest, ngram_model
from matchlake.llm.elias_fano import EliasFano

# Made-up texts: missing, empty, blank, accents, carriage returns, control characters, other scripts, marks of special tokens.
ODD = [None, "", " ", "a", "  two  spaces ", "Naïve café;\r\n\r\n next\r line\r", "tab\t\tand\x1cseparators\x85here \x00",
       "你好，世界　。 สวัสดี", "<|endoftext|> <s> </s> <0x0A>", "low▁line", "\U0001f600 é ﬁne", "x" * 5000, "a\n b\n  c \n"]
WORDS = "the of and a river stone bridge that runs under old Town while people walk over it every day".split()


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", ".\n", "s"]) for _ in range(n))


TEXTS = ODD + [prose(n, n) for n in (3, 40, 200, 900)] + [prose(40, 40)] * 2


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(TEXTS)]
    # Columns that bear the names of results or helpers must do no harm.
    return spark.createDataFrame(rows, "doc_id long, text string, tree string, links string, score string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


# --------------------------------------------------------------------------- manifest

def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_proofs(leaves: list[str]) -> tuple[str | None, list[list[tuple[str, str]]]]:
    """Top digest over the leaves, and for each of them its siblings left and right on every level."""
    proofs = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i, (_, covered) in enumerate(run):
                for leaf in covered:
                    proofs[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            above.append((H(*[d for d, _ in run]), [leaf for _, covered in run for leaf in covered]))
        nodes = above
    return (nodes[0][0] if nodes else None), proofs


@pytest.mark.parametrize("sizes", [[("en", 1)], [("en", 70), (None, 9), ("de", 1), ("", 8), ("é", 3)], [(f"l{i:02}", 2) for i in range(11)]])
def test_manifest(spark, sizes):
    rows = [(i * 7 % 1000, lang, f"text {i}" if i % 5 else None) for lang, n in sizes for i in range(n)]
    rows += rows[:1]  # a repeated row
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    leaves = frame.withColumn("digest", manifest.row_digest([F.col("doc_id"), F.col("text")])).withColumn("size_note", F.lit(1))
    got = manifest.manifest(leaves, "lang", ["doc_id"]).withColumn("again", manifest.fold("digest", "proof")).withColumn(
        "proof_sha256", manifest.proof_digest("proof")).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang = lambda r: (r[1] is not None, (r[1] or "").encode())
    want, tops = [], []
    for lang, group in groupby(sorted(rows, key=lambda r: (by_lang(r), r[0])), key=lambda r: r[1]):
        group = list(group)
        top, proofs = plain_proofs([H(field(r[0]), field(r[2])) for r in group])
        want += [(r[0], lang, top, len(tops), proof) for r, proof in zip(group, proofs)]
        tops.append(top)
    root, upper = plain_proofs(tops)
    digest = lambda proof: H(*[side for level in proof for side in level])
    want = [(doc, lang or "-", top, root, digest(proof + upper[i]), root) for doc, lang, top, i, proof in want]
    assert sorted((r.doc_id, r.lang or "-", r.subroot, r.root, r.proof_sha256, r.again) for r in got) == sorted(want)


def test_empty_manifest(empty):
    assert manifest.manifest(empty.withColumn("digest", F.lit("")), "lang", ["doc_id"]).count() == 0


# --------------------------------------------------------------------------- alignment

def plain_alignment(text, tokenizer, pieces, a_bytes, b_bytes):
    """Groups of ids between the offsets at which tokens of both kinds end."""
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    wanted = (" " + text).encode()
    if not text or b"".join(map(a_bytes, a)) != wanted or b"".join(map(b_bytes, b)) != wanted:
        return []
    a_ends, b_ends = np.cumsum([len(a_bytes(i)) for i in a]), np.cumsum([len(b_bytes(i)) for i in b])
    groups, start = [], 0
    for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
        inside = lambda ids, ends: [i for i, e in zip(ids, ends) if start < e <= end]
        groups.append((inside(a, a_ends), inside(b, b_ends)))
        start = end
    return groups


def test_alignment(documents, empty):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    letters = dict(zip([chr(c) for c in [*range(33, 127), *range(161, 173), *range(174, 256)]], [*range(33, 127), *range(161, 173), *range(174, 256)]))
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    a_bytes = lambda i: bytes(letters[c] for c in tokenizer.id_to_token(i))
    b_bytes = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    plain = [plain_alignment(t or "", tokenizer, pieces, a_bytes, b_bytes) for t in TEXTS]
    assert sum(not groups for groups in plain) < 5
    corpus = Counter((a[-1], b[-1]) for groups in plain for a, b in groups)
    best = {}
    for (_, b), n in corpus.items():
        best[b] = max(n, best.get(b, 0))
    got = {r.doc_id: r for r in alignment.correspondences(documents, *paths).collect()}
    assert len(got) == len(TEXTS)
    for i, groups in enumerate(plain):
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links, got[i].n_best, got[i].count_sum, got[i].groups_sha256) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(corpus[p] == best[p[1]] for p in links), sum(corpus[p] for p in links), sha256(written.encode()).hexdigest() if groups else ""), i
    assert alignment.correspondences(empty, *paths).count() == 0


def test_overlaps():
    groups, a, b = alignment.overlaps(np.array([2, 5, 6, 9]), np.array([1, 2, 6, 7, 9]))
    assert groups.tolist() == [0, 1, 1, 2, 0, 0, 1, 2, 2]
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 2), (2, 2), (3, 3), (3, 4)]


# --------------------------------------------------------------------------- language model

def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\x09\x0a\x0b\x0c\x0d":
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w] + [None]


@pytest.mark.parametrize("bounds", [{}, {"slice_bytes": 300, "shard_tokens": 40}])
def test_scores(documents, empty, bounds):
    held_out = lambda i: i % 4 == 2
    rows = [words_of(t) for t in TEXTS]
    words = Counter(w for i, r in enumerate(rows) if not held_out(i) for w in r)
    pairs = Counter(p for i, r in enumerate(rows) if not held_out(i) for p in zip([None, *r], r))
    total, prior = sum(words.values()), 20.0
    alone = lambda w: (words[w] + 0.5) / (total + 0.5 * (len(words) + 1))
    together = lambda v, w: (pairs[v, w] + prior * alone(w)) / (words[v] + prior)
    words["unseen"] += 0
    vocabulary = list(words)
    words = Counter({w: n for w, n in words.items() if n})
    for v in vocabulary:  # the probabilities of all words, with one share for all unseen ones, add up to one
        assert math.isclose(sum(together(v, w) for w in vocabulary), 1)

    got = {r.doc_id: r for r in ngram_model.score_texts(documents, F.col("doc_id") % 4 == 2, prior, **bounds).collect()}
    assert len(got) == len(TEXTS)
    for i, r in enumerate(rows):
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            held_out(i), len(r), sum(w in words for w in r), total)
        assert math.isclose(got[i].base_score, sum(math.log10(alone(w)) for w in r), rel_tol=1e-9)
        assert math.isclose(got[i].score, sum(math.log10(together(v, w)) for v, w in zip([None, *r], r)), rel_tol=1e-3)
    assert ngram_model.score_texts(empty, F.lit(False)).count() == 0


def test_scores_without_training(documents):
    got = ngram_model.score_texts(documents, F.lit(True)).collect()
    assert {(r.train_tokens, r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in got} == {(0, 0, 0.0, 0.0)}


@pytest.mark.parametrize("count, largest", [(0, 0), (1, 0), (1, 9), (300, 5), (300, 10 ** 6), (5000, 2 ** 52)])
def test_elias_fano(count, largest):
    draw = np.random.default_rng(count)
    values = np.sort(draw.integers(0, largest + 1, count))
    coded = EliasFano(values)
    assert (coded[np.arange(count)] == values).all()
    wanted = np.concatenate([values, draw.integers(0, 2 * largest + 2, 500)])
    assert (coded.successor(wanted) == np.searchsorted(values, wanted)).all()
