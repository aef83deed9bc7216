"""Document quality by attention over passages.

A document is a bag of passages of which only the whole bears a label. Each passage is encoded from
features of its words; gated attention, learned with the rest, weighs the passages; and the weighted
mean is scored. Junk in one part of a long document can so decide its score.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from matchlake.llm.texts import WordTable, map_texts

PASSAGE_WORDS = 64
HASHED = 24
SYMBOLS = frozenset("#*$%&|<>")
#: Features of a passage: its words' mean, the share of distinct words and of words new to the document.
FEATURES = 8 + HASHED + 2


def word_features(words: list[str]) -> np.ndarray:
    """Length, letters, case, digits, symbols and other marks of each word, and its hashed ends."""
    out = np.zeros((len(words), 8 + HASHED), np.float32)
    for row, word in zip(out, words):
        n = len(word)
        letters = sum(map(str.isalpha, word))
        symbols = sum(map(SYMBOLS.__contains__, word))
        row[:8] = (min(n, 30) / 10, letters / n, n > 1 and word.isupper(), sum(map(str.isdigit, word)) / n, symbols / n,
                   letters == 0, word[-2:] in ("!!", "??", ".."), word[0].isupper())
        row[8 + crc32(word[-2:].encode()) % HASHED] = 1
    return out


class Passages:
    """Encodes texts as rows of passage features. Features of distinct words are kept."""

    def __init__(self):
        self.words = WordTable(word_features)

    def encode(self, text: str) -> np.ndarray:
        """One row per ``PASSAGE_WORDS`` words; a text without words has one row of zeros."""
        words = text.split()
        if not words:
            return np.zeros((1, FEATURES), np.float32)
        numbers = self.words.numbers(words)
        starts = np.arange(0, len(words), PASSAGE_WORDS)
        sizes = np.diff(starts, append=len(words))[:, None]
        mean = np.add.reduceat(self.words.table[numbers], starts, axis=0) / sizes
        passage = np.arange(len(words)) // PASSAGE_WORDS
        new = np.zeros(len(words), np.float32)
        new[np.unique(numbers, return_index=True)[1]] = 1
        inside = np.unique(passage * (int(numbers.max()) + 1) + numbers) // (int(numbers.max()) + 1)
        distinct = np.bincount(inside, minlength=len(starts))[:, None]
        return np.hstack([mean, distinct / sizes, np.add.reduceat(new, starts)[:, None] / sizes]).astype(np.float32)


class AttentionModel:
    """Passage encoder, gated attention and scorer, trained by gradient descent on whole documents."""

    def __init__(self, width: int = 24, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = {"encode": (FEATURES + 1, width), "value": (width, width), "gate": (width, width), "attend": (width, 1), "score": (width + 1, 1)}
        self.weights = {k: draw.normal(0, s[0] ** -0.5, s) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict:
        """Scores of documents whose passages start at ``starts`` in ``rows``, with all steps between."""
        w = self.weights
        x = np.hstack([(rows - self.mean) / self.scale, np.ones((len(rows), 1))])
        h = np.tanh(x @ w["encode"])
        v, g = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (v * g) @ w["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        a = np.exp(a - np.maximum.reduceat(a, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.hstack([np.add.reduceat(a * h, starts), np.ones((len(starts), 1))])
        return {"x": x, "h": h, "v": v, "g": g, "a": a, "bag": bag, "z": z,
                "p": 1 / (1 + np.exp(-np.clip(z @ w["score"], -30, 30)))}

    def fit(self, rows: np.ndarray, starts: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        """Full-batch Adam on the weighted log loss."""
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 0.05
        w, first, second = self.weights, {}, {}
        weight = (weight / weight.sum())[:, None]
        for step in range(1, steps + 1):
            f = self.forward(rows, starts)
            error = (f["p"] - good[:, None]) * weight
            to_bag = (error @ w["score"][:-1].T)[f["bag"]]
            to_a = (to_bag * f["h"]).sum(axis=1, keepdims=True)
            to_a = f["a"] * (to_a - np.add.reduceat(f["a"] * to_a, starts)[f["bag"]])
            to_v = to_a @ w["attend"].T * f["g"] * (1 - f["v"] ** 2)
            to_g = to_a @ w["attend"].T * f["v"] * f["g"] * (1 - f["g"])
            to_h = (f["a"] * to_bag + to_v @ w["value"].T + to_g @ w["gate"].T) * (1 - f["h"] ** 2)
            slopes = {"encode": f["x"].T @ to_h, "value": f["h"].T @ to_v, "gate": f["h"].T @ to_g,
                      "attend": (f["v"] * f["g"]).T @ to_a, "score": f["z"].T @ error}
            for k, slope in slopes.items():
                slope = slope + 1e-5 * w[k]
                first[k] = 0.9 * first.get(k, 0) + 0.1 * slope
                second[k] = 0.99 * second.get(k, 0) + 0.01 * slope ** 2
                w[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


def train(documents: DataFrame, labels: DataFrame, trusted: Column, per_class: int = 2000) -> AttentionModel | None:
    """Learn from documents that ``trusted`` admits and ``labels`` marks with ``quality`` 0 or 1.

    Up to ``per_class`` labelled rows of each class are drawn by hash, which bounds what reaches the
    driver; the loss gives both classes the weight they have among all labels. Without rows of
    both classes there is nothing to learn, and the result is None.
    """
    known = labels.where(trusted & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    sizes = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    drawn = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        drawn = part if drawn is None else drawn.unionByName(part)

    def rows(quality: list[int], texts: list[str]) -> dict:
        encode = Passages().encode
        return {"quality": quality, "passages": [encode(t).tobytes() for t in texts]}

    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    got = map_texts(sample, ["quality", "text"], "quality int, passages binary", rows).collect()
    # The order of rows must not change the model.
    bags = sorted((r["quality"], bytes(r["passages"])) for r in got)
    good = np.array([q for q, _ in bags], float)
    if len(set(good)) < 2:
        return None
    passages = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for _, p in bags]
    starts = np.cumsum([0, *map(len, passages[:-1])])
    share = np.where(good == 1, sizes[1] / good.sum(), sizes[0] / (1 - good).sum())
    model = AttentionModel()
    model.fit(np.concatenate(passages).astype(float), starts, good, share)
    return model


def score(documents: DataFrame, model: AttentionModel | None, columns: list[str], threshold: float = 0.7) -> DataFrame:
    """``columns`` of every row with ``score``, how likely its whole ``text`` is good, and ``predicted``.

    A null or empty text is scored like a text without words. Without a model every score is 0.5.
    ``columns`` must not hold ``score`` or ``predicted``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)

    def rows(*values: list) -> dict:
        *others, texts = values
        m = shared.value
        if m is None:
            scores = [0.5] * len(texts)
        else:
            if not hasattr(m, "passages"):
                m.passages = Passages()
            bags = [m.passages.encode(t) for t in texts]
            starts = np.cumsum([0, *map(len, bags[:-1])])
            scores = m.forward(np.concatenate(bags), starts)["p"][:, 0].tolist()
        return dict(zip(columns, others)) | {"score": scores, "predicted": [int(s >= threshold) for s in scores]}

    return map_texts(documents, [*columns, "text"], f"{kinds}, score double, predicted int", rows)
