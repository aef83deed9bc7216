"""Language of every document, and of the spans in mixed ones.

Scripts narrow the candidates of each word, letter groups score the word in each of them, and a
Viterbi path over the words, with a penalty for every switch, labels spans. The tables behind the
scores are learned from a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

from matchlake.llm.texts import WordTable, map_texts

#: First code points of the ranges that tell scripts apart; a letter belongs to the last one before it.
SCRIPTS = {0x0: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic",
           0x900: "Indic", 0xE00: "Thai", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1E00: "Latin", 0x1F00: "Greek",
           0x3040: "Kana", 0x3400: "Han", 0xAC00: "Hangul", 0xF900: "Han"}
_STARTS, _NAMES = np.array(list(SCRIPTS)), list(SCRIPTS.values())
#: Letters with their marks; digits, fractions and the like are no letters.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"


def script(word: str) -> str:
    return _NAMES[int(np.searchsorted(_STARTS, ord(word[0]), side="right")) - 1]


def letter_groups(word: str) -> list[str]:
    """Groups of three letters, with the word's ends marked."""
    marked = f" {word} "
    return [marked[i:i + 3] for i in range(len(word))]


class LanguageModel:
    """Log probabilities of letter groups per language, and the scripts each language uses."""

    def __init__(self, counts: list[tuple[str, str, int]], scripts: list[tuple[str, str, int]], switch: float = 15.0):
        self.languages = sorted({lang for lang, _, _ in counts})
        self.switch = switch
        at = {lang: i for i, lang in enumerate(self.languages)}
        self.groups: dict[str, int] = {}
        table = np.full((len({g for _, g, _ in counts}) + 1, len(at)), 0.5)
        for lang, group, n in counts:
            table[self.groups.setdefault(group, len(self.groups) + 1), at[lang]] += n
        table = np.log(table / table.sum(axis=0))
        # Only differences between languages matter; row 0, for groups never seen, makes none.
        self.table = (table - table.mean(axis=1, keepdims=True)).astype(np.float32)
        self.table[0] = 0
        used = Counter()
        for lang, name, n in scripts:
            used[lang, name] += n
        total = Counter()
        for (lang, _), n in used.items():
            total[lang] += n
        self.scripts = {name: np.array([used[lang, name] >= 0.02 * total[lang] for lang in self.languages])
                        for _, name in used}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word: its score in each language; languages that do not use its script score low."""
        groups = [self.groups.get(g, 0) for word in words for g in letter_groups(word)]
        starts = np.cumsum([0, *map(len, words[:-1])])
        out = np.add.reduceat(self.table[groups], starts, axis=0)
        names = np.searchsorted(_STARTS, [ord(word[0]) for word in words], side="right") - 1
        for name in np.unique(names):
            used, rows = self.scripts.get(_NAMES[name]), names == name
            if used is None or not used.any():
                out[rows] = 0
            else:
                out[np.ix_(rows, ~used)] = np.minimum(out[rows].min(axis=1), -self.switch)[:, None]
        return out

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The language number of each word on the best path."""
        total = scores.sum(axis=0)
        main = int(total.argmax())
        # A span in another language must gain at least half a switch over the main one to pay.
        gain = np.cumsum(scores - scores[:, main:main + 1], axis=0, dtype=np.float64)
        low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        if (gain - low).max() <= self.switch / 2:
            return np.full(len(scores), main)
        # For each word: the language that a switch comes from, and which languages are entered by one.
        best, switches = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(best)
            floor = top - self.switch
            switches.append((best.index(top), [b < floor for b in best]))
            best = [(b if b > floor else floor) + s for b, s in zip(best, row)]
        labels = [best.index(max(best))]
        for top, entered in reversed(switches):
            labels.append(top if entered[labels[-1]] else labels[-1])
        return np.array(labels[::-1])


def train(documents: DataFrame, trusted: Column, rows_per_language: int = 1500, groups: int = 60_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of rows that ``trusted`` admits and whose ``lang`` is not null.

    About ``rows_per_language`` rows are drawn from each language by hash, and each language keeps its
    ``groups`` most frequent letter groups, so a rare one is learned too; both bound what reaches the driver.
    """
    known = documents.where(trusted & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def rows(langs: list[str], texts: list[str]) -> dict:
        counts: Counter = Counter()
        for lang, text in zip(langs, texts):
            for word in WORD.findall(text.lower()):
                counts[lang, "", script(word)] += 1
                for group in letter_groups(word):
                    counts[lang, group, ""] += 1
        return {"lang": [k[0] for k in counts], "letters": [k[1] for k in counts],
                "script": [k[2] for k in counts], "n": list(counts.values())}

    frequent = Window.partitionBy("lang", F.col("letters") == "").orderBy(F.desc("n"), "letters", "script")
    counted = (map_texts(sample, ["lang", "text"], "lang string, letters string, script string, n long", rows)
               .groupBy("lang", "letters", "script").agg(F.sum("n").alias("n"))
               .withColumn("place", F.row_number().over(frequent)).where((F.col("place") <= groups) | (F.col("letters") == ""))
               .orderBy(F.desc("n"), "lang", "letters", "script").collect())
    return LanguageModel([(r["lang"], r["letters"], r["n"]) for r in counted if r["letters"]],
                         [(r["lang"], r["script"], r["n"]) for r in counted if r["script"]])


PREDICTED = "doc_id long, lang_pred string, score double, spans array<struct<lang string, first_word int, last_word int>>"


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole ``text``, its probability, and the spans of words by language.

    The language with most letters wins. A text that is null or has no letter, and every text if
    nothing was learned, is ``und`` with score 0 and no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(doc_ids: list, texts: list[str]) -> dict:
        m = shared.value
        if not hasattr(m, "words"):
            m.words = WordTable(m.word_scores)
        out: dict = {"doc_id": doc_ids, "lang_pred": [], "score": [], "spans": []}
        for text in texts:
            words = WORD.findall(text.lower())
            if not words or not m.languages:
                found = (UNKNOWN, 0.0, [])
            else:
                numbers = m.words.numbers(words)
                scores = m.words.table[numbers]
                labels = m.path(scores)
                cuts = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
                letters = np.bincount(labels, np.fromiter(map(len, words), np.int64, len(words)), len(m.languages))
                top = int(letters.argmax())
                inside = scores[labels == top].sum(axis=0, dtype=np.float64)
                found = (m.languages[top], float(1 / np.exp(np.minimum(inside - inside[top], 700)).sum()),
                         [{"lang": m.languages[labels[a]], "first_word": int(a), "last_word": int(b) - 1}
                          for a, b in zip(cuts, cuts[1:])])
            for column, value in zip(("lang_pred", "score", "spans"), found):
                out[column].append(value)
        return out

    return map_texts(documents, ["doc_id", "text"], PREDICTED, rows)
