"""Tokens per document under a unigram model, with scores shared between words by their prefixes.

The distinct words of a slice of texts form a trie. Walked depth first, every node extends its
parent by one character, so the best segmentation up to that character is worked out once for all
words that share the prefix. Nodes at which a word ends keep its token count.
"""

from __future__ import annotations

import math
from os.path import commonprefix

from pyspark.sql import DataFrame

from matchlake.llm.texts import map_texts

#: Marks the start of a word in the vocabulary.
START = "▁"


def zipf_scores(path: str) -> dict[str, int]:
    """Unigram scores of a sentencepiece file's pieces: log probabilities by Zipf's law, in millionths.

    The file ranks its pieces by frequency but gives no probabilities. Whole numbers keep sums and
    ties exact. Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=path)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())
              if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: round(-1e6 * (math.log(rank) + total)) for rank, piece in enumerate(pieces, 1)}


class UnigramCounts(dict):
    """Token count of each word by its best segmentation; of equal scores the fewest tokens win.

    A character outside the vocabulary costs ``unknown`` and one token per UTF-8 byte. Up to
    ``keep`` words are held.
    """

    def __init__(self, scores: dict[str, int], unknown: int = -30_000_000, keep: int = 700_000):
        super().__init__()
        self.scores, self.unknown, self.keep = scores, unknown, keep
        self.longest = max(map(len, scores), default=1)

    def learn(self, words: set[str]) -> None:
        """Count the tokens of new words in one walk over their trie, in sorted (depth-first) order."""
        path = START
        best = [(0, 0), self._node(path, [(0, 0)], 1)]  # by depth: score and minus the tokens so far
        for word in sorted(words):
            marked = START + word
            shared = len(commonprefix((path, marked)))
            del best[shared + 1:]
            for depth in range(shared + 1, len(marked) + 1):
                best.append(self._node(marked, best, depth))
            path = marked
            self[word] = -best[-1][1]

    def _node(self, word: str, best: list[tuple[int, int]], depth: int) -> tuple[int, int]:
        score, count = best[depth - 1]
        top = (score + self.unknown, count - len(word[depth - 1].encode()))
        for start in range(max(0, depth - self.longest), depth):
            if (piece := self.scores.get(word[start:depth])) is not None:
                score, count = best[start]
                top = max(top, (score + piece, count - 1))
        return top

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its words."""
        words = set().union(*texts)
        if len(self) > self.keep:
            self.clear()
        self.learn(words.difference(self))
        return [sum(map(self.__getitem__, text)) for text in texts]


_COUNTS: dict[str, UnigramCounts] = {}


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """``n_words`` (between white space) and ``n_tokens`` of every ``text``; a null or empty text has none."""
    def rows(doc_ids: list, texts: list[str]) -> dict:
        if model not in _COUNTS:
            _COUNTS[model] = UnigramCounts(zipf_scores(model))
        words = [t.split() for t in texts]
        return {"doc_id": doc_ids, "n_words": list(map(len, words)), "n_tokens": _COUNTS[model].count(words)}

    return map_texts(documents, ["doc_id", "text"], "doc_id long, n_words long, n_tokens long", rows)
