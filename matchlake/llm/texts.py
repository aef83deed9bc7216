"""Helpers for operators that work on whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

#: Code points handled at once inside a task, so that memory does not depend on the batch size.
SLICE_CHARS = 2_000_000


def text_slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` holding about ``chars`` code points each; a longer text stands alone."""
    lo = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > chars:
            yield lo, i
            lo, total = i, 0
        total += len(text)
    if lo < len(texts):
        yield lo, len(texts)


def map_texts(df: DataFrame, columns: list[str], schema: str, rows: Callable[..., dict]) -> DataFrame:
    """Apply ``rows`` to slices of ``columns`` (the last one the text; null counts as empty).

    ``rows`` gets one list per column and returns a list or array per output column, of any
    common length. The work runs in Spark tasks, slice by slice.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = df.select(*columns)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_slices(batch):
                *others, texts = (c.to_pylist() for c in part.columns)
                out = rows(*others, [t or "" for t in texts])
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    return kept.mapInArrow(run, schema)


def arrow_slices(batch: pa.RecordBatch, size: int = 2 * SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Split a batch so that the texts in its last column take about ``size`` bytes a slice."""
    if batch.num_rows == 0:
        return
    lengths = np.array([n or 0 for n in pa.compute.binary_length(batch.column(batch.num_columns - 1)).to_pylist()])
    block = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        yield batch.slice(lo, hi - lo)


def ragged_gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``flat[s:s + n]`` for every start and length."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class WordTable(dict):
    """Numbers distinct words and keeps one row of values for each, computed once by ``values(words)``.

    Holds up to about ``keep`` words and starts afresh between texts when full.
    """

    def __init__(self, values: Callable[[list[str]], np.ndarray], keep: int = 400_000):
        super().__init__()
        self.values, self.keep = values, keep
        self.new: list[str] = []
        self.table: np.ndarray | None = None

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[str]) -> np.ndarray:
        """The row of ``table`` for each word."""
        if len(self) > self.keep:
            self.clear()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            rows, first = self.values(self.new), len(self) - len(self.new)
            if self.table is None or len(self) > len(self.table):
                table = np.zeros((max(1024, 2 * len(self)), rows.shape[1]), rows.dtype)
                table[:first] = self.table[:first] if first else 0
                self.table = table
            self.table[first:len(self)] = rows
            self.new = []
        return found
