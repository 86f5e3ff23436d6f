"""Look up per-word results once per distinct word.

Running text repeats its words, so work that depends on one word alone is done
when the word first turns up and then read from arrays. Arrow splits texts and
finds the distinct words, so Python handles only those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

T = TypeVar("T")

#: What an entry of the index takes beside the word's own bytes.
ENTRY_BYTES = 160


class WordCache:
    """Arrays of values per word, computed by ``compute`` for unseen words.

    ``compute`` gets a list of words and returns the number of values of each,
    and arrays that hold the values of all of them in a row. A cache that would
    outgrow ``most`` bytes starts afresh, which bounds its memory, however long
    the words are, and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, list[np.ndarray]]], most: int = 40 << 20):
        self.compute, self.most = compute, most
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.lengths, self.columns, self.held = np.zeros(0, np.int64), None, 0

    def _learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.index]
        if new and self.held > self.most:
            self._clear()
            new = words
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            lengths, columns = self.compute(new)
            self.held += sum(map(len, new)) + ENTRY_BYTES * len(new) + sum(c.nbytes for c in columns)
            self.lengths = np.concatenate([self.lengths, lengths])
            self.columns = columns if self.columns is None else [np.concatenate(both) for both in zip(self.columns, columns)]
            self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number of values of every word, and the values of all words in a row. ``words`` isn't empty."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist() takes ten times as long
        self._learn(distinct)
        at = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        lengths, places = self.lengths[at], at
        if len(self.lengths) != self.lengths.sum() or self.lengths.min() != 1:
            ends = np.cumsum(lengths)
            places = np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1])
        found = lengths, [c[places] for c in self.columns]
        if self.held > self.most:
            self._clear()
        return found


@lru_cache(maxsize=1)
def loaded(make: Callable[[bytes], T], definition: bytes) -> T:
    """What ``make`` builds from a model's bytes.

    Spark keeps its Python workers for later stages, so a worker holds only the
    model it used last, with its cache.
    """
    return make(definition)


def flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of lists of ids, and all ids in a row."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return lengths, np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum()))


def in_small_batches(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """Have Spark hand documents to Python in smaller batches than by default, as texts can be long.

    The setting holds for the session from then on; a smaller one is left alone.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(setting)) <= rows:
        docs.sparkSession.conf.set(setting, str(rows))
    return docs


def in_portions(texts: pa.Array, most: int = 2_000_000) -> Iterator[pa.Array]:
    """Cut an array of texts into slices of about so many bytes, to bound the memory of a step. Nulls become empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        held = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, held + most, "right")))
        yield texts.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop
