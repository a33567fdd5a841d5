"""Passages of benchmark items inside documents.

A document is contaminated by an item when a window of as many words as the
item has a weighted 5-word-shingle similarity of 0.75 or more with it.  The
weight of a shingle is how often it occurs, and the similarity is the shared
weight over the united weight; letters A-Z are folded to lower case.

1. A window that reaches the threshold shares shingles with the item, so only
   windows around a shingle of the benchmark are looked at.
2. Each such window gets a 64-bit SimHash.  A multi-index over eight blocks of
   eight bits finds every item within the Hamming radius: of two fingerprints
   within it, at least one block differs in no more than an eighth as many bits.
3. The similarity of each candidate is computed exactly.

An item of fewer than five words is a single shingle, so a window of its size has
similarity 1 or 0: runs of as many words are looked up by their hashes.

The items are taken in blocks of bounded size, so a benchmark of any length
can be checked; each block is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import SHINGLE_WORDS, hash_words, run_hashes, shingles, text_bytes

SIMILARITY = 0.75
#: At the threshold about 11 of the 64 bits differ, with a deviation of 3.
RADIUS = 24
#: Characters and items in a block of the benchmark.
BLOCK_CHARS, BLOCK_ITEMS = 1 << 23, 4096

MATCHES = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def simhashes(values: np.ndarray, width: int) -> np.ndarray:
    """SimHash of each run of ``width`` consecutive shingles."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32) * 2 - 1
    sums = np.zeros((len(values) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(sums[width:] - sums[:-width] > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Shared over united weight of two lists of shingles."""
    a, n = np.unique(left, return_counts=True)
    b, m = np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (len(left) + len(right) - shared)


class Items:
    """A block of benchmark items, indexed by shingle and by fingerprint."""

    def __init__(self, items: list[tuple[int, str]]):
        found = [(i, hash_words(text_bytes(text), fold_case=True)) for i, text in items]
        #: By number of words, the ids of the items of each single shingle.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, h in found:
            if 0 < len(h) < SHINGLE_WORDS:
                self.short.setdefault(len(h), {}).setdefault(int(shingles(h)[0]), []).append(i)
        self.short_runs = {words: np.array(sorted(items), np.uint64) for words, items in self.short.items()}
        found = [(i, h) for i, h in found if len(h) >= SHINGLE_WORDS]
        self.ids = [i for i, _ in found]
        self.words = np.array([len(h) for _, h in found], np.int64)
        self.sets = [shingles(h) for _, h in found]
        owners = np.repeat(np.arange(len(found)), [len(s) for s in self.sets])
        every = np.concatenate([np.empty(0, np.uint64), *self.sets])
        order = np.argsort(every, kind="stable")
        self.shingles, self.owners = every[order], owners[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(every >> np.uint64(44)).astype(np.int64)] = True
        prints = np.array([simhashes(s, len(s))[0] for s in self.sets], np.uint64)
        self.prints = prints
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :]) <= RADIUS // 8
        self.blocks = [near[:, prints.view(np.uint8).reshape(-1, 8)[:, k]] for k in range(8)]

    def within(self, fingerprints: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (fingerprint, item) no further apart than the radius."""
        parts = fingerprints.view(np.uint8).reshape(-1, 8)
        candidates = np.zeros((len(parts), len(items)), bool)
        for k, block in enumerate(self.blocks):
            candidates |= block[np.ix_(parts[:, k], items)]
        rows, columns = np.nonzero(candidates)
        close = np.bitwise_count(fingerprints[rows] ^ self.prints[items[columns]]) <= RADIUS
        return rows[close], items[columns[close]]

    def _short_matches(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        for words, items in self.short.items():
            if len(hashes) < words:
                continue
            runs, known = run_hashes(hashes, words) ^ np.uint64(words), self.short_runs[words]
            hits = np.flatnonzero(known[np.searchsorted(known[:-1], runs)] == runs)
            found, first = np.unique(runs[hits], return_index=True)
            for run, start in zip(found.tolist(), hits[first].tolist()):
                for item in items[run]:
                    yield item, start, words, 1.0

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, float]]:
        """Item id, first word, words and similarity of the best window per item."""
        hashes = hash_words(text_bytes(text), fold_case=True)
        yield from self._short_matches(hashes)
        own = shingles(hashes)
        hits = np.flatnonzero(self.seen[(own >> np.uint64(44)).astype(np.int64)])
        low, high = (np.searchsorted(self.shingles, own[hits], side) for side in ("left", "right"))
        hits, low, high = hits[high > low], low[high > low], high[high > low]
        if not len(hits):
            return
        items = np.unique(np.concatenate([self.owners[a:b] for a, b in {*zip(low.tolist(), high.tolist())}]))
        best: dict[int, tuple[float, int, int]] = {}
        for words in np.unique(self.words[items]):
            same = items[self.words[items] == words]
            size = min(int(words), len(hashes))
            width = max(1, size - SHINGLE_WORDS + 1)
            inside = np.zeros(len(own) + 1, np.int64)
            np.add.at(inside, np.maximum(hits - width + 1, 0), 1)
            np.add.at(inside, hits + 1, -1)
            starts = np.flatnonzero(np.cumsum(inside[: len(own) - width + 1]) > 0)
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                if not len(group):
                    continue
                prints = simhashes(own[group[0] : group[-1] + width], width)
                for row, item in zip(*self.within(prints, same)):
                    start = int(group[row])
                    value = similarity(own[start : start + width], self.sets[item])
                    if value >= SIMILARITY and value > best.get(item, (0,))[0]:
                        best[item] = (value, start, size)
        for item, (value, start, size) in best.items():
            yield self.ids[item], start, size, value


def _search(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *match) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for match in items.matches(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= BLOCK_CHARS or len(block) >= BLOCK_ITEMS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The best matching window of every document and item that match.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and
    ``similarity``; documents without a match have no row.  NULL, empty and
    blank texts match nothing on either side.  An item of fewer than five words
    matches wherever its words stand in a row, and a document shorter than an
    item is one window.
    Repeated items each match; other columns are not looked at.
    """
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long"), F.col("text")).where("text IS NOT NULL")
    found = documents.sparkSession.createDataFrame([], MATCHES)
    for block in _blocks(items):
        found = found.unionByName(documents.mapInArrow(_search(Items(block)), MATCHES))
    return found


def contaminated_documents(spark, root: str) -> DataFrame:
    """Matches of the ``benchmark`` table in the ``documents`` table."""
    return contaminated_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
