"""Ranked search over all documents, term at a time, with limited accumulators.

1. Every document becomes its distinct terms (as 64-bit hashes) with counts, in
   one pass over the texts.  Document frequencies are needed for the queries'
   terms only.
2. Documents are searched in shards, one per Arrow batch, each with an inverted
   index of its own.  A query's terms are taken rarest first.  Each document met
   gets an accumulator until the terms left can no longer lift a new one to the
   k-th best score so far; from then on only existing accumulators grow, and all
   of them by exact amounts.
3. Each task hands on its best k documents per query, and a window ranks them.

The k-th best score is carried from shard to shard, so later shards open few
accumulators.  Queries are taken in blocks of a bounded number of terms, each
with one pass over the compact term table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import text_bytes
from strata.scratch import stored

TOP = 10
#: Terms (counted once per query) of a block of queries that one pass answers.
#: A query with more terms is a block of its own.
BLOCK_TERMS = 1 << 20

#: Runs of digits, letters and all characters beyond ASCII, in UTF-8.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

#: A term's share of a score before its weight: SCALE * tf / (1000 * tf + 8 * m).
SCALE = 1_000_000_000

FOUND = "item_id long, doc_id long, score long"


def term_counts(text: str | None) -> Counter:
    """Terms of a text, A-Z folded to a-z, with their counts."""
    return Counter(_TERM.findall(text_bytes(text).lower()))


def _term_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column(1):
            found = term_counts(text.as_py())
            lengths.append(found.total())
            terms.append(np.array([digest(term) for term in found], np.uint64).view(np.int64))
            counts.append(np.fromiter(found.values(), np.int64, len(found)))
        columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))]
        yield pa.record_batch([batch.column(0), *columns], ["id", "length", "terms", "counts"])


def term_vectors(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``length`` (terms with repeats), ``terms`` and ``counts`` per row."""
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    return rows.mapInArrow(_term_vectors, "id long, length long, terms array<long>, counts array<long>")


def weight(documents: int, df: int) -> int:
    """Weight of a term that ``df`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


class _Best:
    """The best documents of one query so far: highest score, then smallest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.docs = size, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[: self.size]
        self.scores, self.docs = scores[order], docs[order]

    def to_beat(self) -> int:
        """A document with less than this can't get in any more."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1


class _Shard:
    """Inverted index of a batch of documents, for the terms of the queries only."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: np.ndarray, documents: int, all_terms: int):
        terms = batch.column("terms")
        sizes = np.diff(terms.offsets.to_numpy())
        place = np.searchsorted(vocabulary, values := terms.flatten().to_numpy())
        hits = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == values)
        hits = hits[np.argsort(place[hits], kind="stable")]
        self.docs = np.repeat(np.arange(len(sizes)), sizes)[hits]
        tf = batch.column("counts").flatten().to_numpy()[hits]
        slack = 10 + 90 * batch.column("length").to_numpy() * documents // max(all_terms, 1)
        self.shares = SCALE * tf // (1000 * tf + 8 * slack[self.docs])
        self.starts = np.searchsorted(place[hits], np.arange(len(vocabulary) + 1))
        self.totals, self.met = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), bool)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: _Best, ids: np.ndarray) -> None:
        """Add this shard's best documents for terms ordered rarest first."""
        present = self.starts[terms + 1] > self.starts[terms]
        terms, weights, totals, met = terms[present], weights[present], self.totals, self.met
        lists = [(self.docs[a:b], w * self.shares[a:b]) for a, b, w in zip(self.starts[terms], self.starts[terms + 1], weights)]
        most = [int(amounts.max()) for _, amounts in lists]
        rest, opened, growing, to_beat = sum(most), [], True, best.to_beat()
        for (docs, amounts), bound in zip(lists, most):
            if growing and rest < to_beat:
                growing = False
            if growing:
                opened.append(docs[~met[docs]])
                met[docs] = True
                totals[docs] += amounts
                if len(docs) >= best.size:
                    # the k-th partial score among these documents is reached by k documents at least
                    to_beat = max(to_beat, int(np.partition(totals[docs], -best.size)[-best.size]))
            else:
                kept = met[docs]
                totals[docs[kept]] += amounts[kept]
            rest -= bound
        if opened:
            docs = np.concatenate(opened)
            scores = totals[docs]
            totals[docs], met[docs] = 0, False
            good = scores >= best.to_beat()
            best.add(scores[good], ids[docs[good]])


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], vocabulary: np.ndarray, documents: int, all_terms: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        for batch in batches:
            shard, ids = _Shard(batch, vocabulary, documents, all_terms), batch.column("id").to_numpy()
            for (_, terms, weights), found in zip(queries, best):
                shard.search(terms, weights, found, ids)
        items = np.repeat(np.array([item for item, _, _ in queries], np.int64), [len(found.docs) for found in best])
        columns = [items, np.concatenate([found.docs for found in best]), np.concatenate([found.scores for found in best])]
        yield pa.record_batch([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return run


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    """Queries in order of id, in blocks of at most ``size`` terms altogether."""
    block, held = [], 0
    for row in rows:
        if block and held + len(row["terms"]) > size:
            yield block
            block, held = [], 0
        block.append(row)
        held += len(row["terms"])
    if block:
        yield block


def search(documents: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    are ranked by ascending id.  Only documents with a score above 0 are listed.
    NULL texts and texts without a term find nothing and are not found, and only
    documents with a term count in the statistics.  Rows without an id are left
    out.  Item rows with the same id are one query with the terms of all; of
    documents with the same id each is ranked.  Other columns are not looked at.
    """
    vectors = stored(term_vectors(documents, "doc_id", "text").where("length > 0"), "term_vectors")
    totals = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()

    wanted = term_vectors(items, "item_id", "text").select(F.col("id").alias("item_id"), F.explode("terms").alias("term")).distinct()
    wanted = stored(wanted, "query_terms")
    asked = vectors.select(F.explode("terms").alias("term")).join(wanted.select("term").distinct(), "term", "left_semi")
    known = wanted.join(asked.groupBy("term").agg(F.count("*").alias("df")), "term").groupBy("item_id").agg(F.collect_list(F.struct("df", "term")).alias("terms"))
    queries = stored(known, "queries").orderBy("item_id")

    found = None
    for block in _blocks(queries.toLocalIterator(), block_terms):
        vocabulary = np.unique(np.concatenate([[t["term"] for t in row["terms"]] for row in block]).astype(np.int64))
        ready = []
        for row in block:
            terms = sorted(row["terms"], key=lambda t: (t["df"], t["term"]))
            places = np.searchsorted(vocabulary, np.array([t["term"] for t in terms], np.int64))
            ready.append((row["item_id"], places, np.array([weight(totals["documents"], t["df"]) for t in terms], np.int64)))
        part = stored(vectors.mapInArrow(_search(ready, vocabulary, totals["documents"], totals["terms"], top), FOUND), "found")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = wanted.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark, root: str) -> DataFrame:
    """The best documents of the ``documents`` table for each ``benchmark`` item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
