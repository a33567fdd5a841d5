"""Ranked search against scores worked out for every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from strata.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _ranked(documents: list, items: list, top: int) -> list[tuple]:
    """Scores of all documents for all items, in plain Python."""
    counts = [(k, Counter(TERM.findall((t or "").translate(FOLD)))) for k, t in documents if k is not None]
    counts = [(k, c) for k, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    queries: dict[int, set] = {}
    for item, text in items:
        queries.setdefault(item, set()).update(TERM.findall((text or "").translate(FOLD)))
    out = []
    for item, terms in queries.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)] + ["Éa", "ÉA", "x-y", "don't", "naïve", "日本"]
    weights = [1 / (k + 1) for k in range(len(words))]
    documents = [(k, " ".join(rng.choices(words, weights, k=rng.randint(1, 80)))) for k in range(700)]
    documents += [(1000 + k, documents[3][1]) for k in range(15)]  # ties
    documents += [(2000, None), (2001, ""), (2002, "-- !"), (2003, " ".join(rng.choices(words, k=50_000))), (None, "w1 w2")]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for k in range(25)]
    items += [(50, None), (51, "?!"), (52, "unknown"), (53, "W1 w1 W2"), (54, documents[3][1]), (55, "w5"), (55, "w9 w5")]
    return documents, items


@pytest.mark.parametrize(("top", "block_terms", "batch"), [(10, 1 << 20, 10_000), (3, 60, 50)])
def test_ranks_match_scores_of_all_documents(spark, corpus, top, block_terms, batch):
    documents, items = corpus
    docs = spark.createDataFrame([(k, t, 1) for k, t in documents], "doc_id long, text string, terms int").repartition(3)
    queries = spark.createDataFrame([(k, t, "x") for k, t in items], "item_id long, text string, df string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = search(docs, queries, top, block_terms).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found)) == _ranked(documents, items, top)


def test_without_documents_or_items_nothing_is_found(spark, corpus):
    documents, items = spark.createDataFrame(corpus[0], "doc_id long, text string"), spark.createDataFrame(corpus[1], "item_id long, text string")
    assert search(documents.limit(0), items).count() == 0
    assert search(documents, items.limit(0)).count() == 0
