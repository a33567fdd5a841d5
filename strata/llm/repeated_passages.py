"""Passages that repeat across documents, found with one FM-index per shard.

A window is 13 consecutive words of one document.  A window repeats when its
word sequence also starts in a document with a smaller id; every word that a
repeating window covers is removed, so the first document keeps the passage.

Searching every text in an index of every shard would cost the square of the
corpus.  Here equal windows always meet in the same shard:

1. Each window is represented by its anchor, the five-word run in it with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs.
2. Anchors are counted over the whole corpus; windows whose anchor stands in
   one document only are unique and need no search.
3. The remaining stretches of text go to the shard of their anchor.  The shard
   indexes each different stretch once, runs a backward search for all of its
   windows, and takes the smallest document id of each interval.

Equal anchors and stretches are combined inside each batch before they are
sent, so a line that stands in a third of all documents adds one entry per
batch to its shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FMIndex
from strata.llm.words import distinct, hash_words, mix, place_free_sums, run_hashes, text_bytes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
#: The table of intervals that a backward search starts from.
_START_WORDS = 8

_ASKED = "shard int, known boolean, docs binary, found binary, starts binary, lengths binary, words binary"
_ANSWERED = "home int, docs binary, found binary"


def window_anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of each window of a text, by the window's first word."""
    runs = run_hashes(hashes, ANCHOR_WORDS)
    count = len(hashes) - WINDOW_WORDS + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    smallest = runs[:count].copy()
    for k in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(smallest, runs[k : k + count], out=smallest)
    return smallest


def _dealt(docs: np.ndarray, found: np.ndarray, shards: int) -> Iterator[tuple[int, bytes, bytes]]:
    """What was found about documents, packed for the shard that each is at home in."""
    order = np.lexsort((docs, docs % shards))
    docs, found = docs[order], found[order]
    cuts = np.searchsorted(docs % shards, np.arange(shards + 1))
    for home, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield home, docs[a:b].tobytes(), found[a:b].tobytes()


def _answers(known: pa.Table, docs: np.ndarray, found: np.ndarray, shards: int) -> pa.Table:
    """Answers of a shard, after those that only pass through it."""
    homes, packed, values = zip(*_dealt(docs, found, shards)) if len(docs) else ((), (), ())
    own = pa.table([pa.array(homes, pa.int32()), pa.array(packed, pa.binary()), pa.array(values, pa.binary())], ["home", "docs", "found"])
    return pa.concat_tables([known.select(["shard", "docs", "found"]).rename_columns(own.column_names).cast(own.schema), own])


def _request(rows: list[dict]) -> pa.RecordBatch:
    names = ["shard", "known", "docs", "found", "starts", "lengths", "words"]
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 5]
    return pa.record_batch([pa.array([row.get(n) for row in rows], k) for n, k in zip(names, kinds)], names)


def _known_rows(docs: np.ndarray, found: np.ndarray, shards: int) -> list[dict]:
    """What a batch found out by itself."""
    return [{"shard": home, "known": True, "docs": packed, "found": values} for home, packed, values in _dealt(docs, found, shards)]


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _ask_anchors(shards: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [distinct(window_anchors(hash_words(text_bytes(t.as_py())))) for t in batch.column(1)]
            anchors, docs = np.concatenate([np.empty(0, np.uint64), *found]), np.repeat(ids, [len(x) for x in found])
            order = np.argsort(anchors, kind="stable")
            anchors, docs = anchors[order], docs[order]
            same = np.zeros(len(anchors) + 1, bool)
            same[1:-1] = anchors[1:] == anchors[:-1]
            repeated = same[1:] | same[:-1]
            rows = _known_rows(docs[repeated], anchors[repeated], shards)
            anchors, docs = anchors[~same[:-1]], docs[~same[:-1]]
            order = np.argsort(anchors % np.uint64(shards), kind="stable")
            anchors, docs = anchors[order], docs[order]
            cuts = np.searchsorted(anchors % np.uint64(shards), np.arange(shards + 1, dtype=np.uint64))
            rows += [{"shard": k, "known": False, "found": anchors[a:b].tobytes(), "docs": docs[a:b].tobytes()} for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield _request(rows)

    return run


def _repeated_anchors(shards: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        known, asked = table.filter(table["known"]), table.filter(pa.compute.invert(table["known"]))
        anchors, docs = _joined(asked["found"], np.uint64), _joined(asked["docs"], np.int64)
        order = np.argsort(anchors, kind="stable")
        anchors, docs = anchors[order], docs[order]
        same = np.zeros(len(anchors) + 1, bool)
        same[1:-1] = anchors[1:] == anchors[:-1]
        repeated = same[1:] | same[:-1]
        return _answers(known, docs[repeated], anchors[repeated], shards)

    return run


def _per_document(table: pa.Table) -> pa.Table:
    """Everything found about each document that is at home in a shard."""
    docs, found = _joined(table["docs"], np.int64), _joined(table["found"], np.uint64)
    order = np.argsort(docs, kind="stable")
    docs, found = docs[order], found[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    values = [found[a:b].tobytes() for a, b in zip(starts, np.r_[starts[1:], len(docs)])]
    return pa.table([pa.array(docs[starts]), pa.array(values, pa.binary())], ["doc_id", "found"])


def _ask_stretches(shards: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text, found in zip(batch.column(0).to_numpy(), batch.column(1), batch.column(2)):
                hashes = hash_words(text_bytes(text.as_py()))
                anchors = window_anchors(hashes)
                known = np.sort(np.frombuffer(found.as_py(), np.uint64))
                starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                ends = np.r_[starts[1:], len(anchors)] + WINDOW_WORDS - 1
                at = np.minimum(np.searchsorted(known, anchors[starts]), len(known) - 1)
                keep = known[at] == anchors[starts]
                starts, ends = starts[keep], ends[keep]
                keys = mix(place_free_sums(hashes, starts, ends))
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                parts.append((np.full(len(starts), doc), starts, ends - starts, keys, anchors[starts] % np.uint64(shards), [short[a:b] for a, b in zip(starts, ends)]))
            if not parts:
                continue
            docs, starts, lengths, keys, homes = (np.concatenate(x) for x in list(zip(*parts))[:5])
            words = [w for p in parts for w in p[5]]
            order = np.lexsort((docs, keys))
            first = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(order) else np.empty(0, bool)
            smallest = docs[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
            settled = order[docs[order] > smallest]
            rows = _known_rows(docs[settled], _spans(starts[settled], starts[settled] + lengths[settled]), shards)
            asking = order[docs[order] == smallest]
            asking = asking[np.argsort(homes[asking], kind="stable")]
            cuts = np.searchsorted(homes[asking], np.arange(shards + 1, dtype=np.uint64))
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    own = asking[a:b]
                    rows.append(
                        {
                            "shard": k,
                            "known": False,
                            "found": keys[own].tobytes(),
                            "docs": docs[own].astype(np.int64).tobytes(),
                            "starts": starts[own].astype(np.int32).tobytes(),
                            "lengths": lengths[own].astype(np.int32).tobytes(),
                            "words": np.concatenate([words[i] for i in own]).tobytes(),
                        }
                    )
            yield _request(rows)

    return run


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """First word and end of each span, packed in one number."""
    return np.stack([starts, ends], axis=1).astype(np.int32).view(np.uint64).ravel()


def smallest_documents(words: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every word of the stretches, the smallest document id over all
    stretches in which the window that starts at this word also stands; the
    largest possible id where no whole window starts."""
    values, symbols = np.unique(words, return_inverse=True)
    ends = np.cumsum(lengths)
    text = np.insert(symbols + 1, ends, 0)
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    place = np.arange(len(text)) - np.repeat(ends - lengths + np.arange(len(lengths)), lengths + 1)
    index = FMIndex(text)
    queries = np.flatnonzero(place <= lengths[owner] - WINDOW_WORDS)
    rest = WINDOW_WORDS - _START_WORDS
    low, high = index.starting(queries + rest, _START_WORDS)
    for k in range(rest - 1, -1, -1):
        low, high = index.extend(text[queries + k], low, high)
    starts, which = np.unique(low, return_inverse=True)
    stops = np.empty(len(starts), np.int64)
    stops[which] = high
    by_suffix = np.append(docs[owner][index.suffixes], np.iinfo(np.int64).max)
    smallest = np.minimum.reduceat(by_suffix, np.stack([starts, stops], axis=1).ravel())[::2]
    out = np.full(len(text), np.iinfo(np.int64).max)
    out[queries] = smallest[which]
    return out[text > 0]


def _repeated_windows(shards: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        known, asked = table.filter(table["known"]), table.filter(pa.compute.invert(table["known"]))
        if not len(asked):
            return _answers(known, np.empty(0, np.int64), np.empty(0, np.uint64), shards)
        kinds = {"found": np.uint64, "docs": np.int64, "starts": np.int32, "lengths": np.int32, "words": np.uint32}
        keys, docs, starts, lengths, words = (_joined(asked[c], k) for c, k in kinds.items())
        starts, lengths = starts.astype(np.int64), lengths.astype(np.int64)
        order = np.lexsort((docs, keys))
        first = np.r_[True, keys[order][1:] != keys[order][:-1]]
        which = np.empty(len(keys), np.int64)
        which[order] = np.cumsum(first) - 1
        heads = order[first]

        def spread(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
            return np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)

        own_words = words[spread((np.cumsum(lengths) - lengths)[heads], lengths[heads])]
        smallest = smallest_documents(own_words, lengths[heads], docs[heads])
        count = lengths - WINDOW_WORDS + 1
        entry = np.repeat(np.arange(len(keys)), count)
        repeats = smallest[spread((np.cumsum(lengths[heads]) - lengths[heads])[which], count)] < docs[entry]
        entry, place = entry[repeats], spread(starts, count)[repeats]
        begins = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]) | (place[1:] != place[:-1] + 1)][: len(entry)])
        lasts = np.r_[begins[1:], len(entry)][: len(begins)] - 1
        return _answers(known, docs[entry[begins]], _spans(place[begins], place[lasts] + WINDOW_WORDS), shards)

    return run


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, packed (first word, end) int32 pairs, of every
    document with repeated windows; expects ``doc_id`` and ``text``."""
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def per_document(asked: DataFrame, answer: Callable) -> DataFrame:
        answers = asked.groupBy("shard").applyInArrow(answer(shards), _ANSWERED)
        return answers.groupBy("home").applyInArrow(_per_document, "doc_id long, found binary")

    anchors = per_document(documents.mapInArrow(_ask_anchors(shards), _ASKED), _repeated_anchors)
    suspects = documents.join(anchors, "doc_id", "left").where("found IS NOT NULL")
    return per_document(suspects.mapInArrow(_ask_stretches(shards), _ASKED), _repeated_windows).withColumnRenamed("found", "spans")


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, texts = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = text_bytes(text.as_py()).split()
            totals.append(len(words))
            if spans.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                pairs = np.frombuffer(spans.as_py(), np.int32).reshape(-1, 2)
                np.add.at(change, pairs[:, 0], 1)
                np.add.at(change, pairs[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages that an earlier document already has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words that
    stay, joined by one space).  NULL and empty texts have no words, and texts
    of fewer than 13 words lose none.  Passages repeated inside one document
    only, or among rows with the same id, stay.  Rows without an id are left
    out; other columns are not looked at.
    """
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    return documents.join(repeated_spans(documents), "doc_id", "left").mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, text string")


def kept_words(spark, root: str) -> DataFrame:
    """Words, removed words and a digest of what stays, per document."""
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
