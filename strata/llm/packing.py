"""Pack tokenized documents into sequences of a fixed capacity.

How pieces combine depends on their lengths only, so the plan is made from a
histogram with one count per length, whatever the number of documents:

1. The longest length left opens a sequence and leaves a gap.
2. A single length, a pair or a triple whose sum is exactly the gap closes it,
   if enough pieces of these lengths are left.
3. Without such a combination the longest length that fits is added (best
   fit), and the remaining gap is tried again.
4. The combination is used as many times as its lengths are available.

Each piece then finds its place by its rank among the pieces of its length.
Ranks are counted in buckets, so a length shared by very many documents is
spread over tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.words import text_bytes
from strata.scratch import stored

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"

#: Signs at the end of a word that are tokens of their own; an apostrophe may not be.
_SIGNS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"

#: Words whose ids a worker remembers before it forgets them all.
_REMEMBERED = 1 << 20


class _WordIds(dict):
    """Ids of a word between white space, as little-endian 32-bit numbers.

    The tokenizer never joins text across white space and splits letters from
    punctuation, so words, and words without the signs at their end, can be
    tokenized alone.  If it folds case, so do words before they are looked up.
    Small letters a-z go straight to its model if it does nothing to them before.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.plain = self.tokenizer.model, False
        self.folds_case = self.encode(b"AZ") == self.encode(b"az")
        letters = bytes(range(97, 123))
        self.plain = self.encode(letters) == self.encode_letters(letters)

    def encode_letters(self, word: bytes) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(word.decode())])

    def encode(self, word: bytes) -> bytes:
        if self.plain and word.isalpha() and word.islower():
            return self.encode_letters(word)
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        bare = word.rstrip(_SIGNS)
        if self.folds_case and word != word.lower():
            value = self[word.lower()]
        elif bare != word and bare.decode("utf-8", "replace")[-1:].isalnum():
            value = self[bare] + self[word[len(bare) :]]
        else:
            value = self.encode(word)
        self[word] = value
        return value


_known: dict[str, _WordIds] = {}


def _word_ids(definition: str) -> _WordIds:
    known = _known.get(definition)
    if known is None or len(known) > _REMEMBERED:
        _known.clear()
        known = _known[definition] = _WordIds(definition)
    return known


def _tokenize(definition: str, capacity: int, with_ids: bool):
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text_bytes(text.as_py()).split()
                data = b"".join(map(_word_ids(definition).__getitem__, words)) + END_ID.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(data), 4 * capacity)):
                    piece = data[at : at + 4 * capacity]
                    docs.append(doc)
                    pieces.append(k)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            yield pa.record_batch([*columns, *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])], names)

    return run


def _exact(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, longest first."""
    if left[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (left[longer] > 0) & (left[total - longer] > (longer * 2 == total))
        k = int(fits.argmax()) if len(fits) else 0
        return [int(longer[k]), total - int(longer[k])] if len(fits) and fits[k] else None

    if found := pair(gap):
        return found
    for first in np.flatnonzero(left[: gap - 1])[::-1]:
        if 3 * first < gap:
            break
        left[first] -= 1
        rest = pair(gap - int(first))
        left[first] += 1
        if rest:
            return [int(first), *rest]
    return None


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity of a sequence.  Every piece is used exactly once.
    """
    left, capacity, out = counts.astype(np.int64), len(counts) - 1, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            used, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                more = (_exact(gap, left) if 3 * fitting[-1] >= gap else None) or [int(fitting[-1])]
                for length in more:
                    left[length] -= 1
                    gap -= length
                used += more
            lengths, needed = np.unique(used, return_counts=True)
            again = int((left[lengths] // needed).min())
            left[lengths] -= again * needed
            out.append((used, again + 1))
    return out


def _places(combinations: list[tuple[list[int], int]], capacity: int) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, by length and rank."""
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in combinations:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    rows.sort()
    return np.array(rows, np.int64).reshape(-1, 4)


def _place(places: np.ndarray):
    firsts = np.searchsorted(places[:, 0], np.arange(places[:, 0].max(initial=0) + 2))
    keys = places[:, 0] * (1 << 48) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.maximum(np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1, firsts[length])
            found = [pa.array(places[row, 2] + rank - places[row, 1]), pa.array(places[row, 3])]
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.record_batch([*(batch.column(n) for n in kept), *found], [*kept, "sequence_id", "offset"])

    return run


def pack(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its token ids followed by the end id 1; only one longer than
    the capacity is cut, into full pieces and a last shorter one.  NULL and
    empty texts are the end id alone.  Returns a row per piece: ``doc_id``,
    ``piece``, ``start`` (ids before it in the document), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, and ``ids`` on request.
    Rows with equal or NULL ids are documents of their own; other columns are
    not looked at.  ``tokenizer`` is the path of a ``tokenizers`` file, by
    default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(documents.mapInArrow(_tokenize(definition, capacity, with_ids), schema), "pieces")

    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(buckets)))
    counts = stored(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("own", F.row_number().over(own)).join(before, ["length", "bucket"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, (F.col("before") + F.col("own") - 1).alias("rank"))
    return ranked.mapInArrow(_place(_places(plan(histogram), capacity)), schema + ", sequence_id long, offset long")


def packed_documents(spark, root: str) -> DataFrame:
    """Places of all documents of the ``documents`` table."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))
