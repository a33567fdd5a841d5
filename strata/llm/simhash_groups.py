"""Near copies by SimHash: 64-bit fingerprints that differ in at most two bits.

A fingerprint is cut into only two segments of 32 bits.  If two fingerprints
differ in at most two bits, one segment differs in at most one, so both have a
variant in common in which that one bit is deleted.

1. Every text gives its fingerprint; from here on each distinct one counts once.
2. Each fingerprint is indexed under its 64 one-wildcard variants (32 for each
   segment).  An equality join keeps those that share a variant with another.
3. What is left is verified exactly.  Two fingerprints are at most two bits
   apart just if some value is at most one bit away from both.  Grouped by that
   value, at most 65 fingerprints meet and all of them are linked, so a link to
   the smallest one is enough.

No step compares all pairs of a bucket: the rows grow with the number of
distinct fingerprints, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import text_bytes
from strata.operators.graph import components
from strata.scratch import stored

BITS = 64
SHINGLE_WORDS = 3
SEED = 42

#: Shingle hashes whose bits are counted at once.
_COUNTED = 1 << 14

_SPACE_TO_BLANK = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def word_bounds(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a text (A-Z folded to a-z) joined by one space, with the
    start and the end of each."""
    raw = np.frombuffer(text_bytes(text).lower().translate(_SPACE_TO_BLANK), np.uint8)
    blank = np.r_[True, raw == 32, True]
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    if not len(ends):
        return b"", ends, ends
    line = raw[(~blank[1:-1]) | (~blank[:-2] & blank[1:-1])].tobytes().rstrip(b" ")
    stops = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    return line, np.r_[0, stops + 1], np.r_[stops, len(line)]


def simhash(text: str | None) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    A bit is set if more than half of the shingles' hashes have it; repeated
    shingles count each time.  A text of fewer words than a shingle is one
    shingle, a text without words has fingerprint 0.
    """
    line, starts, ends = word_bounds(text)
    if not line:
        return 0
    width = min(SHINGLE_WORDS, len(starts))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(starts), _COUNTED):
        spans = zip(starts[k : k + _COUNTED].tolist(), ends[k : k + _COUNTED].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [simhash(text.as_py()) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])


def _flipped(value: Column, bit: Column) -> Column:
    return value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def _variants(fingerprints: DataFrame) -> DataFrame:
    """The segment variants of each fingerprint: the place of the deleted bit in
    front of the segment without it, as one number."""
    bit = F.explode(F.sequence(F.lit(0), F.lit(BITS - 1)))
    value, place = F.col("fingerprint"), F.col("wildcard")
    low = value.bitwiseAND(F.lit(0xFFFFFFFF))
    segment = F.when(place < 32, low).otherwise(F.shiftrightunsigned(value, 32))
    mask = F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), place % 32))
    variant = F.call_function("shiftleft", place.cast("long"), F.lit(32)).bitwiseOR(segment.bitwiseAND(mask))
    return fingerprints.select("fingerprint", bit.alias("wildcard")).select("fingerprint", variant.alias("variant"))


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most two
    bits apart, directly or over others that are."""
    variants = _variants(fingerprints)
    shared = stored(variants.groupBy("variant").count().where("count > 1").select("variant"), "shared_variants")
    # Nothing bounds the number of shared variants, so they are never broadcast.
    candidates = stored(variants.join(shared.hint("merge"), "variant", "left_semi").select("fingerprint").distinct(), "candidates")

    near = F.concat(F.array("fingerprint"), F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: _flipped(F.col("fingerprint"), bit)))
    met = candidates.select("fingerprint", F.explode(near).alias("middle")).groupBy("middle").agg(F.collect_list("fingerprint").alias("all"))
    return met.where(F.size("all") > 1).select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b").distinct()


def simhash_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id`` (smallest id reachable over links, itself
    included).  NULL, empty and blank texts have fingerprint 0 and are linked
    like any other.  Rows without an id are left out; of rows with the same id
    each returns a row.  Other columns are not looked at.
    """
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    marked = stored(documents.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct_fingerprints")

    groups = stored(components(close_fingerprints(first.select("fingerprint")), "a", "b"), "groups")
    labelled = stored(first.join(groups, first["fingerprint"] == groups["node"], "left").select("fingerprint", "first_doc", "component"), "labelled")
    linked = labelled.where("component IS NOT NULL")
    smallest = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = stored(
        linked.join(smallest, "component").select("fingerprint", "component_id").unionByName(labelled.where("component IS NULL").select("fingerprint", F.col("first_doc").alias("component_id"))),
        "labels",
    )
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(labels, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_simhash_groups(spark, root: str) -> DataFrame:
    """SimHash group of every document of the ``documents`` table."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
