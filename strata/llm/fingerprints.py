"""Document fingerprints: bottom-k sketches of 5-word shingles.

A sketch is the ascending list of the k smallest 48-bit hashes of a text's
distinct shingles (letters A-Z folded to lower case).  Sketches of parts merge
into the sketch of the whole, and two sketches estimate how much two texts
share.  With k = 256 a resemblance has a standard error of at most 0.032; texts
with fewer than k shingles are compared exactly.

Every function takes and returns columns, so sketches run inside Spark's own
expressions.  An empty sketch stands for a text without words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 256
SHINGLE_WORDS = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH_BITS = 48


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SIZE) -> Column:
    """Sketch of a text; NULL, empty and blank texts have no shingles, and a text
    of fewer than five words is one."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x20\x09-\x0D]+")

    def hashes(w: Column) -> Column:
        def shingle(i: Column) -> Column:
            return F.shiftrightunsigned(F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))), 64 - _HASH_BITS)

        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(starts, shingle)).otherwise(F.array().cast("array<bigint>"))

    return _smallest(_let(F.array_remove(words, ""), hashes), size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of both texts' shingles together."""
    return _smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity, from 0 to 1; 1 for two empty sketches."""
    union = merge(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(2.0**_HASH_BITS) / F.element_at(a, -1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too, from 0 to 1; 1 if a is empty."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """The sketch in base 64, six bytes a hash; equal sketches give equal texts."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), _HASH_BITS // 4, "0")), "")))
