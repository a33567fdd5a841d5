"""Near-duplicate documents: MinHash bands with sequential Bayesian checks.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles (letters A-Z folded to lower case) is at least 0.75.

1. Every text gives its set size, a 128-bit digest of the set, 512 MinHash
   values and 32 band keys of four values each.  Two sets at the threshold
   share no band with probability (1 - 0.75^4)^32, about 5 in a million.
2. Documents with equal sets are linked to the smallest of them; only that one
   takes part in the search.
3. In each band bucket every document is compared with the bucket's smallest
   document.  This joins tight groups of any size with one pair per member.
4. Buckets whose documents are still in different groups are searched in
   square tiles, and only pairs between different groups are compared, each
   in the first band that both documents share.
5. A pair is compared signature part by signature part and dropped as soon as
   the posterior probability that it reaches the threshold falls below the
   chosen miss probability.  What survives is verified on the full sets.

In a tile the most similar pairs are verified first.  A link joins two groups,
and pairs inside the joined group need no look any more, so a tile returns fewer
links than it has documents.  Links are never capped: a bucket of any size is
covered by its tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import SHINGLE_WORDS, distinct, hash_words, run_hashes, shingles, text_bytes
from strata.operators.graph import components
from strata.scratch import stored

SIMILARITY_PERCENT = 75
MISS_PROBABILITY = 1e-4

BANDS, BAND_VALUES = 32, 4
#: Values in a signature; the bands use the first quarter.
VALUES = 4 * BANDS * BAND_VALUES
#: Signature values compared before each look at the posterior.
PART = 16
#: Documents along one side of a tile of a bucket, and shingles in their sets.
TILE, TILE_SHINGLES = 1024, 1 << 21

_random = np.random.default_rng(5)
_FACTORS = (_random.integers(0, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)[:, None]

FEATURES = "doc_id long, n_shingles long, set_digest binary, signature binary, bands array<long>"


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return distinct(shingles(hash_words(text_bytes(text), fold_case=True), SHINGLE_WORDS))


def minhash(shingle_hashes: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty set."""
    values = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 512):
        np.minimum(smallest, (values[k : k + 512] * _FACTORS + _OFFSETS).min(axis=1), out=smallest)
    return smallest


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures, bands = [], [], [], []
        for text in batch.column(1):
            found = shingle_set(text.as_py())
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            if len(found):
                smallest = minhash(found)
                signatures.append(smallest.astype(np.uint8).tobytes())
                keys = run_hashes(smallest[: BANDS * BAND_VALUES].astype(np.uint64), BAND_VALUES)[::BAND_VALUES]
                bands.append(keys.view(np.int64) ^ np.arange(BANDS))
            else:
                signatures.append(None)
                bands.append(None)
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_digest", "signature", "bands"],
        )


@cache
def fewest_matches(percent: int = SIMILARITY_PERCENT, miss: float = MISS_PROBABILITY) -> np.ndarray:
    """For each number of compared values, the fewest matches that keep a pair.

    Under a uniform prior, m matches in n values leave the posterior
    Beta(m + 1, n - m + 1); its tail above the threshold is a binomial sum.
    One byte of each value is compared, so unequal values match by chance once
    in 256 times, which raises the threshold accordingly.
    """
    t = percent / 100 + (1 - percent / 100) / 256
    least = np.zeros(VALUES + 1, np.int64)
    for n in range(1, VALUES + 1):
        tail = 0.0
        for m in range(n + 1):
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail >= miss:
                least[n] = m
                break
    return least


def possible(left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Indices of the rows of two signature matrices that may reach the threshold."""
    rows = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for k in range(0, VALUES, PART):
        matches += (left[rows, k : k + PART] == right[rows, k : k + PART]).sum(axis=1)
        keep = matches >= least[k + PART]
        rows, matches = rows[keep], matches[keep]
    return rows


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def sizes_fit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can reach the threshold at all."""
    return 100 * np.minimum(left, right) >= SIMILARITY_PERCENT * np.maximum(left, right)


def _keep_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = fewest_matches()
    for batch in batches:
        rows = possible(_signatures(batch.column(2)), _signatures(batch.column(3)), least)
        yield batch.select([0, 1]).take(pa.array(rows))


def _per_tile(work: Callable[[pd.DataFrame], pa.RecordBatch]) -> Callable:
    """``work`` on each tile of rows that are sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pd.DataFrame] = []
        for batch in batches:
            rows = batch.to_pandas()
            if not len(rows):
                continue
            tiles = rows[["key", "tile_a", "tile_b"]].to_numpy()
            if parts and (tiles[0] != parts[-1][["key", "tile_a", "tile_b"]].to_numpy()[-1]).any():
                yield work(pd.concat(parts, ignore_index=True))
                parts = []
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]).any(axis=1)) + 1
            for start, end in zip(np.r_[0, cuts], cuts):
                yield work(pd.concat([*parts, rows.iloc[start:end]], ignore_index=True))
                parts = []
            parts.append(rows.iloc[cuts[-1] if len(cuts) else 0 :])
        if parts:
            yield work(pd.concat(parts, ignore_index=True))

    return run


class _Tile:
    """Documents of a tile, whose groups are joined as links are found."""

    def __init__(self, rows: pd.DataFrame, least: np.ndarray):
        self.signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, VALUES)
        self.groups, self.docs, self.sides, self.sizes = (rows[c].to_numpy(copy=True) for c in ("component", "doc_id", "side", "n_shingles"))
        bands = np.stack(rows["bands"])
        self.earlier = bands[:, : int(np.flatnonzero(bands[0] == rows["key"].iloc[0])[0])]
        self.least = least

    def partners(self, i: int) -> np.ndarray:
        """Documents of other groups that may be linked with document ``i``."""
        across = (self.sides == 1) | ((self.sides == 2) & (self.docs > self.docs[i]))
        others = np.flatnonzero((self.groups != self.groups[i]) & sizes_fit(self.sizes, self.sizes[i]) & across)
        others = others[~(self.earlier[others] == self.earlier[i]).any(axis=1)]
        return others[possible(np.broadcast_to(self.signatures[i], (len(others), VALUES)), self.signatures[others], self.least)]


def _with_partners(rows: pd.DataFrame) -> pa.RecordBatch:
    """The documents of a tile that may be linked with one of another group."""
    tile, wanted = _Tile(rows, fewest_matches()), np.zeros(len(rows), bool)
    for i in np.flatnonzero(tile.sides != 1):
        found = tile.partners(i)
        wanted[found] = True
        wanted[i] |= len(found) > 0
    return pa.RecordBatch.from_pandas(rows[wanted], pa.schema(_TILE_FIELDS), preserve_index=False)


def _links(rows: pd.DataFrame) -> pa.RecordBatch:
    """Verified links that join all groups of a tile that belong together."""
    tile, links = _Tile(rows, fewest_matches()), []
    sets = [np.frombuffer(found, np.uint64) for found in rows["shingles"]]
    for i in np.flatnonzero(tile.sides != 1):
        found = tile.partners(i)
        for k in found[np.argsort(-(tile.signatures[found] == tile.signatures[i]).sum(axis=1), kind="stable")]:
            if tile.groups[k] == tile.groups[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[k], assume_unique=True))
            if 100 * shared >= SIMILARITY_PERCENT * (len(sets[i]) + len(sets[k]) - shared):
                links.append((tile.docs[i], tile.docs[k]))
                tile.groups[tile.groups == tile.groups[k]] = tile.groups[i]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


_TILE_COLUMNS = "key long, tile_a long, tile_b long, side int, doc_id long, component long, n_shingles long, signature binary, bands array<long>"
_TILE_FIELDS = [
    *((name, pa.int64()) for name in ("key", "tile_a", "tile_b")),
    ("side", pa.int32()),
    *((name, pa.int64()) for name in ("doc_id", "component", "n_shingles")),
    ("signature", pa.binary()),
    ("bands", pa.list_(pa.int64())),
]


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("key", "tile_a", "tile_b").sortWithinPartitions("key", "tile_a", "tile_b")


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array([shingle_set(text.as_py()).tobytes() for text in batch.column(1)], pa.binary())], ["doc_id", "shingles"])


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    full = stored(documents.join(wanted, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>"), "sets")
    left = full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("total"))
    return stored(both.where(100 * F.col("shared") >= SIMILARITY_PERCENT * (F.col("total") - F.col("shared"))).select("a", "b"), "links")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are near copies of each other.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (true for one document of each group).  NULL, empty
    and blank texts have no shingles and stay alone; a text of fewer than five
    words is one shingle.  Rows without an id are left out, and of rows with
    the same id each returns a row.  Other columns are not looked at.
    """
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    features = stored(documents.mapInArrow(_features, FEATURES), "minhash")
    filled = features.where("n_shingles > 0")

    roots = stored(filled.groupBy("set_digest").agg(F.min("doc_id").alias("root")), "equal_sets")
    copies = filled.join(roots, "set_digest").where("doc_id != root").select(F.col("root").alias("a"), F.col("doc_id").alias("b"))
    heads = stored(
        filled.join(roots.select(F.col("root").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "signature", "bands"),
        "distinct_sets",
    )
    signatures = heads.select("doc_id", "n_shingles", "signature")

    rows = heads.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    tiles = F.greatest(F.ceil(F.count("*") / TILE), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).alias("tiles")
    hubs = stored(rows.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"), tiles).where("members > 1").drop("members"), "buckets")
    members = stored(rows.drop("n_shingles").join(hubs, "key"), "bucket_members")
    pairs = members.where("hub != doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    size_fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * SIMILARITY_PERCENT
    pairs = (
        pairs.join(signatures.toDF("b", "size_b", "signature_b"), "b")
        .join(signatures.toDF("a", "size_a", "signature_a"), "a")
        .where(size_fits)
        .select("a", "b", "signature_a", "signature_b")
        .mapInArrow(_keep_possible, "a long, b long")
    )
    links = _verified(stored(pairs, "hub_pairs"), documents)

    groups = stored(components(links, "a", "b"), "groups")
    labelled = members.join(groups, members["doc_id"] == groups["node"], "left").select(
        "key", "doc_id", "tiles", F.coalesce("component", "doc_id").alias("component")
    )
    labelled = stored(labelled, "labelled_members")
    mixed = stored(labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key"), "mixed_buckets")
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    placed = labelled.join(mixed, "key").join(heads, "doc_id").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    placed = placed.select(
        "key",
        F.least("own", "other").alias("tile_a"),
        F.greatest("own", "other").alias("tile_b"),
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
        "doc_id",
        "component",
        "n_shingles",
        "signature",
        "bands",
    )
    loose = stored(_by_tile(placed).mapInArrow(_per_tile(_with_partners), _TILE_COLUMNS), "loose_documents")
    wanted = stored(loose.select("doc_id").distinct(), "compared")
    sets = stored(documents.join(wanted, "doc_id", "left_semi").mapInArrow(_packed_sets, "doc_id long, shingles binary"), "sets")
    more = stored(_by_tile(loose.join(sets, "doc_id")).mapInArrow(_per_tile(_links), "a long, b long"), "links")

    stars = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    final = stored(components(stars.unionByName(more).unionByName(copies), "a", "b"), "groups")
    return (
        features.join(final, features["doc_id"] == final["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark, root: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
