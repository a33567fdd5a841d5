"""Rare spellings grouped with the frequent word that they differ from by one letter.

Two words are near if one insertion, deletion or replacement of a code point
turns one into the other.  The error then lies in one half of a word, and the
other half stands unchanged in both:

* *extending to the right*: match the first half exactly, then go on to the end
  of the word with one error;
* *extending to the left*: match the second half exactly, then go on to the
  beginning with one error.

Each direction has an FM-index over the delimited vocabulary.  A search keeps the
interval of suffix ranks of what it has matched so far, for all words of a shard
at once, and branches only into letters that follow in the index.

Every word has at least seven letters, so near words share their first or their
last three.  Words are dealt to shards by these, one set of shards for each
direction.  Where very many words share them, their index is split over several
shards and each word is looked up in all of these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FMIndex
from strata.scratch import stored

MIN_LETTERS, MIN_COUNT = 7, 2
#: Letters at either end that near words must share in one shard.
SHARED_LETTERS = 3
#: A word's form occurs at least this many times as often.
TIMES = 10
#: Words in the index of a shard; larger vocabularies get more shards.
SHARD_WORDS = 1 << 16
#: Words that are looked up in an index at once.
SOUGHT_WORDS = 1 << 12

#: Words of enough letters in Latin-1, where each letter is one byte.
_WORD = re.compile(rb"[A-Za-z\xc0-\xff]{%d,}" % MIN_LETTERS)
#: Different words that a task counts before it hands them on.
_HELD = 1 << 17


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        words = pa.array((word.decode("latin-1") for word in total), pa.string(), size=len(total))
        return pa.record_batch([words, pa.array(total.values(), pa.int64(), size=len(total))], ["word", "n"])

    total = Counter()
    for batch in batches:
        for text in batch.column(0):
            total.update(_WORD.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
            if len(total) > _HELD:
                yield rows()
                total.clear()
    yield rows()


def count_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words with at least seven letters and two occurrences.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are folded
    to lower case.  NULL and empty texts have none, and repeated rows count each
    time.  Other columns are not looked at.
    """
    counts = documents.select(text_col).mapInArrow(_counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def one_error_pairs(words: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word), as places in the lists, that differ by one code point
    behind the first half of the query.  ``words`` must be distinct."""
    alphabet = np.unique(np.frombuffer("\0".join(["", *queries]).encode("utf-32-le"), np.uint32))
    # The words are indexed backwards, so that a backward step extends a match to the right.
    text = np.searchsorted(alphabet, np.frombuffer("\0".join(["", *(w[::-1] for w in words), ""]).encode("utf-32-le"), np.uint32))
    index = FMIndex(text, depth=max(map(len, words)) + 2, alphabet=len(alphabet))
    index.ranks.clear()  # only searches that start with several letters need them
    borders = np.flatnonzero(text == 0)
    found = []
    for start in range(0, len(queries), SOUGHT_WORDS):
        query, word = _search(index, borders, alphabet, queries[start : start + SOUGHT_WORDS])
        found.append((query + start, word))
    return tuple(np.concatenate(part) for part in zip(*found))


def _search(index: FMIndex, borders: np.ndarray, alphabet: np.ndarray, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of some of the queries; ``borders`` are the places before each word."""
    symbols = np.searchsorted(alphabet, np.frombuffer("\0".join([*queries, ""]).encode("utf-32-le"), np.uint32))
    starts = np.r_[0, np.flatnonzero(symbols == 0)[:-1] + 1]
    halves = np.diff(np.r_[starts, len(symbols)]) - 1 >> 1
    exact = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), len(borders))
    changed = tuple(np.empty(0, np.int64) for _ in range(3))
    found = []
    step = 0
    while len(exact[0]) or len(changed[0]):
        query, low, high = exact
        here = symbols[starts[query] + step]
        first = step < halves[query]
        low_next, high_next = index.extend(here[first], low[first], high[first])
        there = high_next > low_next
        onward = [(query[first][there], low_next[there], high_next[there])]

        query, low, high, here = query[~first], low[~first], high[~first], here[~first]
        owner, letter, low_next, high_next = index.preceding(low, high)
        same, other = (letter == here[owner]) & (letter > 0), (letter != here[owner]) & (letter > 0)
        onward.append((query[owner[same]], low_next[same], high_next[same]))
        inserted = query[owner[other]], low_next[other], high_next[other]
        replaced = tuple(part[here[owner[other]] > 0] for part in inserted)
        # Of equal letters in a row only the last one is left out, as all give the same word.
        left_out = (here > 0) & (symbols[np.minimum(starts[query] + step + 1, len(symbols) - 1)] != here)

        query, low, high = (np.concatenate(part) for part in zip(changed, inserted))
        here = symbols[starts[query] + step]
        low, high = index.extend(here, low, high)
        there = high > low
        ended = there & (here == 0)
        found.append((query[ended], np.searchsorted(borders, index.suffixes[low[ended]])))
        going = there & (here > 0)
        changed = tuple(np.concatenate(part) for part in zip((query[going], low[going], high[going]), replaced, (exact_part[~first][left_out] for exact_part in exact)))
        exact = tuple(np.concatenate(part) for part in zip(*onward))
        step += 1
    return tuple(np.concatenate(part) for part in zip(*found))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a shard, how many words are near and the most frequent one."""
    table = pa.Table.from_batches(list(batches))
    if not len(table) or not any(table["indexed"].to_pylist()):
        return
    texts, counts, leftward = table["text"].to_pylist(), table["n"].to_numpy(), table["leftward"][0].as_py()
    members = np.flatnonzero(table["indexed"].to_numpy())
    query, word = one_error_pairs([texts[i] for i in members], texts)
    word = members[word]
    if leftward:
        # Where both halves allow it, the pair was found to the right already.
        new = [texts[q][len(texts[q]) - len(texts[q]) // 2 :] != texts[w][len(texts[w]) - len(texts[q]) // 2 :] for q, w in zip(query, word)]
        query, word = query[np.array(new, bool)], word[np.array(new, bool)]
        texts = [text[::-1] for text in texts]
    place = np.empty(len(texts), np.int64)
    place[sorted(range(len(texts)), key=texts.__getitem__)] = np.arange(len(texts))
    order = np.lexsort((place[word], -counts[word], query))
    query, word = query[order], word[order]
    heads = np.flatnonzero(np.r_[True, query[1:] != query[:-1]][: len(query)])
    near = np.diff(np.r_[heads, len(query)])
    columns = [pa.array([texts[i] for i in query[heads]], pa.string()), pa.array(near, pa.int64()), pa.array(counts[word[heads]], pa.int64())]
    yield pa.record_batch([*columns, pa.array([texts[i] for i in word[heads]], pa.string())], ["word", "n_near", "best_n", "best"])


def _in_shards(words: DataFrame) -> DataFrame:
    """Each word in its shards: by its beginning, and reversed by its end."""
    total = words.count()
    shards = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2, -(-total // SHARD_WORDS), 1)
    size = max(total // shards, SHARD_WORDS // 16)
    both = F.explode(F.array(F.struct(F.lit(False).alias("leftward"), F.col("word").alias("text")), F.struct(F.lit(True).alias("leftward"), F.reverse("word").alias("text"))))
    rows = words.select(both.alias("way"), "n").select("way.*", "n").withColumn("shared", F.substring("text", 1, SHARED_LETTERS))
    parts = rows.groupBy("leftward", "shared").agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))
    rows = rows.join(parts, ["leftward", "shared"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    shard = F.pmod(F.xxhash64("shared", "part"), F.lit(shards)).cast("int") + F.when(F.col("leftward"), shards).otherwise(0)
    indexed = F.pmod(F.xxhash64("text"), F.col("parts")) == F.col("part")
    return rows.select("leftward", "text", "n", indexed.alias("indexed"), shard.alias("shard")).repartitionById(2 * shards, "shard").drop("shard")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms that starts at each word.

    Every round doubles the part of a chain that is behind, and a form is at
    least ten times as frequent as its word, so a few rounds reach all ends."""
    chains = stored(forms.select("word", F.col("form").alias("root")), "chains")
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(chains.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "chains")
        if longer.where("moved").isEmpty():
            return chains
        chains = longer.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """The form that each word (``word``, ``n``) is a variant of.

    The form is the most frequent near word (of equally frequent ones the first
    in code-point order) if it occurs at least ten times as often.  Returns
    ``word``, ``form`` (or NULL), ``root`` (the last word reached by following
    forms, the word itself without one), ``n``, ``n_near`` (number of near words)
    and ``form_n``.  Words must be distinct and have seven letters or more; other
    columns are not looked at.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = stored(_in_shards(words).mapInArrow(_near_words, "word string, n_near long, best_n long, best string"), "near_words")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), F.col("best"))).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    enough = -F.col("best.order") >= TIMES * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(enough, F.col("best.best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
