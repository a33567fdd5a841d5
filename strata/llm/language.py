"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text knows every string that
occurs in it.  A text is parsed into phrases: each phrase is the longest string
from there on that the automaton knows, plus the character that ends it.  The
fewer phrases a text needs, the closer it is to the language.  Phrases are
normalised by the size of the labelled text, so samples may differ in size.

Automata are tables of transitions, and whole batches of texts take each step
together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The labelled text that is learned from, per language: at most this many
#: excerpts, from different texts, of at most this many characters.
EXCERPTS, EXCERPT_CHARS = 64, 768

UNDETERMINED = "und"

#: Letters and bytes of letters outside ASCII count; everything else is a gap.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Bytes parsed in one lane, lanes that take a step together, and texts held at once.
_LANE, _LANES, _TEXTS = 2048, 2048, 1024


def _prepared(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(_LETTERS)


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows all substrings; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in data:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state != -1 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state != -1:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(moves[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                while state != -1 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


class Model:
    """One transition table per language, over the symbols of all samples."""

    def __init__(self, samples: dict[str, str]):
        texts = {lang: _prepared(text) for lang, text in sorted(samples.items())}
        symbols = sorted({b for text in texts.values() for b in text})
        self.symbols = np.full(256, len(symbols), np.uint8)
        self.symbols[symbols] = np.arange(len(symbols))
        self.width = len(symbols) + 1
        self.languages = list(texts)
        self.bits = np.array([math.log2(len(text) + 2) for text in texts.values()])
        self.tables = [self._table(suffix_automaton(text)) for text in texts.values()]

    def _table(self, moves: list[dict[int, int]]) -> np.ndarray:
        """State numbers are offsets of their rows.  A negative entry ends the
        phrase; the next one starts with the state that it names."""
        again = np.zeros(self.width, np.int32)
        for symbol, target in moves[0].items():
            again[self.symbols[symbol]] = target
        table = np.tile(-1 - again * self.width, (len(moves), 1)).astype(np.int32)
        for state, row in enumerate(moves):
            table[state, self.symbols[list(row)]] = np.fromiter(row.values(), np.int32, len(row)) * self.width
        return table.ravel()

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases of each text, by language."""
        owners = [k for k, text in enumerate(texts) for _ in range(0, len(text), _LANE)]
        pieces = [text[a : a + _LANE] for text in texts for a in range(0, len(text), _LANE)]
        order = sorted(range(len(pieces)), key=lambda k: -len(pieces[k]))
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        for begin in range(0, len(order), _LANES):
            lanes = order[begin : begin + _LANES]
            lengths = np.array([len(pieces[k]) for k in lanes])
            grid = np.zeros((len(lanes), lengths[0]), np.uint8)
            grid[np.arange(lengths[0]) < lengths[:, None]] = np.frombuffer(b"".join(pieces[k] for k in lanes), np.uint8)
            steps = self.symbols[grid.T]
            active = len(lanes) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
            rows = np.array([owners[k] for k in lanes])
            for lang, table in enumerate(self.tables):
                state, count = np.zeros(len(lanes), np.int32), np.ones(len(lanes), np.int32)
                for step, n in zip(steps, active):
                    moved = table[state[:n] + step[:n]]
                    ended = moved < 0
                    count[:n] += ended
                    state[:n] = np.where(ended, -1 - moved, moved)
                np.add.at(out[:, lang], rows, count)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; see :func:`identify_languages`."""
        known = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not known or not self.languages:
            return languages, scores
        costs = self.phrases([_prepared(texts[k]) for k in known]) * self.bits
        order = np.argsort(costs, axis=1, kind="stable")
        for k, cost, best in zip(known, costs, order):
            languages[k] = self.languages[best[0]]
            scores[k] = float(1 - cost[best[0]] / cost[best[1]]) if len(best) > 1 else 1.0
        return languages, scores


class _Samples:
    """Samples as they are sent to workers.  The model is built once per worker and
    goes with them, so it takes no memory from later work."""

    def __init__(self, samples: dict[str, str]):
        self.samples = samples

    @cached_property
    def model(self) -> Model:
        return Model(self.samples)


def labelled_samples(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> dict[str, str]:
    """Excerpts of labelled text per language, the same on every run.

    Texts are dealt by their hash into as many bins as excerpts are wanted, and
    each bin gives one, so copies of a text give one excerpt at most.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    start = F.pmod(F.shiftright("hash", 8), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    rows = rows.select("lang", "hash", F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt"))
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(EXCERPTS)).alias("bin")).agg(F.min_by("excerpt", "hash").alias("excerpt"))
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        samples.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: " ".join(excerpts) for lang, excerpts in samples.items()}


def identify_languages(documents: DataFrame, samples: dict[str, str], text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` with ``lang_pred`` and ``score``.

    Only the text is looked at.  A NULL text, one without a letter, and any
    text when there are no samples give ``und`` and score 0.  The score is the
    share of phrases that the best language saves over the second, from 0 for
    a tie (the first language by name wins) to 1.  Columns called
    ``lang_pred`` or ``score`` are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    names, at = documents.columns, documents.columns.index(text_col)
    sent = documents.sparkSession.sparkContext.broadcast(_Samples(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value.model
        for batch in (whole.slice(k, _TEXTS) for whole in batches for k in range(0, len(whole), _TEXTS)):
            languages, scores = model.predict(batch.column(at).to_pylist())
            yield pa.record_batch([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*names, "lang_pred", "score"])

    fields = T.StructType([*documents.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(run, fields)


def is_held_out(id_column: Column) -> Column:
    """One document in four, by a checksum of its id, is never learned from."""
    return F.crc32(id_column.cast("string")) % 4 == 2


def document_languages(spark, root: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    samples = labelled_samples(documents.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(documents.select("doc_id", "text"), samples)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
