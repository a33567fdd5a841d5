"""Spelling variants against a comparison of all words.  All words are made up."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from strata.llm import spelling_variants as variants


def _near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        out[word] = len(near)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, counts[word], out[word], counts.get(forms[word]))
    return out


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rng = random.Random(6)
    letters, counts = "abcdé", {}
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(7, 12)))
        counts[word] = rng.choice([2, 30, 400, 5000])
        for _ in range(12):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            changed = word[:at] + rng.choice(letters) * (kind > 0) + word[at + (kind < 2) :]
            if len(changed) >= 7:
                counts.setdefault(changed, rng.choice([2, 2, 3, 40, 500]))
            word = changed if len(changed) >= 7 else word
    return counts | {"aaaaaaa": 9, "aaaaaaaa": 90, "aaaaaaaaa": 900, "baaaaaaa": 900, "a" * 3000: 2, "a" * 3001: 20, "ÿþýüûúù": 2}


def test_pairs_and_forms_match_a_comparison_of_all_words(spark, counts, monkeypatch):
    rows = [(w, n, 1) for w, n in counts.items()]
    words = spark.createDataFrame(rows, "word string, n long, form int")
    expected = _expected(counts)
    assert any(form and root != form for form, root, *_ in expected.values())
    found = {r[0]: tuple(r[1:]) for r in variants.spelling_variants(words).collect()}
    assert found == expected
    # A vocabulary cut over many shards gives the same.
    monkeypatch.setattr(variants, "SHARD_WORDS", 64)
    assert {r[0]: tuple(r[1:]) for r in variants.spelling_variants(words).collect()} == expected


def test_words_are_runs_of_letters_of_all_texts(spark):
    texts = ["Testing testing_TESTING1testing", None, "", "Àbcdefg àbcdefg Àbcdefg", "shorter shorte shorte", "seldomly", "日testing日", "x" * 50_000]
    documents = spark.createDataFrame([(t, 5) for t in texts], "text string, n int")
    assert {r["word"]: r["n"] for r in variants.count_words(documents).collect()} == {"testing": 5, "Àbcdefg": 2}


def test_an_empty_vocabulary_gives_no_rows(spark):
    assert variants.spelling_variants(variants.count_words(spark.createDataFrame([], "text string"))).count() == 0


def test_a_search_of_many_words_takes_little_memory():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abcd", k=8)) for _ in range(20_000)})
    tracemalloc.start()
    try:
        variants.one_error_pairs(words, words)
        assert tracemalloc.get_traced_memory()[1] < 30 << 20
    finally:
        tracemalloc.stop()
