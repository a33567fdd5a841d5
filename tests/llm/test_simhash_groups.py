"""SimHash groups against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random

import xxhash

from strata.llm.simhash_groups import close_fingerprints, simhash, simhash_groups


def _plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values: dict[int, int]) -> dict[int, int]:
    group = {k: k for k in values}
    for a in sorted(values):
        for b in sorted(values):
            if a < b and (values[a] ^ values[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_documents_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "ru") for b in ("", "n", "sol", "dra", "é")]
    texts: dict[int, str | None] = {k: " ".join(rng.choices(words, k=rng.randint(1, 60))) for k in range(60)}
    base = rng.choices(words, k=400)
    for k in range(100, 140):
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        texts[k] = " ".join(copy)
    texts |= {200: None, 201: "", 202: " \n\t", 203: "One", 204: "one ", 205: "a\x0bB", 206: "A  b", 207: " ".join(rng.choices(words, k=40_000)), 208: "x\x1fy\x85z \xa0"}
    plain = {k: _plain_simhash(t) for k, t in texts.items()}
    rows = [(k, t, "x", 1) for k, t in texts.items()] + [(None, "one", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int").repartition(3)
    found = {r["doc_id"]: r for r in simhash_groups(documents).collect()}
    assert {k: r["fingerprint"] for k, r in found.items()} == {k: f"{v:016x}" for k, v in plain.items()}
    assert {k: r["component_id"] for k, r in found.items()} == _groups(plain)
    assert len({g for k, g in _groups(plain).items() if k in range(100, 140)}) < 40
    assert simhash(None) == 0 and found[202]["component_id"] == 200


def test_close_fingerprints_are_connected_wherever_their_bits_differ(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(6):
            values.add(value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
            values.add(value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    hub = rng.getrandbits(64)
    values |= {hub ^ 1 << a ^ 1 << b for a in range(0, 64, 3) for b in range(a)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")).collect()
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 2 for r in links)
    group = {v: v for v in signed.values()}

    def top(v: int) -> int:
        while group[v] != v:
            v = group[v]
        return v

    for r in links:
        group[top(r["a"])] = top(r["b"])
    ordered = sorted(signed)
    assert all(top(signed[a]) == top(signed[b]) for a in ordered for b in ordered if a < b and (a ^ b).bit_count() <= 2)


def test_a_table_without_documents_gives_no_rows(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
