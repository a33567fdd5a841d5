"""Operators checked against brute-force Python on small rows built here,
including NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import batch_of, file_time_of, format_date_key, parse_file_time, parse_order_date, state_partition
from strata.operators import silver
from strata.operators.graph import components, connected_components
from strata.operators.history import change_history, latest_versions, merge_latest
from strata.operators.quality import keep_latest, keep_with_parent, split_by_rule, subtract_rows
from strata.plans import analytics, history
from strata.plans.model import SalesModel
from strata.plans.tables import KeyedTable
from strata.scratch import new_work_dir
from strata.sources.feeds import ORDER_ITEMS

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

small_int = st.one_of(st.none(), st.integers(min_value=-2, max_value=3))
small_text = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", " a"]))
rows_strategy = st.lists(st.tuples(small_int, small_int, small_text, small_int), min_size=0, max_size=25)


def _desc_nulls_last_key(values):
    # Python sort key equal to "each column descending, NULLs last".
    out = []
    for v in values:
        out.append((0, _neg(v)) if v is not None else (1, 0))
    return tuple(out)


def _neg(v):
    if isinstance(v, str):
        return tuple(-b for b in v.encode()) + (1,)
    return -v


@SLOW
@given(rows_strategy)
def test_keep_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b string, c int")
    got = sorted(keep_latest(df, ["k"], ["a", "b"]).collect(), key=repr)
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    want = sorted([min(g, key=lambda r: _desc_nulls_last_key(r[1:])) for g in groups.values()], key=repr)
    assert [tuple(r) for r in got] == want


@SLOW
@given(rows_strategy)
def test_keep_latest_is_idempotent_and_order_free(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b string, c int")
    once = keep_latest(df, ["k"], ["a"])
    twice = keep_latest(once, ["k"], ["a"])
    shuffled = keep_latest(df.orderBy(F.rand(7)), ["k"], ["a"])
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr) == sorted(shuffled.collect(), key=repr)


@SLOW
@given(rows_strategy)
def test_split_partitions_the_input(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b string, c int")
    good, bad = split_by_rule(df, F.col("a") < 0)
    assert good.count() + bad.count() == len(rows)
    assert bad.count() == sum(1 for r in rows if r[1] is not None and r[1] < 0)


@SLOW
@given(rows_strategy, st.lists(small_int, max_size=10))
def test_semi_join_never_multiplies(spark, rows, parents):
    df = spark.createDataFrame(rows, "k int, a int, b string, c int")
    parent = spark.createDataFrame([(p,) for p in parents], "a int")
    got = keep_with_parent(df, "a", parent, "a").count()
    known = {p for p in parents if p is not None}
    assert got == sum(1 for r in rows if r[1] is not None and r[1] in known)
    reduced = keep_with_parent(df, "a", parent, "a", reduce_parent=True)
    assert sorted(reduced.collect(), key=repr) == sorted(keep_with_parent(df, "a", parent, "a").collect(), key=repr)


@SLOW
@given(rows_strategy)
def test_subtract_rows_is_except_distinct(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b string, c int")
    got = {tuple(r) for r in subtract_rows(df, df.where(F.col("a") < 0)).collect()}
    rejected = {r for r in rows if r[1] is not None and r[1] < 0}
    assert got == set(rows) - rejected
    assert subtract_rows(df, df.where(F.col("a") < 0)).count() == len(got)


def test_change_history_runs_with_gaps_and_nulls(spark):
    rows = [
        (1, "b1", Decimal("1.00")),
        (1, "b2", Decimal("1.00")),
        (1, "b4", Decimal("1.00")),  # gap in b3 does not start a version
        (1, "b5", None),
        (1, "b6", None),  # NULL equals NULL
        (1, "b7", Decimal("1.00")),
        (2, "b3", Decimal("5.00")),
    ]
    df = spark.createDataFrame(rows, "product_id long, batch_id string, price decimal(12,2)")
    got = {tuple(r) for r in change_history(df, "product_id", "batch_id", ["price"]).collect()}
    assert got == {
        (1, Decimal("1.00"), "b1", "b4", 3, False),
        (1, None, "b5", "b6", 2, False),
        (1, Decimal("1.00"), "b7", "b7", 1, True),
        (2, Decimal("5.00"), "b3", "b3", 1, True),
    }


def test_merge_latest_batch_by_batch_equals_all_at_once(spark):
    rows = [(1, "x", "b1"), (1, "y", "b2"), (2, None, "b1"), (3, "z", "b2"), (1, "a", "b2")]
    df = spark.createDataFrame(rows, "id int, v string, batch_id string")
    order = ["batch_id", "v"]
    all_at_once = latest_versions(df, "id", order)
    step = latest_versions(df.where("batch_id = 'b1'"), "id", order)
    step = merge_latest(step, df.where("batch_id = 'b2'"), "id", order)
    again = merge_latest(step, df.where("batch_id = 'b2'"), "id", order)
    assert {tuple(r) for r in step.collect()} == {tuple(r) for r in all_at_once.collect()}
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in step.collect()}


def test_keyed_table_counts_each_file_once(spark):
    table = KeyedTable(spark, new_work_dir(spark, "keyed_test"), key="id", order=["batch_id", "v"], count_col="versions")
    schema = "id int, v string, batch_id string, source_file string"
    first = spark.createDataFrame([(1, "x", "b1", "f1"), (2, "y", "b1", "f1"), (1, "x", "b1", "f1")], schema)
    second = spark.createDataFrame([(1, "z", "b2", "f2"), (3, "w", "b2", "f2")], schema)
    table.create(first.schema)
    assert table.read().count() == 0
    table.merge(second)
    table.merge(first)
    table.merge(second)  # the same file again, as after a stop or under a new checkpoint
    table.create(first.schema)  # keeps what is there
    expected = {(1, "z", "b2", 3), (2, "y", "b1", 1), (3, "w", "b2", 1)}
    for t in (table, table.compacted(new_work_dir(spark, "keyed_test"))):
        assert {tuple(r) for r in t.read().select("id", "v", "batch_id", "versions").collect()} == expected


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = defaultdict(list)
    for n, a in pairs:
        by_attr[a].append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_equal_a_search_by_hand(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    chain = [(1000 + (k * 37) % 64, 1000 + ((k + 1) * 37) % 64) for k in range(63)]
    links = [*pairs, *pairs[:20], *chain, *((5000, 5001 + k) for k in range(50)), (None, 3), (7, 7)]
    smallest = {n: n for link in links if None not in link for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if None not in (a, b) and a != b and smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    found = [tuple(r) for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()]
    assert dict(found) == smallest and len(found) == len(smallest)


def test_connected_components_follow_chains(spark):
    # ids 1-2 share e1, 2-3 share e2, 3-4 share e3: one chain; 5 alone; 6-7 share e4
    edges = [(1, "e1"), (2, "e1"), (2, "e2"), (3, "e2"), (3, "e3"), (4, "e3"), (5, None), (6, "e4"), (7, "e4")]
    df = spark.createDataFrame(edges, "id long, attr string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in connected_components(df, df, "id", "attr").collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_identity_groups_match_union_find(spark, data_dir):
    root = str(data_dir / "odd")
    raw = spark.read.parquet(f"{root}/raw_customers.parquet").select("customer_id", "email").collect()
    nodes = {r["customer_id"] for r in raw if r["customer_id"] is not None}
    pairs = {
        (r["customer_id"], r["email"].strip(" ").lower())
        for r in raw
        if r["customer_id"] is not None and r["email"] is not None
    }
    want = _union_find(sorted(pairs), sorted(nodes))
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in history.customer_identity_groups(spark, root).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark, data_dir):
    root = str(data_dir / "sf0.01")
    fact = SalesModel(spark, root).fact_sales
    exact = {
        (r[0], r[1]): r[2]
        for r in fact.groupBy("batch_id", "state_partition").agg(F.count_distinct("customer_id")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_customers_by_state(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, data_dir):
    root = str(data_dir / "sf0.01")
    fact = SalesModel(spark, root).fact_sales.where(F.col("order_total").isNotNull())
    values = defaultdict(list)
    for r in fact.select("state_partition", "order_total").collect():
        values[r[0]].append(float(r[1]))
    for r in analytics.order_total_quantiles(spark, root).collect():
        v = sorted(values[r["state_partition"]])
        n = len(v)
        assert r["orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert v[lo - 1] <= got <= v[hi - 1]


@pytest.mark.parametrize(
    "path, batch, ts",
    [
        ("landing/raw_orders/20250301/orders_u1_20250301_080000.csv", "20250301", "20250301_080000"),
        ("landing/raw_orders/20250301/orders_u1.csv", "20250301", ""),
        ("landing/raw_orders/20250301/orders_u1_20250301_0800.csv", "20250301", ""),
        ("landing/raw_orders/20250301/orders_u1_20250301_080000.CSV", "20250301", ""),
        ("orders_u1_20250301_080000.csv", "", "20250301_080000"),
        ("s3://bucket/a b/20250301/x_20250301_080000.csv", "20250301", "20250301_080000"),
    ],
)
def test_lineage_from_paths(spark, path, batch, ts):
    df = spark.createDataFrame([(path,)], "p string")
    r = df.select(batch_of("p"), file_time_of("p")).first()
    assert (r[0], r[1]) == (batch, ts)


def test_dates_and_states(spark):
    df = spark.createDataFrame(
        [("2025-03-05",), ("2025-03-05 14:22:10",), ("03/05/2025",), ("2025-02-30",), ("0000-00-00",), ("N/A",), (None,)],
        "t string",
    )
    got = [tuple(r) for r in df.select(parse_order_date("t"), format_date_key(parse_order_date("t"))).collect()]
    d = datetime.date(2025, 3, 5)
    assert got == [(d, "20250305"), (d, "20250305")] + [(None, None)] * 5

    states = spark.createDataFrame([("CA",), ("",), (None,), ("Unknown",), (" TX ",), ("ca",)], "s string")
    assert [r[0] for r in states.select(state_partition("s")).collect()] == ["CA", "Unknown", "Unknown", "Unknown", " TX ", "ca"]

    ts = spark.createDataFrame([("20250301_080000",), ("20251399_990000",), ("",)], "t string")
    parsed = [r[0] for r in ts.select(parse_file_time("t")).collect()]
    assert parsed[1:] == [None, None] and parsed[0] is not None


def test_order_totals_add_up_to_line_totals(spark, data_dir):
    model = SalesModel(spark, str(data_dir / "sf0.01"))
    fact = model.fact_sales.agg(F.sum("order_total"), F.sum("order_count")).first()
    lines = model.sales_lines.agg(F.sum("total_sales"), F.count(F.lit(1))).first()
    assert fact[0] == lines[0] and fact[1] == lines[1]


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    """A chain of 1,000 ids whose smallest id stands at the far end."""
    from strata.operators import graph

    rounds = []
    small_star = graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda links: rounds.append(1) or small_star(links))
    chain = [*range(2, 1001), 1]
    rows = [(a, f"{k}") for k, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    df = spark.createDataFrame(rows, "id long, attr string")
    got = connected_components(df, df, "id", "attr").collect()
    assert {(r["group_id"], r["group_size"]) for r in got} == {(1, 1000)} and len(got) == 1000
    assert len(rounds) <= 24


@pytest.mark.parametrize("sent_keys", [silver.SENT_KEYS, -1])
def test_stored_batches_are_cleaned_like_any_others(spark, monkeypatch, sent_keys):
    """Repeated and NULL keys, a latest version without an order, and one whose order was never sent."""
    monkeypatch.setattr(silver, "SENT_KEYS", sent_keys)
    lines = [(1, 10, "a"), (1, 99, "b"), (2, 99, "a"), (2, 10, "b"), (3, None, "b"), (3, 10, "a"), (None, 10, "a"), (4, 11, "a"), (4, 11, "a")]
    bronze = spark.createDataFrame(
        [(i, o, 5, 1, None, f"landing/raw_order_items/{b}/f.csv", b, t) for i, o, t in lines for b in ("20250301", "20250302")],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), source_file string, batch_id string, timestamp string",
    )
    orders = spark.createDataFrame([(10,), (11,), (11,)], "order_id long")
    missing = spark.createDataFrame([(99, "20250301"), (99, "20250302")], "parent_id long, batch_id string")
    got = silver.clean_batches(bronze, ORDER_ITEMS, missing)
    assert got.columns == bronze.columns
    assert sorted(got.collect()) == sorted(silver.checked_items(bronze, orders).collect())
    assert got.count() == 4
