"""Account rings against union-find; sketches against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import documents, graph
from shoplens.operators.ranking import global_rank, page, top_per_group
from shoplens.plans import activity, logs, orders
from tests import brute
from tests.conftest import data_dir


def test_rings_match_union_find(spark):
    posts = logs.parse_events(spark, data_dir("sf0.01")).unionByName(
        logs.parse_startups(spark, data_dir("sf0.01")), allowMissingColumns=True
    )
    edges = {(r.uid, r.mid) for r in posts.collect() if r.uid and r.mid}
    exp = brute.components(edges)
    got = {r.uid: r for r in activity.shared_device_rings(spark, data_dir("sf0.01")).collect()}
    assert {u: r.ring_id for u, r in got.items()} == exp
    sizes = {}
    for u, root in exp.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(r.ring_size == sizes[r.ring_id] for r in got.values())


def test_rings_on_a_long_chain(spark):
    # Made-up chain: account i shares device i with account i+1.
    rows = [(f"u{i:03d}", f"d{i}") for i in range(40)] + [(f"u{i + 1:03d}", f"d{i}") for i in range(40)]
    edges = spark.createDataFrame(rows, "uid string, mid string")
    got = {r.uid: r.ring_id for r in graph.connected_accounts(edges).collect()}
    assert set(got.values()) == {"u000"} and len(got) == 41


def test_approx_dau_within_five_percent(spark):
    exact = {r.log_date: r.dau for r in activity.dau_daily(spark, data_dir("sf0.01")).collect()}
    accounts = {
        r.log_date: r.n
        for r in logs.parse_events(spark, data_dir("sf0.01"))
        .unionByName(logs.parse_startups(spark, data_dir("sf0.01")), allowMissingColumns=True)
        .where("uid <> ''").groupBy("log_date").agg(F.count_distinct("uid").alias("n")).collect()
    }
    est = activity.approx_dau_daily(spark, data_dir("sf0.01")).collect()
    assert {r.log_date for r in est} == set(exact)
    for r in est:
        assert abs(r.dau_est - exact[r.log_date]) <= 0.05 * exact[r.log_date]
        assert abs(r.accounts_est - accounts[r.log_date]) <= 0.05 * accounts[r.log_date]


def test_quantiles_rank_within_one_percent(spark):
    amounts = {}
    for r in orders.orders_table_load(spark, data_dir("sf0.01")).collect():
        if r.total_amount is not None:
            amounts.setdefault(r.create_date, []).append(float(r.total_amount))
    for r in orders.approx_order_amount_quantiles(spark, data_dir("sf0.01")).collect():
        vals = sorted(amounts[r.create_date])
        n = len(vals)
        lo = sum(1 for v in vals if v < r.amount)
        hi = sum(1 for v in vals if v <= r.amount)
        target = r.p * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_items_cover_heavy_items(spark):
    claims = {}
    for r in logs.parse_events(spark, data_dir("sf0.01")).where("evid = 'coupon' AND itemid IS NOT NULL").collect():
        claims.setdefault(r.log_date, {}).setdefault(r.itemid, 0)
        claims[r.log_date][r.itemid] += 1
    got = {}
    for r in activity.approx_top_items(spark, data_dir("sf0.01")).collect():
        got.setdefault(r.log_date, {})[r.itemid] = r.claims_est
    for day, counts in claims.items():
        total = sum(counts.values())
        heavy = {i for i, n in counts.items() if n >= 0.02 * total}
        assert heavy <= set(got[day])
        assert all(abs(n - counts[i]) <= 0.01 * total for i, n in got[day].items())


def test_global_rank_matches_a_sort(spark):
    rows = [(i, float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, score double").repartition(5)
    ranked = global_rank(df, [F.desc("score"), F.asc("id")], partitions=4).collect()
    exp = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["id"]) for r in ranked) == [(i + 1, r[0]) for i, r in enumerate(exp)]


def test_page_and_top_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in "ab" for i in range(30)], "g string, v int")
    p = page(df, [F.asc("g"), F.asc("v")], 28, 5).collect()
    assert [(r.g, r.v, r["rank"]) for r in p] == [("a", 28, 29), ("a", 29, 30), ("b", 0, 31), ("b", 1, 32), ("b", 2, 33)]
    top = top_per_group(df, ["g"], [F.desc("v")], 3).collect()
    assert sorted((r.g, r.v, r["rank"]) for r in top) == [("a", 27, 3), ("a", 28, 2), ("a", 29, 1),
                                                          ("b", 27, 3), ("b", 28, 2), ("b", 29, 1)]


def test_index_mutations(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up staff documents.
    rows = [
        (1, t, "staff", "index", "21", '{"name":"a","age":"30","balance":1.5}'),
        (2, t, "staff", "delete", "21", None),
        (3, t, "staff", "delete", "22", None),
        (4, t, "staff", "index", "22", '{"name":"b","age":31}'),
        (5, t, "staff", "delete", "99", None),
        (6, t, "staff", "index", None, '{"name":"c","age":"x"}'),
        (7, t, "staff_archive", "index", "21", '{"name":"d"}'),
    ]
    df = spark.createDataFrame(rows, "seq long, written_at timestamp, index_name string, op string, doc_id string, doc string")
    live = documents.apply_mutations(df)
    got = {(r.index_name, r.doc_id): r for r in documents.staff_fields(live).collect()}
    assert sorted(got) == [("staff", "22"), ("staff", "auto_6"), ("staff_archive", "21")]
    assert got[("staff", "22")].age == 31 and got[("staff", "auto_6")].age is None
