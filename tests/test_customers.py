"""Item pairs, suggestions and orders after alerts on small rows and whole tables, against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.operators import items
from shoplens.plans import alerts, customers, logs, orders
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 14)


def test_a_huge_basket_is_paired_in_shares(spark, monkeypatch):
    monkeypatch.setattr(items, "PAIRED_AT_A_TIME", 10)
    lines = spark.range(95).select(F.lit("1").alias("order_id"), F.format_string("%03d", "id").alias("sku_id"))
    found = items.bought_together(lines.unionByName(lines.limit(5)))
    assert found.count() == 95 * 94 // 2
    assert found.select("baskets", "share_a", "share_b", "lift").distinct().collect() == [(1, 1.0, 1.0, 1.0)]
    assert items.bought_together(lines.limit(0)).collect() == []


@pytest.mark.parametrize("hours", [24, 3])
def test_orders_after_alerts(spark, hours):
    folder = data_dir("sf0.01")
    expected = {}
    found_alerts = alerts.coupon_alert_index(spark, folder).collect()
    for order in orders.orders_table_load(spark, folder).collect():
        created = dt.datetime.fromisoformat(order.create_time).replace(tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp() * 1000
        near = [a for a in found_alerts if order.user_id in a.uids and 0 <= created - a.ts <= hours * 3_600_000]
        if near:
            first = min(near, key=lambda a: (a.ts, a.alert_id))
            expected[order.id] = (len(near), len({a.mid for a in near}), first.alert_id, (created - first.ts) // 1000)
    found = customers.coupon_abuse_orders(spark, folder, hours).collect()
    assert {r.order_id: (r.alerts, r.devices, r.first_alert_id, r.wait_s) for r in found} == expected
    assert expected or hours < 24


def test_suggestions_are_open_items(spark):
    folder = data_dir("sf0.01")
    events = [e for e in logs.parse_events(spark, folder).collect() if e.uid and e.itemid and e.log_date < DAY]
    used = defaultdict(set)
    for e in events:
        used[e.uid].add(e.itemid)
    catalogue = {e.itemid for e in events}
    suggested = defaultdict(list)
    for row in customers.item_recommendations(spark, folder).collect():
        suggested[row.uid].append((row["rank"], row.itemid, row.score))
    assert suggested.keys() == used.keys()
    for uid, rows in suggested.items():
        ranks, named, scores = zip(*sorted(rows), strict=True)
        assert list(ranks) == list(range(1, min(10, len(catalogue - used[uid])) + 1))
        assert len(set(named)) == len(named) and set(named) <= catalogue - used[uid]
        assert list(scores) == sorted(scores, reverse=True)


def test_suggestions_follow_what_goes_together(spark, tmp_path):
    """Made-up accounts of two tastes, with one item that everybody uses."""
    rows = [(f"{taste}{i}", f"{taste}-{item}", 1) for taste in "ab" for i in range(240) for item in range(8) if (i + item) % 4]
    rows += [(uid, "all", 1) for uid in {r[0] for r in rows}]
    use = spark.createDataFrame(rows, "uid string, itemid string, uses long")
    model = items.fit_suggestions(use, str(tmp_path / "model"))
    top = items.suggest(use, items.read_suggestions(spark, str(tmp_path / "model")), k=2).collect()
    assert all(row.uid[0] == row.itemid[0] for row in top)
    later = use.select("uid", F.concat(F.substring("uid", 1, 1), F.lit("-0")).alias("itemid"), F.lit(1).alias("uses")).distinct()
    quality = items.suggestion_hits(items.suggest(use, model, k=2), use, model, later).first()
    assert quality.accounts == 120 and quality.suggested_share == 1.0


def test_suggestions_serve_about_as_well_as_popular_items(spark):
    quality = customers.recommendation_quality(spark, data_dir("sf0.1")).first()
    assert quality.accounts >= 200 and quality.suggested_share >= 0.9 * quality.popular_share
