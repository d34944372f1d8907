"""Coupon-abuse alerts against a plain-Python sliding-window evaluation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import alerts as AL
from shoplens.plans import alerts, logs
from tests import brute
from tests.conftest import data_dir

T0 = int(dt.datetime(2026, 3, 1, 16, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
CENTURY_SECONDS = 100 * 365 * 86_400


def made_up_events(spark, rows):
    """Made-up behaviour events: (mid, uid, evid, itemid, ts ms)."""
    return spark.createDataFrame(rows, "mid string, uid string, evid string, itemid string, ts long")


@pytest.fixture(scope="module")
def sf_events(spark):
    rows = logs.parse_events(spark, data_dir("sf0.01")).collect()
    return [
        (r.mid, r.uid, r.evid, r.itemid, r.ts)
        for r in rows
        if r.mid and r.uid and r.evid
    ]


def as_dict(df):
    out = {}
    for r in df.collect():
        ws = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        out[(ws, r.mid)] = (list(r.uids), list(r.item_ids), list(r.events))
    return out


@pytest.mark.parametrize("strict", [False, True])
def test_alerts_match_brute_force(spark, sf_events, strict):
    got = as_dict(alerts.coupon_alerts_strict(spark, data_dir("sf0.01")) if strict
                  else alerts.coupon_alerts(spark, data_dir("sf0.01")))
    expected = brute.alerts(sf_events, strict=strict)
    assert expected, "no alerts in the test data"
    assert got == expected


def test_hour_window_variant_matches_brute_force(spark, sf_events):
    got = as_dict(alerts.coupon_alerts(spark, data_dir("sf0.01"), window_s=3600, slide_s=600))
    assert got == brute.alerts(sf_events, window_ms=3_600_000, slide_ms=600_000)


def test_alert_documents_are_throttled_per_device_minute(spark, sf_events):
    docs = {r.alert_id: r for r in alerts.coupon_alert_index(spark, data_dir("sf0.01")).collect()}
    expected = brute.throttled(brute.alerts(sf_events))
    assert set(docs) == set(expected)
    for key, (ws, mid, (uids, items, evs)) in expected.items():
        d = docs[key]
        assert (d.mid, list(d.uids), list(d.item_ids), list(d.events), d.ts) == (mid, uids, items, evs, ws + 300_000)


def test_claimants_count_matches_brute_force(spark, sf_events):
    got = alerts.coupon_claimants(spark, data_dir("sf0.01")).count()
    w = brute.windows(sf_events)
    expected = sum(1 for per in w.values() for evs in per.values() if any(e[2] == "coupon" for e in evs))
    assert got == expected


def test_three_quick_claims_give_thirty_windows_and_six_documents(spark):
    ev = made_up_events(spark, [("d", u, "coupon", "9", T0 + 1000 * i) for i, u in enumerate(["a", "b", "c"], 1)])
    assert AL.coupon_alerts(ev).count() == 30
    assert AL.alert_documents(ev).count() == 6


def test_rule_cases(spark):
    def count(rows, strict=False):
        return AL.coupon_alerts(made_up_events(spark, rows), strict=strict).count()

    two = [("d", "a", "coupon", "1", T0), ("d", "a", "coupon", "1", T0 + 1), ("d", "b", "coupon", "1", T0 + 2)]
    assert count(two) == 0
    clicked = [("d", u, "coupon", "1", T0 + i) for i, u in enumerate("abc")] + [("d", "a", "clickItem", "1", T0 + 5)]
    assert count(clicked) == 0
    bystander = [("d", u, "coupon", "1", T0 + i) for i, u in enumerate("abc")] + [("d", "z", "clickItem", "1", T0 + 5)]
    assert count(bystander) == 30
    assert count(bystander, strict=True) == 0


def strict_alerts(ev, window_s, slide_s):
    return AL.coupon_alerts(ev, window_s, slide_s, strict=True)


def documents_from_panes(ev, window_s, slide_s):
    return AL.throttled_documents(AL.pane_contents(ev, slide_s), window_s, slide_s)


def top_items(ev, window_s, slide_s):
    return AL.top_alert_items(AL.alert_documents(ev, window_s, slide_s))


@pytest.mark.parametrize("report", [
    documents_from_panes,
    AL.alert_documents,
    top_items,
    AL.coupon_alerts,
    strict_alerts,
])
def test_windows_without_an_alert_are_not_listed(spark, report):
    # Each event lies in more windows than an array can hold.
    claims = [("d", u, "coupon", "1", T0 + i) for i, u in enumerate("abc")]
    ev = made_up_events(spark, [*claims, ("d", "a", "clickItem", "1", T0 + 5)])
    assert report(ev, CENTURY_SECONDS, 1).count() == 0


def test_panes_of_a_window_are_not_listed(spark):
    claims = made_up_events(spark, [("d", u, "coupon", "1", T0 + i) for i, u in enumerate("abc")])
    windows = spark.createDataFrame([("d", T0 - 1000)], "mid string, ws long")
    found = AL.alert_details(claims, windows, CENTURY_SECONDS, 1).collect()
    assert [(r.uids, r.item_ids, r.events) for r in found] == [(["a", "b", "c"], ["1"], ["coupon"] * 3)]


def test_windows_without_a_claim_are_not_listed(spark):
    ev = made_up_events(spark, [("d", "a", "clickItem", "1", T0)])
    assert AL.coupon_claimants(ev, CENTURY_SECONDS, 1).count() == 0


@pytest.fixture
def shuffled_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("candidates", [
    AL.candidate_events,
    lambda ev: AL.candidate_panes(AL.pane_contents(ev)),
])
def test_a_busy_device_is_shared_among_tasks(spark, shuffled_joins, candidates):
    claims = [("busy", u, "coupon", "1", T0 + 10_000 * i) for i in range(100) for u in "abc"]
    kept = candidates(made_up_events(spark, [*claims, ("quiet", "a", "coupon", "1", T0)]))
    per_task = [r["count"] for r in kept.groupBy("mid", F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 300
    assert max(per_task) < 150
