"""Routing and flattening against plain-Python JSON over the raw rows; alert summaries against the documents."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from shoplens.plans import alerts, logs, orders
from tests.conftest import data_dir

LOCAL = dt.timezone(dt.timedelta(hours=8))
SUBSCRIBED = {("order_info", "INSERT"), ("order_detail", "INSERT"), ("user_info", "INSERT"), ("user_info", "UPDATE")}


def _object(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_route_app_logs_equals_python_stamping(spark):
    raw = pq.read_table(f"{data_dir('sf0.01')}/app_log.parquet").to_pylist()
    got = {r.log_offset: r for r in logs.route_app_logs(spark, data_dir("sf0.01")).collect()}
    assert len(got) == len(raw)
    for row in raw:
        r = got[row["log_offset"]]
        obj = _object(row["body"])
        assert r.malformed == (obj is None)
        assert r.log_date == row["received_at"].astimezone(LOCAL).date()
        if obj is None:
            assert r.topic is None and r.value is None
            continue
        ts = int(row["received_at"].timestamp() * 1_000_000) // 1000
        assert r.topic == ("startup" if obj.get("type") == "startup" else "event")
        assert json.loads(r.value) == {**obj, "ts": ts}


def test_route_db_changes_equals_python_flattening(spark):
    raw = pq.read_table(f"{data_dir('sf0.01')}/binlog.parquet").to_pylist()
    want = {}
    for e in raw:
        if e["entry_type"] != "ROWDATA" or e["db_name"] != "shop" or (e["table_name"], e["op"]) not in SUBSCRIBED:
            continue
        for pos, row in enumerate(e["rows"]):
            want[(e["seq"], pos)] = (e["table_name"], {c["name"]: c["value"] or "" for c in row["after"]})
    got = {(r.seq, r.pos): (r.topic, json.loads(r.value)) for r in orders.route_db_changes(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_alert_summaries_equal_counts_over_documents(spark):
    docs = alerts.coupon_alert_index(spark, data_dir("sf0.01")).collect()
    per_day = defaultdict(list)
    for d in docs:
        per_day[d.dt].append(d)
    summary = {r.dt: r for r in alerts.alert_daily_summary(spark, data_dir("sf0.01")).collect()}
    assert set(summary) == set(per_day)
    for day, ds in per_day.items():
        s = summary[day]
        assert s.alerts == len(ds)
        assert s.devices == len({d.mid for d in ds})
        assert s.accounts == len({u for d in ds for u in d.uids})
        assert s.items == len({i for d in ds for i in d.item_ids})
    top = defaultdict(list)
    for r in alerts.top_alert_items(spark, data_dir("sf0.01")).collect():
        top[r.dt].append((r.rank, r.item_id, r.alerts))
    for day, ds in per_day.items():
        counts = Counter(i for d in ds for i in set(d.item_ids))
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert sorted(top[day]) == [(n + 1, i, c) for n, (i, c) in enumerate(want)]
