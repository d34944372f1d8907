"""The mirrored shop tables and the stored dashboard against plain Python, over several batches, restarts and replays."""

import datetime as dt
import re
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans.activity import dau_table_load
from shoplens.plans.orders import orders_table_load
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming import dashboard, replica
from shoplens.streaming import pipelines as PL
from tests.conftest import data_dir
from tests.test_streaming import split_feed, write_files

START = dt.datetime(2026, 3, 5, tzinfo=dt.UTC)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shoplens-stored-")


def entry(seq, op, table, before=None, after=None, seconds=0):
    def image(values):
        return [{"name": k, "value": v} for k, v in (values or {}).items()]

    return {"seq": seq, "executed_at": START + dt.timedelta(seconds=seconds or seq), "entry_type": "ROWDATA", "db_name": "shop",
            "table_name": table, "op": op, "rows": [{"before": image(before), "after": image(after)}]}


def write_log(folder, batches):
    schema = pq.read_schema(f"{data_dir('sf0.01')}/binlog.parquet")
    write_files(folder, [pa.Table.from_pylist(rows, schema=schema) for rows in batches])


def mirrored(entries):
    """The tables after applying every entry once, in order; and the positions of rows without an id."""
    tables, rejected, seen = {}, set(), set()
    for e in sorted(entries, key=lambda e: e["seq"]):
        if e["entry_type"] != "ROWDATA" or e["db_name"] != "shop" or e["op"] not in ("INSERT", "UPDATE", "DELETE") or e["seq"] in seen:
            continue
        seen.add(e["seq"])
        for pos, row in enumerate(e["rows"]):
            before, after = ({c["name"]: c["value"] for c in row[side] or []} for side in ("before", "after"))
            image = before if e["op"] == "DELETE" else after
            table, key = e["table_name"], image.get("id")
            if key is None:
                rejected.add((e["seq"], pos))
                continue
            if e["op"] != "INSERT":
                tables.pop((table, before.get("id")), None)
            if e["op"] != "DELETE":
                if table == "user_info":
                    image = {k: v for k, v in image.items() if k in ("id", "login_name", "user_level", "birthday", "gender")}
                if table == "order_info" and image.get("consignee_tel"):
                    image["consignee_tel"] = re.sub(r"(\w{3})\w*(\w{4})", r"\1****\2", image["consignee_tel"], flags=re.ASCII)
                tables[table, key] = (image, e["seq"], e["executed_at"])
    return tables, rejected


def start_mirror(spark, work, checkpoint="cp"):
    replica.start_table_mirror(
        spark, f"{work}/src", f"{work}/out", f"{work}/{checkpoint}", PL.AVAILABLE_NOW, max_files_per_trigger=1
    ).awaitTermination()
    return {(r.table_name, r.id): (r.image, r.seq, r.changed_at.replace(tzinfo=dt.UTC)) for r in replica.read_mirror(spark, f"{work}/out").collect()}


def test_mirror_follows_updates_deletes_and_changed_ids(spark, work):
    """Made-up changes that arrive in the wrong order, some twice."""
    log = [
        entry(1, "INSERT", "user_info", after={"id": "1", "login_name": "a", "passwd": "made up", "gender": None}),
        entry(2, "UPDATE", "user_info", {"id": "1"}, {"id": "2", "login_name": "b", "email": "b@example.com"}),
        entry(3, "INSERT", "order_info", after={"id": "1", "consignee_tel": "13900001234"}),
        entry(4, "DELETE", "order_info", before={"id": "1"}),
        entry(5, "INSERT", "cart_info", after={"id": None, "sku_id": "7"}),
        entry(6, "INSERT", "order_info", after={"id": "1", "consignee_tel": "+86 13900001234"}),
        entry(7, "UPDATE", "cart_info", {"id": "9"}, {"sku_id": "8"}),
        entry(8, "INSERT", "Cart_info", after={"id": "x"}),
    ]
    write_log(f"{work}/src", [[log[5], log[3]], [log[1], log[4]], [log[0], log[2], log[3]]])
    start_mirror(spark, work)
    write_files(f"{work}/src", [pa.Table.from_pylist(log[6:], schema=pq.read_schema(f"{data_dir('sf0.01')}/binlog.parquet"))], start=3)
    expected, rejected = mirrored(log)
    assert start_mirror(spark, work) == expected
    assert {(r.seq, r.pos) for r in replica.read_unnamed_rows(spark, f"{work}/out").collect()} == rejected == {(5, 0), (7, 0)}
    # A fresh checkpoint replays everything.
    assert start_mirror(spark, work, "cp2") == expected
    assert replica.read_mirror(spark, f"{work}/out", "order_info").count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mirror_of_the_whole_log(spark, work, folder):
    table = pq.read_table(f"{data_dir(folder)}/binlog.parquet")
    third = table.num_rows // 3 + 1
    write_files(f"{work}/src", [table.slice(i * third, third) for i in (2, 0, 1)])
    found = start_mirror(spark, work)
    expected, _ = mirrored(table.to_pylist())
    assert {k: (v[0], v[1]) for k, v in found.items()} == {k: (v[0], v[1]) for k, v in expected.items()}


def plain_dashboard(device_days, orders):
    first = {}
    for r in device_days:
        first[r.mid] = min(first.get(r.mid, r.log_date), r.log_date)
    totals = {}
    for day in {r.log_date for r in device_days} | {r.create_date for r in orders}:
        for hour in range(24):
            active = [r for r in device_days if r.log_date == day and int(r.log_hour) <= hour]
            amounts = [r.total_amount for r in orders if r.create_date == day and int(r.create_hour) <= hour and r.total_amount is not None]
            totals[day, hour] = (len(active), sum(first[r.mid] == day for r in active), float(sum(amounts)) if amounts else None)
    return {
        (day, hour): (*now, *(totals.get((day - dt.timedelta(days=1), hour), (0, 0, None))[i] for i in (0, 2)))
        for (day, hour), now in totals.items()
    }


def run_dashboard(spark, work, posts, changes):
    PL.start_dau_stream(spark, posts, f"{work}/dau", f"{work}/dau_cp", PL.AVAILABLE_NOW).awaitTermination()
    dashboard.start_daily_orders(spark, changes, f"{work}/orders", f"{work}/orders_cp", PL.AVAILABLE_NOW).awaitTermination()


def by_hour(rows):
    return {(r.day, r.hour): tuple(r)[2:] for r in rows.collect()}


def test_dashboard_from_any_stream_over_batches_and_a_restart(spark, work):
    posts, changes = split_feed("app_log", "log_offset", 4, order=[2, 0, 3, 1]), split_feed("binlog", "seq", 4, order=[3, 1, 0, 2])

    def feed(name):
        # Not the library's own reader: columns in another order, and one more.
        stream = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{work}/{name}")
        return stream.select(F.lit(1).alias("topic"), *reversed(stream.columns))

    for start in (0, 2):
        write_files(f"{work}/app_log", posts[start : start + 2], start)
        write_files(f"{work}/binlog", changes[start : start + 2], start)
        run_dashboard(spark, work, feed("app_log"), feed("binlog"))
    folder = data_dir("sf0.01")
    expected = plain_dashboard(dau_table_load(spark, folder).collect(), orders_table_load(spark, folder).collect())
    found = by_hour(dashboard.read_dashboard(spark, f"{work}/dau", f"{work}/orders"))
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)

    day = dt.date(2026, 3, 6)
    one = dashboard.read_dashboard(spark, f"{work}/dau", f"{work}/orders", day)
    assert by_hour(one) == {k: v for k, v in found.items() if k[0] == day}
    read = dashboard.read_daily_orders(spark, f"{work}/orders", [day])
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*create_date[^\]]*(2026-03-06|20518)", plan)


def test_an_order_that_moves_to_another_day_counts_once(spark, work):
    """Made-up inserts of one order, the latest first, and of one whose date became unreadable."""

    def order(seq, order_id, created, amount):
        return entry(seq, "INSERT", "order_info", after={"id": order_id, "create_time": created, "total_amount": amount})

    write_log(f"{work}/binlog", [
        [order(5, "1", "2026-03-06 08:00:00", "5.00"), order(1, "2", "2026-03-05 09:00:00", "7.00")],
        [order(2, "1", "2026-03-05 10:00:00", "3.00"), order(3, "2", "0000-00-00 00:00:00", "7.00")],
        [order(6, "3", "2026-03-05 23:00:00", None)],
    ])
    dashboard.start_daily_orders(spark, f"{work}/binlog", f"{work}/orders", f"{work}/cp", PL.AVAILABLE_NOW, max_files_per_trigger=1).awaitTermination()
    found = dashboard.read_daily_orders(spark, f"{work}/orders").select("create_date", "id", "total_amount").collect()
    assert sorted(map(tuple, found)) == [(dt.date(2026, 3, 5), "3", None), (dt.date(2026, 3, 6), "1", Decimal("5.00"))]
