"""Change-log routing and the tables kept from it, on made-up entries."""

import datetime as dt
import json

from shoplens.operators import changes, sales
from shoplens.sources.tables import BINLOG_SCHEMA

T0 = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def image(**cols):
    return [{"name": k, "value": v} for k, v in cols.items()]


def entry(seq, secs, table, op, rows, db="shop", kind="ROWDATA"):
    """A made-up change entry; rows are (before, after) column lists."""
    return (seq, T0 + dt.timedelta(seconds=secs), kind, db, table, op,
            [{"before": b, "after": a} for b, a in rows])


def order(id_, user="7", amount="59.9", created="2026-03-01 08:00:05", tel="13900001234"):
    return image(id=id_, user_id=user, total_amount=amount, create_time=created, consignee_tel=tel, order_status="1")


def binlog(spark, entries):
    return spark.createDataFrame(entries, BINLOG_SCHEMA)


def test_routing_keeps_subscribed_rows_once(spark):
    entries = [
        entry(1, 0, "order_info", "INSERT", [([], order("100")), ([], order("101"))]),
        entry(2, 1, "order_info", "UPDATE", [(order("100"), order("100"))]),
        entry(3, 2, "user_info", "UPDATE", [(image(id="7", gender="F"), image(id="7", gender=None))]),
        entry(4, 3, "user_info", "DELETE", [(image(id="8"), [])]),
        entry(1, 0, "order_info", "INSERT", [([], order("100")), ([], order("101"))]),
        entry(5, 4, "order_info", "INSERT", [([], order("102"))], db="shop_audit"),
        entry(6, 5, "", None, [], kind="TRANSACTIONEND"),
    ]
    rows = sorted(changes.route_changes(binlog(spark, entries)).collect())
    assert [(r.seq, r.pos, r.topic) for r in rows] == [(1, 0, "order_info"), (1, 1, "order_info"), (3, 0, "user_info")]
    assert json.loads(rows[2].value) == {"id": "7", "gender": ""}


def test_orders_table_latest_image_and_exclusions(spark):
    entries = [
        entry(1, 0, "order_info", "INSERT", [([], order("100", amount="10.00"))]),
        entry(5, 9, "order_info", "INSERT", [([], order("100", amount="12.50"))]),
        entry(2, 1, "order_info", "INSERT", [([], order("101", created=""))]),
        entry(3, 2, "order_info", "INSERT", [([], order("102", created="0000-00-00 00:00:00"))]),
        entry(4, 3, "order_info", "INSERT", [([], order("103", amount="oops", tel=None, created="2026-03-01 05:00:00"))]),
    ]
    rows = {r.id: r for r in changes.orders_table(binlog(spark, entries)).collect()}
    assert sorted(rows) == ["100", "103"]
    assert float(rows["100"].total_amount) == 12.5 and rows["100"].consignee_tel == "139****1234"
    assert rows["103"].total_amount is None and rows["103"].consignee_tel is None
    assert rows["103"].create_hour == "5" and rows["103"].create_date == dt.date(2026, 3, 1)


def test_user_dimension_highest_seq_wins_whatever_the_order(spark):
    entries = [
        entry(9, 9, "user_info", "UPDATE", [(image(id="7"), image(id="7", login_name="b", gender="M", passwd="x"))]),
        entry(2, 2, "user_info", "INSERT", [([], image(id="7", login_name="a", gender="F", passwd="x"))]),
    ]
    rows = changes.user_dimension(changes.user_images(binlog(spark, entries))).collect()
    assert [(r.id, r.login_name, r.gender) for r in rows] == [("7", "b", "M")]
    assert "passwd" not in rows[0].asDict()


def _sale_rows(spark, entries):
    b = binlog(spark, entries)
    return {
        r.order_detail_id: r
        for r in sales.sale_details(changes.orders_table(b), changes.lines_table(b), changes.user_images(b),
                                    as_of=dt.date(2021, 4, 22)).collect()
    }


def line(id_, order_id, price="5.00", num="2"):
    return image(id=id_, order_id=order_id, sku_id="s1", sku_name="小米手机", order_price=price, sku_num=num)


def test_lines_join_within_300_seconds_either_side(spark):
    entries = [
        entry(1, 0, "order_info", "INSERT", [([], order("100"))]),
        entry(2, -100, "order_detail", "INSERT", [([], line("a", "100"))]),
        entry(3, 300, "order_detail", "INSERT", [([], line("b", "100"))]),
        entry(4, 301, "order_detail", "INSERT", [([], line("c", "100"))]),
        entry(5, 5, "order_detail", "INSERT", [([], line("d", "999"))]),
    ]
    rows = _sale_rows(spark, entries)
    assert sorted(rows) == ["a", "b"]
    assert rows["a"].user_known is False and rows["a"].user_age == 0 and rows["a"].user_gender is None


def test_profile_is_the_one_known_at_the_later_commit(spark):
    entries = [
        entry(1, 0, "user_info", "INSERT", [([], image(id="7", gender="F", user_level="1", birthday="1991-04-30"))]),
        entry(2, 10, "order_info", "INSERT", [([], order("100"))]),
        entry(3, 20, "order_detail", "INSERT", [([], line("a", "100"))]),
        entry(4, 30, "user_info", "UPDATE", [(image(id="7"), image(id="7", gender="M", user_level="2", birthday="1991-04-30"))]),
    ]
    r = _sale_rows(spark, entries)["a"]
    assert (r.user_gender, r.user_level, r.user_age, r.user_known) == ("F", "1", 30, True)


def test_pairing_exposes_both_unmatched_sides(spark):
    entries = [
        entry(1, 0, "order_info", "INSERT", [([], order("100")), ([], order("101"))]),
        entry(2, 7, "order_detail", "INSERT", [([], line("a", "100")), ([], line("b", "555"))]),
    ]
    b = binlog(spark, entries)
    rows = sorted(sales.pair_orders(changes.orders_table(b), changes.lines_table(b)).collect(), key=lambda r: r.order_id)
    assert [(r.order_id, r.order_detail_id, r.status, r.gap_s) for r in rows] == [
        ("100", "a", "matched", 7), ("101", None, "order_only", None), ("555", "b", "line_only", None)
    ]
