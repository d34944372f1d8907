"""Streaming pipelines equal their batch reports, over many micro-batches, after restarts and out of order."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from shoplens.operators.sales import enrich_with_profile
from shoplens.plans import alerts, orders
from shoplens.plans.activity import dau_table_load
from shoplens.streaming import jobs
from shoplens.streaming import pipelines as PL
from tests.conftest import data_dir

FOLDER = "sf0.01"


def split_feed(name, key, parts, order=None):
    """Copies a feed into ``parts`` files sorted by ``key``; ``order`` permutes the arrival of the files."""
    table = pq.read_table(f"{data_dir(FOLDER)}/{name}.parquet").sort_by(key)
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    return chunks if order is None else [chunks[i] for i in order]


def write_files(folder, chunks, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks, start):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def same(a, b):
    cols = b.columns
    a = a.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shoplens-stream-")


def test_dau_stream_equals_batch_across_restart(spark, work):
    chunks = split_feed("app_log", "log_offset", 6)
    write_files(f"{work}/src", chunks[:3])
    q = PL.start_dau_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW, max_files_per_trigger=1)
    q.awaitTermination()
    write_files(f"{work}/src", chunks[3:], start=3)
    q = PL.start_dau_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.lastProgress["batchId"] >= 5
    same(PL.read_dau_table(spark, f"{work}/t"), dau_table_load(spark, data_dir(FOLDER)))


def test_replayed_batch_changes_nothing(spark, work):
    chunks = split_feed("app_log", "log_offset", 2)
    write_files(f"{work}/src", chunks)
    q = PL.start_dau_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW, max_files_per_trigger=1)
    q.awaitTermination()
    before = PL.read_dau_table(spark, f"{work}/t").collect()
    # A second run over the same checkpoint finds nothing new; a fresh checkpoint replays every batch id.
    for cp in [f"{work}/cp", f"{work}/cp2"]:
        PL.start_dau_stream(spark, f"{work}/src", f"{work}/t", cp, PL.AVAILABLE_NOW, max_files_per_trigger=1).awaitTermination()
    assert sorted(PL.read_dau_table(spark, f"{work}/t").collect()) == sorted(before)


def test_users_stream_in_any_arrival_order(spark, work):
    write_files(f"{work}/src", split_feed("binlog", "seq", 5, order=[4, 2, 0, 3, 1]))
    PL.start_users_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW,
                          max_files_per_trigger=1).awaitTermination()
    same(PL.read_user_dimension(spark, f"{work}/t"), orders.user_dimension_load(spark, data_dir(FOLDER)))


def test_orders_stream_equals_batch(spark, work):
    write_files(f"{work}/src", split_feed("binlog", "seq", 4))
    PL.start_orders_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW,
                           max_files_per_trigger=1).awaitTermination()
    same(PL.read_orders_table(spark, f"{work}/t").select(*orders.orders_table_load(spark, data_dir(FOLDER)).columns),
         orders.orders_table_load(spark, data_dir(FOLDER)))


def test_alert_stream_equals_batch_with_a_wide_watermark(spark, work):
    write_files(f"{work}/src", split_feed("app_log", "log_offset", 4))
    q = PL.start_alert_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", watermark="30 days",
                              trigger=PL.AVAILABLE_NOW, max_files_per_trigger=1)
    q.awaitTermination()
    PL.close_open_windows(spark, f"{work}/src", f"{work}/t", q)
    same(PL.read_alert_documents(spark, f"{work}/t"), alerts.coupon_alert_index(spark, data_dir(FOLDER)))


def test_sale_detail_stream_equals_batch(spark, work):
    write_files(f"{work}/src", split_feed("binlog", "seq", 4))
    PL.start_users_stream(spark, f"{work}/src", f"{work}/users", f"{work}/ucp", PL.AVAILABLE_NOW).awaitTermination()
    PL.start_sale_detail_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp",
                                trigger=PL.AVAILABLE_NOW, max_files_per_trigger=1).awaitTermination()
    batch = orders.sale_detail_index(spark, data_dir(FOLDER))
    same(PL.read_sale_details(spark, f"{work}/t", f"{work}/users"), batch)
    day = batch.agg({"dt": "max"}).first()[0]
    same(PL.read_sale_details(spark, f"{work}/t", f"{work}/users", day), batch.where(batch["dt"] == day))


def test_sale_details_follow_repeated_orders_and_late_profiles(spark, work):
    """Made-up changes: order 1 gets a new date, order 2 comes again an hour later, buyer 9's change arrives last."""
    start = dt.datetime(2026, 3, 5, 2, tzinfo=dt.UTC)

    def entry(seq, seconds, table, **values):
        after = [{"name": k, "value": v} for k, v in values.items()]
        return {"seq": seq, "executed_at": start + dt.timedelta(seconds=seconds), "entry_type": "ROWDATA", "db_name": "shop",
                "table_name": table, "op": "INSERT", "rows": [{"before": [], "after": after}]}

    def order(seq, seconds, order_id, day):
        return entry(seq, seconds, "order_info", id=order_id, user_id="9", create_time=f"2026-03-{day} 10:00:00")

    batches = [
        [order(2, 0, "1", "05"), entry(3, 5, "order_detail", id="11", order_id="1", sku_id="7", order_price="2.50", sku_num="1"),
         order(4, 6, "2", "05"), entry(5, 7, "order_detail", id="12", order_id="2", sku_id="8", order_price="1", sku_num="1")],
        [order(6, 60, "1", "06"), entry(1, -5, "user_info", id="9", gender="F", user_level="2", birthday="1990-01-01")],
        [order(7, 3600, "2", "05")],
    ]
    schema = pq.read_schema(f"{data_dir(FOLDER)}/binlog.parquet")
    write_files(f"{work}/src", [pa.Table.from_pylist(rows, schema=schema) for rows in batches])
    write_files(f"{work}/whole/binlog.parquet", [pa.Table.from_pylist(sum(batches, []), schema=schema)])
    PL.start_sale_detail_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp",
                                trigger=PL.AVAILABLE_NOW, max_files_per_trigger=1).awaitTermination()
    PL.start_users_stream(spark, f"{work}/src", f"{work}/users", f"{work}/ucp", PL.AVAILABLE_NOW).awaitTermination()
    got = PL.read_sale_details(spark, f"{work}/t", f"{work}/users")
    assert [(r.order_detail_id, r.dt, r.user_gender) for r in got.collect()] == [("11", dt.date(2026, 3, 6), "F")]
    same(got, orders.sale_detail_index(spark, f"{work}/whole"))


def test_log_router_keeps_every_delivery(spark, work):
    write_files(f"{work}/src", split_feed("app_log", "log_offset", 3))
    PL.start_log_router(spark, f"{work}/src", f"{work}/out", f"{work}/cp", PL.AVAILABLE_NOW,
                        max_files_per_trigger=1).awaitTermination()
    events = PL.read_topic(spark, f"{work}/out", "event").count()
    startups = PL.read_topic(spark, f"{work}/out", "startup").count()
    archived = spark.read.parquet(f"{work}/out/archive").count()
    rejected = spark.read.parquet(f"{work}/out/quarantine").where("reason = 'malformed_body'").count()
    assert archived == pq.read_metadata(f"{data_dir(FOLDER)}/app_log.parquet").num_rows
    assert events + startups + rejected == archived


def test_first_batch_wins_stream_keeps_each_device_day_once(spark, work):
    write_files(f"{work}/src", split_feed("app_log", "log_offset", 4))
    q = PL.start_first_batch_wins_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW,
                                         max_files_per_trigger=1)
    q.awaitTermination()
    got = PL.read_first_batch_wins(spark, f"{work}/t")
    exact = dau_table_load(spark, data_dir(FOLDER))
    assert got.count() == exact.count()
    assert got.select("log_date", "mid").exceptAll(exact.select("log_date", "mid")).count() == 0


def test_dau_stream_reports_stage_counts(spark, work):
    write_files(f"{work}/src", split_feed("app_log", "log_offset", 2))
    q = PL.start_dau_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW, max_files_per_trigger=1)
    q.awaitTermination()
    read = sum(p["observedMetrics"]["dau_stages"]["read"] for p in q.recentProgress if p.get("observedMetrics"))
    assert read == pq.read_metadata(f"{data_dir(FOLDER)}/app_log.parquet").num_rows


def test_alert_stream_completes_windows_across_batches(spark, work):
    # Ordered by receipt time nothing is late, so a 10-minute watermark drops nothing and windows
    # complete batch by batch instead of all at the end.
    write_files(f"{work}/src", split_feed("app_log", "received_at", 6))
    q = PL.start_alert_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", watermark="10 minutes",
                              trigger=PL.AVAILABLE_NOW, max_files_per_trigger=1)
    q.awaitTermination()
    written_during = PL.read_alert_documents(spark, f"{work}/t").count()
    PL.close_open_windows(spark, f"{work}/src", f"{work}/t", q)
    assert written_during > 0
    same(PL.read_alert_documents(spark, f"{work}/t"), alerts.coupon_alert_index(spark, data_dir(FOLDER)))


def test_one_file_feed_catch_up_equals_batch(spark):
    """The catch-up over a feed given as one file equals the batch tables."""
    folder = data_dir(FOLDER)
    same(jobs.dau_stream(spark, folder), dau_table_load(spark, folder))
    same(jobs.coupon_alert_stream(spark, folder), alerts.coupon_alert_index(spark, folder))


@pytest.mark.parametrize(
    "stream, batch",
    [
        (jobs.dau_stream, dau_table_load),
        (jobs.orders_stream, orders.orders_table_load),
        (jobs.user_dimension_stream, orders.user_dimension_load),
        (jobs.sale_detail_stream, orders.sale_detail_index),
        (jobs.coupon_alert_stream, alerts.coupon_alert_index),
    ],
    ids=["dau", "orders", "users", "sale_details", "alerts"],
)
def test_catch_up_equals_batch_on_odd_rows(spark, stream, batch):
    """Nulls, repeated deliveries and repeated keys give the stream the same table as the batch report."""
    folder = data_dir("odd")
    got = stream(spark, folder)
    same(got, batch(spark, folder).select(*got.columns))


def test_late_claims_count_while_a_window_is_open(spark, work):
    """Made-up claims: three accounts of one device, the third one arriving when its first windows have closed."""
    start = dt.datetime(2026, 3, 5, tzinfo=dt.UTC)
    schema = pq.read_schema(f"{data_dir(FOLDER)}/app_log.parquet")

    def post(offset, second, uid, evid="coupon", mid="d"):
        body = f'{{"type":"event","mid":"{mid}","uid":"{uid}","evid":"{evid}","itemid":7}}'
        return {"log_offset": offset, "received_at": start + dt.timedelta(seconds=second), "logger_host": "h", "body": body}

    batches = [[post(1, 200, "a"), post(2, 202, "b"), post(3, 311, "z", mid="other")], [post(4, 205, "c")], [post(5, 5000, "z", mid="other")]]
    write_files(f"{work}/src", [pa.Table.from_pylist(rows, schema=schema) for rows in batches])
    write_files(f"{work}/whole/app_log.parquet", [pa.Table.from_pylist(sum(batches, []), schema=schema)])
    q = PL.start_alert_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", watermark="60 seconds",
                              trigger=PL.AVAILABLE_NOW, max_files_per_trigger=1)
    q.awaitTermination()
    PL.close_open_windows(spark, f"{work}/src", f"{work}/t", q)
    expected = alerts.coupon_alert_index(spark, f"{work}/whole")
    assert expected.count() == 6
    same(PL.read_alert_documents(spark, f"{work}/t"), expected)


def test_a_buyer_with_many_sales_and_versions(spark):
    sales = spark.range(100_000).select(
        F.col("id").cast("string").alias("order_detail_id"), F.lit("1").alias("user_id"), F.timestamp_seconds("id").alias("profile_at")
    )
    versions = spark.range(1000).select(
        F.lit("1").alias("id"), F.timestamp_seconds(F.col("id") * 100).alias("executed_at"), F.col("id").alias("seq"), F.lit(0).alias("pos"),
        F.lit("M").alias("gender"), F.col("id").cast("string").alias("user_level"), F.lit("1990-01-01").alias("birthday"),
    )
    found = enrich_with_profile(sales, versions)
    assert found.count() == 100_000
    assert found.where(F.col("user_level").cast("int") != F.floor(F.col("order_detail_id").cast("int") / 100)).count() == 0


@pytest.mark.parametrize("start, feed, bulky", [
    (PL.start_orders_stream, "binlog", "rows IS NOT NULL"),
    (PL.start_log_router, "app_log", "body IS NOT NULL"),
    (PL.start_dau_stream, "app_log", "body IS NOT NULL AND NOT malformed AND mid <> ''"),
])
def test_streams_do_not_cache_the_bulk_of_a_feed(spark, work, monkeypatch, start, feed, bulky):
    cached, persist = [], ClassicDataFrame.persist
    monkeypatch.setattr(ClassicDataFrame, "persist", lambda df, *level: cached.append(df.where(bulky).count()) or persist(df, *level))
    start(spark, f"{data_dir('sf0.001')}/{feed}.parquet", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW).awaitTermination()
    assert sum(cached) == 0


def test_dashboard_job_does_not_cache_the_bulk_of_its_feeds(spark, monkeypatch):
    cached, persist = [], ClassicDataFrame.persist
    bulky = "body IS NOT NULL AND NOT malformed AND mid <> ''"
    monkeypatch.setattr(ClassicDataFrame, "persist", lambda df, *level: cached.append(df.where(bulky).count()) or persist(df, *level))
    jobs.realtime_dashboard(spark, data_dir("sf0.001"))
    assert sum(cached) == 0
