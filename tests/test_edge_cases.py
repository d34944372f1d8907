"""Hand-worked cases for shares, new devices, late startups across batches and daily documents."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.operators import activity, posts, search
from shoplens.sources.keyed import read_batches, read_day, resolve, write_batch
from shoplens.streaming import pipelines as PL


def test_age_bands_round_each_share(spark):
    facet = spark.createDataFrame([("19", 1), ("20", 1), ("29", 1), ("30", 1)], "value string, hits long")
    got = [(r.ord, r.name, r.share) for r in search.age_shares(facet).orderBy("ord").collect()]
    assert got == [(1, "20岁以下", 25.0), (2, "20岁到30岁", 50.0), (3, "30岁及30岁以上", 25.0)]


def test_gender_share_is_m_against_every_other_value(spark):
    facet = spark.createDataFrame([("M", 1), ("F", 20), ("X", 11)], "value string, hits long")
    got = [r.share for r in search.gender_shares(facet).orderBy("ord").collect()]
    assert got[0] == 3.12 and abs(got[1] - 96.88) < 1e-9


def test_terms_facet_avg(spark):
    hits = spark.createDataFrame([("M", 30), ("M", 41), ("F", None), (None, 50)], "gender string, age int")
    got = {r.key: (r.n, r.avg_age) for r in search.terms_facet_avg(hits, "gender", "age").collect()}
    assert got == {"M": (2, 35.5), "F": (1, None)}


def _log(spark, rows):
    """Made-up startups: (offset, received_at, mid)."""
    return spark.createDataFrame(
        [(o, t, "h", f'{{"type":"startup","mid":"{m}","uid":"{o}"}}') for o, t, m in rows],
        "log_offset long, received_at timestamp, logger_host string, body string",
    )


def test_device_is_new_on_its_first_day_only(spark):
    day = dt.datetime(2026, 3, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(1, day, "m"), (2, day + dt.timedelta(days=2), "m"), (3, day + dt.timedelta(days=2), "n")]
    days = activity.first_launch(posts.decode_posts(_log(spark, rows)))
    got = {r.log_date: (r.new_devices, r.dau) for r in activity.new_devices_daily(days).collect()}
    assert got == {dt.date(2026, 3, 1): (1, 1), dt.date(2026, 3, 3): (1, 2)}


def test_earlier_startup_in_a_later_batch_wins(spark):
    work = tempfile.mkdtemp(prefix="shoplens-late-")
    os.makedirs(f"{work}/src")
    ten = dt.datetime(2026, 3, 1, 2, tzinfo=dt.timezone.utc)
    for i, (offset, when) in enumerate([(1, ten), (2, ten - dt.timedelta(hours=1))]):
        table = pa.table({
            "log_offset": pa.array([offset], pa.int64()),
            "received_at": pa.array([when], pa.timestamp("us", tz="UTC")),
            "logger_host": ["h"],
            "body": ['{"type":"startup","mid":"m"}'],
        })
        path = f"{work}/src/part-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    PL.start_dau_stream(spark, f"{work}/src", f"{work}/t", f"{work}/cp", PL.AVAILABLE_NOW,
                        max_files_per_trigger=1).awaitTermination()
    rows = PL.read_dau_table(spark, f"{work}/t").collect()
    assert [(r.mid, r.log_hour) for r in rows] == [("m", "09")]


def test_daily_documents_keep_the_latest_per_day_and_id(spark):
    work = tempfile.mkdtemp(prefix="shoplens-docs-")
    schema = "doc_id string, v long, dt date"
    first = spark.createDataFrame([("a", 1, dt.date(2026, 3, 1)), ("a", 1, dt.date(2026, 3, 2))], schema)
    second = spark.createDataFrame([("a", 2, dt.date(2026, 3, 1))], schema)
    write_batch(first, f"{work}/t", 0, ["dt"])
    write_batch(second, f"{work}/t", 1, ["dt"])
    write_batch(second, f"{work}/t", 1, ["dt"])
    rows = resolve(read_batches(spark, f"{work}/t", first.schema), ["dt", "doc_id"], ["batch_id"])
    assert sorted((r.dt, r.v) for r in rows.collect()) == [(dt.date(2026, 3, 1), 2), (dt.date(2026, 3, 2), 1)]
    assert [r.v for r in read_day(rows, dt.date(2026, 3, 2)).collect()] == [1]


def test_active_accounts_keeps_days_without_ids_and_counts_shared_devices(spark):
    """Made-up posts: a day whose only post has no ids, and a device shared by three accounts."""
    rows = [
        (1, dt.datetime(2026, 3, 1, 2, 0), '{"type":"event","mid":"","evid":"coupon"}'),
        (2, dt.datetime(2026, 3, 2, 2, 0), '{"type":"event","mid":"d1","uid":"a"}'),
        (3, dt.datetime(2026, 3, 2, 2, 1), '{"type":"event","mid":"d1","uid":"b"}'),
        (4, dt.datetime(2026, 3, 2, 2, 2), '{"type":"event","mid":"d1","uid":"c"}'),
        (5, dt.datetime(2026, 3, 2, 2, 3), '{"type":"event","mid":"d1","uid":"a"}'),
        (6, dt.datetime(2026, 3, 2, 2, 4), '{"type":"startup","mid":"d2","uid":"a"}'),
        (7, dt.datetime(2026, 3, 2, 2, 5), '{"type":"event","mid":"d3"}'),
        (8, dt.datetime(2026, 3, 2, 2, 6), '{"type":"event","uid":"z"}'),
        (9, dt.datetime(2026, 3, 2, 2, 7), "not json"),
    ]
    log = spark.createDataFrame(
        [(o, t, "h", b) for o, t, b in rows], "log_offset long, received_at timestamp, logger_host string, body string"
    )
    got = {r.log_date: (r.accounts, r.devices, r.shared_devices)
           for r in activity.active_accounts_daily(posts.decode_posts(log)).collect()}
    assert got == {dt.date(2026, 3, 1): (0, 0, 0), dt.date(2026, 3, 2): (4, 3, 1)}
