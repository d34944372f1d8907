"""App-post decoding, routing and de-duplication on made-up posts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplens.operators import activity, posts, quality
from shoplens.sources.tables import APP_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 1, 2, 0, 0, tzinfo=dt.timezone.utc)


def log(spark, bodies):
    """Made-up app posts: (offset, seconds after T0, host, body)."""
    rows = [(o, T0 + dt.timedelta(seconds=s), h, b) for o, s, h, b in bodies]
    return spark.createDataFrame(rows, APP_LOG_SCHEMA)


def test_routing_stamps_and_keeps_unknown_fields(spark):
    bodies = [
        (1, 0, "a", '{"type":"startup","mid":"m1","ts":5,"sdk":"x"}'),
        (2, 1, "a", '{"mid":"m1","evid":"coupon","pgid":3}'),
        (3, 2, "a", '{"type":"Startup","mid":"m2"}'),
        (4, 3, "a", '{"t'),
        (5, 4, "a", ""),
    ]
    out = {r.log_offset: r for r in posts.route_posts(posts.decode_posts(log(spark, bodies), keep_body=True)).collect()}
    assert out[1].topic == "startup" and not out[1].malformed
    v = json.loads(out[1].value)
    assert v == {"type": "startup", "mid": "m1", "ts": int(T0.timestamp() * 1000), "sdk": "x"}
    assert out[2].topic == "event" and json.loads(out[2].value)["pgid"] == 3
    assert out[3].topic == "event"
    assert out[4].malformed and out[4].topic is None and out[4].value is None
    assert out[5].malformed
    assert all(r.log_date == dt.date(2026, 3, 1) for r in out.values())


def test_numbers_are_read_as_their_digits(spark):
    rows = posts.event_records(
        posts.decode_posts(log(spark, [(1, 0, "a", '{"type":"event","mid":"m","uid":42,"pgid":34,"itemid":7}')]))
    ).collect()
    assert (rows[0].uid, rows[0].pgid, rows[0].itemid) == ("42", "34", "7")


def test_first_launch_keeps_earliest_and_breaks_ties_by_offset(spark):
    bodies = [
        (10, 60, "a", '{"type":"startup","mid":"m","uid":"late"}'),
        (11, 0, "a", '{"type":"startup","mid":"m","uid":"first"}'),
        (12, 0, "b", '{"type":"startup","mid":"m","uid":"tie"}'),
        (13, 0, "a", '{"type":"startup","mid":"","uid":"empty"}'),
        (14, 0, "a", '{"type":"startup","uid":"none"}'),
        (15, 0, "a", '{"type":"startup","mid":"M","uid":"case"}'),
    ]
    rows = activity.first_launch(posts.decode_posts(log(spark, bodies))).collect()
    got = {r.mid: r.uid for r in rows}
    assert got == {"m": "first", "M": "case"}
    assert rows[0].log_hour == "10"


def test_dedup_keeps_first_delivery(spark):
    body = '{"type":"event","mid":"m"}'
    bodies = [(1, 0, "a", body), (7, 0, "a", body), (3, 0, "b", body), (4, 5, "a", body)]
    rows = sorted(posts.dedup_deliveries(log(spark, bodies)).collect())
    assert [(r.log_offset, r.copies) for r in rows] == [(1, 2), (3, 1), (4, 1)]


def test_stage_counts_and_rejects(spark):
    bodies = [
        (1, 0, "a", '{"type":"startup","mid":"m"}'),
        (2, 0, "a", '{"type":"startup","mid":"m"}'),
        (3, 0, "a", '{"type":"startup"}'),
        (4, 0, "a", "{bad"),
        (5, 0, "a", '{"type":"event","mid":"m"}'),
    ]
    decoded = posts.decode_posts(log(spark, bodies), keep_body=True)
    stages = {r.stage: r.rows for r in quality.stage_counts(decoded).collect()}
    assert stages == {"read": 5, "parsed": 4, "startups": 2, "device_days": 1}
    reasons = sorted((r.reason, r.record_key) for r in quality.rejected_posts(decoded).collect())
    assert reasons == [("malformed_body", "4"), ("missing_mid", "3")]
    assert F is not None
