"""Bodies, ages and ranks that a lenient reader would get wrong.  All inputs are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.operators import documents, posts
from shoplens.operators.ranking import global_rank

NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "body, valid",
    [
        ('{"type":"startup"}', True),
        (' {"type":"startup","x":{"y":[1]}} ', True),
        ('{"type":"event","type":"startup"}', True),
        ("{}", True),
        ('{"type":"startup"} trailing', False),
        ('{"type":"startup"}}', False),
        ('{"type":"startup"},{"type":"event"}', False),
        ('{"type":"startup"}]', False),
        ('{"type":"startup"}] x', False),
        ('{"type":"startup"},{"type":"1"}]', False),
        ("{'type':'startup'}", False),
        ('{"type":NaN}', False),
        ("[1]", False),
        ("null", False),
        ("", False),
    ],
)
def test_only_whole_json_objects_are_valid(spark, body, valid):
    log = spark.createDataFrame([(1, NOW, "h", body)], "log_offset long, received_at timestamp, logger_host string, body string")
    row = posts.route_posts(posts.decode_posts(log, keep_body=True)).first()
    assert row.malformed is not valid
    assert (row.topic is not None, row.value is not None) == (valid, valid)
    if valid:
        assert json.loads(row.value)["ts"] == int(NOW.timestamp() * 1000)


def test_staff_ages_and_balances(spark):
    docs = [{"age": "99999999999"}, {"age": "NaN", "balance": "NaN"}, {"age": 30.5, "balance": " 2 "}, {"age": "x"}]
    live = spark.createDataFrame([("staff", str(i), json.dumps(d)) for i, d in enumerate(docs)], "index_name string, doc_id string, doc string")
    fields = documents.staff_fields(live).orderBy("doc_id")
    assert [r.age for r in fields.collect()] == [99999999999.0, None, 30.5, None]
    assert [r.balance for r in fields.collect()] == [None, None, 2.0, None]


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = global_rank(spark.range(5000).withColumn("v", F.hash("id")), [F.asc("v"), F.asc("id")], partitions=7)
        assert sorted(r["rank"] for r in rows.collect()) == list(range(1, 5001))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
