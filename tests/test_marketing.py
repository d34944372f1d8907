"""Attribution, visitors and segments on small rows made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import attribution, segments
from shoplens.plans import marketing
from tests.conftest import data_dir

DAY_S = 86_400


def test_the_latest_launch_within_the_limit_is_credited(spark):
    placed = dt.datetime(2026, 3, 10, 12)
    noon = int((placed - dt.timedelta(hours=8)).replace(tzinfo=dt.timezone.utc).timestamp())
    launches = [
        ("exact", 1, noon - 7 * DAY_S, "a"), ("late", 2, noon - 7 * DAY_S - 1, "a"), ("tie", 4, noon, "b"), ("tie", 3, noon, "c"),
        ("next", 5, noon + 1, "a"), ("bare", 6, noon - 5, None), ("bare", 7, noon - 9, "a"), ("", 8, noon, "a"), (None, 9, noon, "a"),
    ]
    table = spark.createDataFrame([(u, n, s * 1000, c, "1", "m") for u, n, s, c in launches], "uid string, log_offset long, ts long, ch string, vs string, mid string")
    buyers = ["exact", "late", "tie", "next", "bare", "", None, None]
    rows = [(str(i), u, placed.date(), placed, Decimal(1)) for i, u in enumerate(buyers)]
    bought = spark.createDataFrame(rows, "id string, user_id string, create_date date, create_local timestamp_ntz, total_amount decimal(18,2)")
    found = {r.order_id: (r.ch, r.mid, r.wait_s) for r in attribution.attribute_orders(table, bought).collect()}
    none = (None, None, None)
    wanted = [("a", "m", 7 * DAY_S), none, ("c", "m", 0), none, (None, "m", 5), none, none, none]
    assert found == {str(i): w for i, w in enumerate(wanted)}


def test_channel_earnings_are_stored_per_day(spark, tmp_path):
    path = str(tmp_path / "earnings")
    found = marketing.order_attribution(spark, data_dir("sf0.01"), path=path)
    stored = spark.read.parquet(path)
    assert stored.agg(F.sum("orders")).first()[0] == found.count() > 0
    assert stored.count() == found.select("create_date", "ch").distinct().count()


def test_scores_equal_their_definition(spark):
    rng = random.Random(1)
    for n in (0, 1, 3, 400):
        values = [int(rng.paretovariate(1)) for _ in range(n)]
        table = spark.createDataFrame([(v,) for v in values], "value long")
        scored = table.select("value", segments.score(table, F.col("value")).alias("score")).collect()
        assert all(r.score == 1 + 5 * sum(v < r.value for v in values) // n for r in scored) and len(scored) == n
