"""Properties every run must keep: hours sum to days, new never exceeds active, order does not matter."""

from pyspark.sql import functions as F

from shoplens.operators import activity, changes, revenue
from shoplens.operators.posts import decode_posts
from shoplens.plans import activity as activity_plans
from shoplens.plans import orders as order_plans
from shoplens.sources.tables import read_app_log, read_binlog
from tests.conftest import data_dir


def test_hours_sum_to_their_day(spark):
    d = data_dir("sf0.01")
    daily = {r.log_date: r.dau for r in activity_plans.dau_daily(spark, d).collect()}
    hourly = activity_plans.dau_hourly(spark, d).groupBy("log_date").agg(F.sum("devices").alias("n")).collect()
    assert {r.log_date: r.n for r in hourly} == daily
    gmv = {r.create_date: (r.gmv, r.orders) for r in order_plans.gmv_daily(spark, d).collect()}
    by_hour = order_plans.gmv_hourly(spark, d).groupBy("create_date").agg(F.sum("gmv"), F.sum("orders")).collect()
    for r in by_hour:
        assert abs(r[1] - gmv[r.create_date][0]) < 1e-6 and r[2] == gmv[r.create_date][1]


def test_new_devices_never_exceed_active(spark):
    rows = activity_plans.new_devices_daily(spark, data_dir("sf0.01")).collect()
    assert rows and all(0 <= r.new_devices <= r.dau for r in rows)
    assert sum(r.new_devices for r in rows) == activity_plans.device_first_seen(spark, data_dir("sf0.01")).count()


def test_input_order_does_not_matter(spark):
    log = read_app_log(spark, data_dir("odd"))
    shuffled = log.orderBy(F.rand(7)).repartition(5)
    a = activity.first_launch(decode_posts(log))
    b = activity.first_launch(decode_posts(shuffled))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    binlog = read_binlog(spark, data_dir("odd"))
    reversed_log = binlog.orderBy(F.desc("seq")).repartition(3)
    x = revenue.gmv_hourly(changes.orders_table(binlog))
    y = revenue.gmv_hourly(changes.orders_table(reversed_log))
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
