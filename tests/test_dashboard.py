"""Dashboard reports against the daily and hourly reports they summarise."""

import datetime as dt

from shoplens.plans import activity, dashboard, orders
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 5)


def test_hourly_order_value_comparison(spark):
    hourly = {(r.create_date, r.create_hour): r.gmv for r in orders.gmv_hourly(spark, data_dir("sf0.01")).collect()}
    got = dashboard.hourly_comparison(spark, data_dir("sf0.01"), DAY, id="gmv").collect()
    labels = {"today": DAY, "yesterday": DAY - dt.timedelta(days=1)}
    assert got
    assert {(labels[r.day], r.hour): r.value for r in got} == {
        k: v for k, v in hourly.items() if k[0] in labels.values()
    }


def test_hourly_maps_sum_to_daily_active_devices(spark):
    maps = {r.day: r.hours for r in dashboard.hourly_comparison_maps(spark, data_dir("sf0.01"), DAY).collect()}
    dau = {r.log_date: r.dau for r in activity.dau_daily(spark, data_dir("sf0.01")).collect()}
    assert sum(maps["today"].values()) == dau[DAY]
    assert sum(maps["yesterday"].values()) == dau[DAY - dt.timedelta(days=1)]


def test_totals_for_a_day_without_data(spark):
    rows = {r.id: r.value for r in dashboard.daily_totals(spark, data_dir("sf0.01"), dt.date(2030, 1, 1)).collect()}
    assert rows == {"dau": 0.0, "new_mid": 0.0, "order_amount": None}
