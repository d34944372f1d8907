"""Order value: daily, hourly, per province, the late-arrival report, and payments against orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.defaults import LATE_ORDER_DELAY_SECONDS, LOCAL_UTC_OFFSET_HOURS
from shoplens.functions.text import to_amount
from shoplens.functions.times import local_datetime_epoch_seconds
from shoplens.operators.changes import image_value
from shoplens.operators.posts import non_empty


def _gmv():
    # Sum decimals exactly, then report as double; NULL when every amount is NULL.
    return F.sum("total_amount").cast("double").alias("gmv")


def gmv_daily(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date").agg(_gmv(), F.count(F.lit(1)).alias("orders"))


def gmv_hourly(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date", "create_hour").agg(_gmv(), F.count(F.lit(1)).alias("orders"))


def gmv_by_province_daily(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date", "province_id").agg(
        _gmv(), F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers")
    )


def late_order_report(
    orders: DataFrame,
    delay_seconds: int = LATE_ORDER_DELAY_SECONDS,
    offset_hours: int = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Per creation hour: orders, those committed more than ``delay_seconds`` after creation, their value and the largest lag.

    The lag is the commit time minus ``create_time`` read at the local UTC
    offset, in whole seconds.
    """
    lag = F.unix_seconds("executed_at") - local_datetime_epoch_seconds(F.col("create_local"), offset_hours)
    late = F.col("lag_s") > F.lit(delay_seconds)
    return (
        orders.withColumn("lag_s", lag)
        .groupBy("create_date", "create_hour")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(late).alias("late_orders"),
            F.sum(F.when(late, F.col("total_amount"))).cast("double").alias("late_gmv"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with the sum of its payments, and payments whose order does not exist.

    Both are current rows of their tables (``id, image``).  ``outcome`` is ``no_order``,
    ``unpaid``, ``settled`` if the payments add up to the order's amount, or ``differs``.
    """
    amount = to_amount(image_value(F.col("image"), "total_amount"))
    owed = orders.select(
        F.col("id").alias("order_id"), image_value(F.col("image"), "order_status").alias("order_status"),
        amount.alias("order_amount"), F.lit(True).alias("ordered"),
    )
    paid = (
        payments.select(image_value(F.col("image"), "order_id").alias("order_id"), amount.alias("amount"))
        .where(non_empty(F.col("order_id")))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("paid_amount"))
    )
    outcome = (
        F.when(F.col("ordered").isNull(), F.lit("no_order"))
        .when(F.col("payments").isNull(), F.lit("unpaid"))
        .when(F.col("paid_amount") == F.col("order_amount"), F.lit("settled"))
        .otherwise(F.lit("differs"))
    )
    return owed.join(paid, "order_id", "full_outer").select(
        "order_id", "order_status", "order_amount", F.coalesce("payments", F.lit(0)).alias("payments"), "paid_amount", outcome.alias("outcome")
    )
