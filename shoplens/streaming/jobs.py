"""The streaming pipelines run over a data folder's feeds until caught up.

Each job starts its pipeline with an ``available_now`` trigger, so it
processes everything the feed holds and stops, then returns the resolved
table.  Output and checkpoints go to a fresh folder under the session's
checkpoint root.  Run continuously, the same ``start_*`` calls take a
processing-time trigger instead.
"""

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.checkpoints import work_path
from shoplens.streaming import dashboard, replica
from shoplens.streaming import pipelines as PL
from shoplens.streaming.sources import feed_path


def _run(query) -> None:
    query.awaitTermination()


def dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily active device table as kept current from the live app log."""
    root = work_path(spark, "dau_stream")
    _run(PL.start_dau_stream(spark, feed_path(data_dir, "app_log"), f"{root}/table", f"{root}/checkpoint",
                             trigger=PL.AVAILABLE_NOW))
    return PL.read_dau_table(spark, f"{root}/table")


def orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table as kept current from the live change log."""
    root = work_path(spark, "orders_stream")
    _run(PL.start_orders_stream(spark, feed_path(data_dir, "binlog"), f"{root}/table", f"{root}/checkpoint",
                                trigger=PL.AVAILABLE_NOW))
    return PL.read_orders_table(spark, f"{root}/table").select(
        "id", "user_id", "total_amount", "consignee_tel", "create_date", "create_hour"
    )


def user_dimension_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension as kept current from the live change log."""
    root = work_path(spark, "user_dimension_stream")
    _run(PL.start_users_stream(spark, feed_path(data_dir, "binlog"), f"{root}/table", f"{root}/checkpoint",
                               trigger=PL.AVAILABLE_NOW))
    return PL.read_user_dimension(spark, f"{root}/table")


def coupon_alert_stream(spark: SparkSession, data_dir: str, watermark: str = "10 minutes") -> DataFrame:
    """Coupon-abuse alert documents raised continuously with event-time windows."""
    root = work_path(spark, "coupon_alert_stream")
    source = feed_path(data_dir, "app_log")
    query = PL.start_alert_stream(spark, source, f"{root}/table", f"{root}/checkpoint", watermark=watermark,
                                  trigger=PL.AVAILABLE_NOW)
    _run(query)
    PL.close_open_windows(spark, source, f"{root}/table", query)
    return PL.read_alert_documents(spark, f"{root}/table")


def sale_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-detail documents from live orders and lines joined within 300 s in either arrival order."""
    root = work_path(spark, "sale_detail_stream")
    source = feed_path(data_dir, "binlog")
    _run(PL.start_users_stream(spark, source, f"{root}/users", f"{root}/users_checkpoint", trigger=PL.AVAILABLE_NOW))
    _run(PL.start_sale_detail_stream(spark, source, f"{root}/table", f"{root}/checkpoint", trigger=PL.AVAILABLE_NOW))
    return PL.read_sale_details(spark, f"{root}/table", f"{root}/users").select(
        "order_detail_id", "order_id", "user_id", "user_gender", "user_age", "user_known", "dt"
    )


def app_log_router_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes the live app log into topic, archive and quarantine folders and returns the stamped event topic."""
    root = work_path(spark, "log_router")
    _run(PL.start_log_router(spark, feed_path(data_dir, "app_log"), f"{root}/out", f"{root}/checkpoint",
                             trigger=PL.AVAILABLE_NOW))
    return PL.read_topic(spark, f"{root}/out", "event")


def first_batch_wins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device-day table a job keeps when each micro-batch trusts only itself (first batch wins)."""
    root = work_path(spark, "first_batch_wins_stream")
    _run(PL.start_first_batch_wins_stream(spark, feed_path(data_dir, "app_log"), f"{root}/table", f"{root}/checkpoint",
                                          trigger=PL.AVAILABLE_NOW))
    return PL.read_first_batch_wins(spark, f"{root}/table")


def realtime_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour's running totals against the day before, from tables that two streams keep current."""
    root = work_path(spark, "realtime_dashboard")
    _run(PL.start_dau_stream(spark, feed_path(data_dir, "app_log"), f"{root}/dau", f"{root}/dau_checkpoint",
                             trigger=PL.AVAILABLE_NOW))
    _run(dashboard.start_daily_orders(spark, feed_path(data_dir, "binlog"), f"{root}/orders", f"{root}/orders_checkpoint",
                                      trigger=PL.AVAILABLE_NOW))
    return dashboard.read_dashboard(spark, f"{root}/dau", f"{root}/orders")


def shop_table_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rows of every table of the shop database, from a copy that the change log keeps current."""
    root = work_path(spark, "shop_table_mirror")
    _run(replica.start_table_mirror(spark, feed_path(data_dir, "binlog"), f"{root}/mirror", f"{root}/checkpoint",
                                    trigger=PL.AVAILABLE_NOW))
    return replica.read_mirror(spark, f"{root}/mirror")
