"""Data quality: rejected records, per-stage counts and change-feed volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import truncate_to_hour
from shoplens.operators.changes import BAD_CREATE_TIME, decode_orders, order_images
from shoplens.operators.posts import non_empty

APP_LOG_SOURCE = "app_log"
BINLOG_SOURCE = "binlog"
MALFORMED_BODY = "malformed_body"
MISSING_MID = "missing_mid"
BAD_AMOUNT = "bad_amount"


def rejected_posts(posts_with_body: DataFrame) -> DataFrame:
    """App posts a job rejects, one row per (record, reason): ``source, reason, record_key, payload``."""
    is_startup = ~F.col("malformed") & F.coalesce(F.col("is_startup"), F.lit(False))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("malformed"), F.lit(MALFORMED_BODY)),
            F.when(is_startup & ~non_empty(F.col("mid")), F.lit(MISSING_MID)),
        )
    )
    return posts_with_body.select(
        F.lit(APP_LOG_SOURCE).alias("source"),
        F.explode(reasons).alias("reason"),
        F.col("log_offset").cast("string").alias("record_key"),
        F.col("body").alias("payload"),
    )


def rejected_orders(binlog: DataFrame) -> DataFrame:
    """Order insert images with an unreadable ``create_time`` or amount, once per (seq, pos)."""
    orders = decode_orders(order_images(binlog, distinct=True))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("create_local").isNull(), F.lit(BAD_CREATE_TIME)),
            F.when(F.col("total_amount").isNull(), F.lit(BAD_AMOUNT)),
        )
    )
    return orders.select(
        F.lit(BINLOG_SOURCE).alias("source"),
        F.explode(reasons).alias("reason"),
        F.concat_ws(":", F.col("seq").cast("string"), F.col("pos").cast("string")).alias("record_key"),
        F.to_json(F.struct("id", "create_time", F.col("raw_total_amount").alias("total_amount"))).alias("payload"),
    )


def bad_record_report(rejected: DataFrame) -> DataFrame:
    """Rejected records counted by source and reason."""
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("records"))


def stage_counts(posts: DataFrame) -> DataFrame:
    """Rows read, rows parsed, startups with a device, and device-days, from one pass over the log."""
    ok_startup = ~F.col("malformed") & F.coalesce(F.col("is_startup"), F.lit(False)) & non_empty(F.col("mid"))
    agg = posts.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(~F.col("malformed")).alias("parsed"),
        F.count_if(ok_startup).alias("startups"),
        F.count_distinct(F.when(ok_startup, F.struct("log_date", "mid"))).alias("device_days"),
    )
    stages = ["read", "parsed", "startups", "device_days"]
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages])
    return agg.select(F.inline(rows))


def change_volume_hourly(binlog: DataFrame) -> DataFrame:
    """Change entries and changed rows per UTC hour, database, table and operation, each ``seq`` once."""
    per_entry = binlog.groupBy("seq").agg(
        F.first("executed_at").alias("executed_at"),
        F.first("db_name").alias("db_name"),
        F.first("table_name").alias("table_name"),
        F.first("op").alias("op"),
        F.first(F.coalesce(F.size("rows"), F.lit(0))).alias("n_rows"),
    )
    return per_entry.groupBy(truncate_to_hour(F.col("executed_at")).alias("hour"), "db_name", "table_name", "op").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("n_rows").cast("bigint").alias("changed_rows")
    )
