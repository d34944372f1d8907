"""The dashboard served from stored daily tables, which two streams keep current.

``start_dau_stream`` stores the device-days; the stream here stores the orders by
the day they were placed.  Reports read those tables only, and of the orders only
the days that they ask for.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import changes as C
from shoplens.sources.keyed import read_batches, resolve, write_batch
from shoplens.streaming.pipelines import DAU_TABLE_SCHEMA, start_batches
from shoplens.streaming.sources import read_stream

DAILY_ORDER_SCHEMA = (
    T.StructType()
    .add("id", T.StringType())
    .add("total_amount", T.DecimalType(18, 2))
    .add("create_hour", T.IntegerType())
    .add("seq", T.LongType())
    .add("pos", T.IntegerType())
    .add("placed", T.BooleanType())
    .add("create_date", T.DateType())
)
LAST_HOUR = 23


def start_daily_orders(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str, trigger: str = "10 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the orders by the day they were placed.

    An order may be inserted again with another creation time.  Spark's state holds
    each order's latest insert and all days it ever had; days that it has left get a
    row that takes it back, so every day can be read without the others.
    """
    images = C.decode_orders(C.order_images(read_stream(spark, source, "binlog", max_files_per_trigger)))
    latest = F.struct("total_amount", F.col("create_hour").cast("int").alias("create_hour"), "seq", "pos", "create_date")
    orders = images.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(latest, F.struct("seq", "pos")).alias("latest"), F.collect_set("create_date").alias("days")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "latest", F.explode("days").alias("day")).select(
            "id", "latest.*", F.col("day").eqNullSafe(F.col("latest.create_date")).alias("placed"), "day"
        )
        rows = rows.withColumn("create_date", F.col("day")).select(*DAILY_ORDER_SCHEMA.fieldNames())
        write_batch(rows, table, batch_id, ["create_date"])

    return start_batches(orders, handle, checkpoint, trigger, "daily_orders", mode="update")


def read_daily_orders(spark: SparkSession, table: str, days: Sequence | None = None) -> DataFrame:
    """Orders of the given days, or of all; other days' folders are not read."""
    rows = read_batches(spark, table, DAILY_ORDER_SCHEMA).drop("batch_id")
    if days is not None:
        rows = rows.where(F.col("create_date").isin([F.lit(d).cast("date") for d in days]))
    return resolve(rows, ["create_date", "id"], ["seq", "pos"]).where("placed")


def read_first_hours(spark: SparkSession, table: str, until=None) -> DataFrame:
    """``(log_date, mid, hour)``: the stored device-days up to a day, with the hour of the first startup."""
    rows = read_batches(spark, table, DAU_TABLE_SCHEMA)
    if until is not None:
        rows = rows.where(F.col("log_date") <= F.lit(until).cast("date"))
    first = F.min_by("log_hour", F.struct("ts", "log_offset")).cast("int").alias("hour")
    return rows.groupBy("log_date", "mid").agg(first)


def running_totals(device_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Active and new devices and order value up to each hour of each day, with those of the day before.

    ``device_days`` are ``(log_date, mid, hour)`` and ``orders`` have
    ``create_date``, ``create_hour`` and ``total_amount``.  A day with either has
    24 rows.  Order value is NULL until the day has an amount.
    """
    first_day = F.min("log_date").over(Window.partitionBy("mid"))
    devices = device_days.withColumn("first_day", first_day).groupBy(F.col("log_date").alias("day"), "hour").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("log_date") == F.col("first_day")).alias("new")
    )
    values = orders.groupBy(F.col("create_date").alias("day"), F.col("create_hour").cast("int").alias("hour")).agg(
        F.sum("total_amount").alias("value")
    )
    found = devices.unionByName(values, allowMissingColumns=True)
    hours = found.select("day").distinct().select("day", F.explode(F.sequence(F.lit(0), F.lit(LAST_HOUR))).alias("hour"))
    by_hour = found.unionByName(hours, allowMissingColumns=True).groupBy("day", "hour").agg(*[F.sum(c).alias(c) for c in ("devices", "new", "value")])
    so_far = Window.partitionBy("day").orderBy("hour")
    totals = by_hour.select(
        "day",
        "hour",
        F.coalesce(F.sum("devices").over(so_far), F.lit(0)).alias("active_devices"),
        F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("new_devices"),
        F.sum("value").over(so_far).cast("double").alias("gmv"),
    )
    # One row per day and hour is left by now.
    days = Window.partitionBy("hour").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    return totals.select(
        "*",
        F.coalesce(F.when(follows, F.lag("active_devices").over(days)), F.lit(0)).alias("active_devices_prev"),
        F.when(follows, F.lag("gmv").over(days)).alias("gmv_prev"),
    )


def read_dashboard(spark: SparkSession, dau_table: str, orders_table: str, day=None) -> DataFrame:
    """The dashboard of one ``day`` (a ``datetime.date``), or of all days, from the stored tables."""
    if day is None:
        return running_totals(read_first_hours(spark, dau_table), read_daily_orders(spark, orders_table))
    days = [day - dt.timedelta(days=1), day]
    totals = running_totals(read_first_hours(spark, dau_table, until=day), read_daily_orders(spark, orders_table, days))
    return totals.where(F.col("day") == F.lit(day).cast("date"))
