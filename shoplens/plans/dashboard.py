"""The realtime dashboard: daily totals, hour-by-hour comparison and buyers who also launched the app."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.defaults import LOCAL_UTC_OFFSET_HOURS, REPORT_DATE
from shoplens.functions.times import hour_map
from shoplens.operators import activity as A
from shoplens.operators import changes as C
from shoplens.operators.posts import decode_posts, non_empty, startups
from shoplens.plans.sql import IMAGES, POSTS
from shoplens.sources.tables import read_app_log, read_binlog

# Dashboard rows: (ord, id, display name).
TOTAL_ROWS = [(1, "dau", "新增日活"), (2, "new_mid", "新增设备"), (3, "order_amount", "新增交易额")]
TODAY, YESTERDAY = "today", "yesterday"


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _local_day_start(d: dt.date, offset_hours: int) -> dt.datetime:
    """The UTC instant at which local day ``d`` begins."""
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) - dt.timedelta(hours=offset_hours)


def _startups_before(spark: SparkSession, data_dir: str, end: dt.date, offset_hours: int) -> DataFrame:
    """Valid startups with a device id received before the end of local day ``end``.

    The receipt-time bound is a plain comparison on ``received_at``, which
    reaches the Parquet scan as a pushed filter and skips row groups.
    """
    log = read_app_log(spark, data_dir).where(
        F.col("received_at") < F.lit(_local_day_start(end + dt.timedelta(days=1), offset_hours))
    )
    return startups(decode_posts(log, offset_hours)).where(non_empty(F.col("mid")))


def daily_totals(spark: SparkSession, data_dir: str, date=REPORT_DATE,
                 offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Three rows for one date: active devices, new devices and order amount.

    New devices are the day's devices with no startup on any earlier day;
    the order amount is NULL when no order was placed that day.
    """
    d = _as_date(date)
    day = F.lit(d).cast("date")
    s = _startups_before(spark, data_dir, d, offset_hours)
    per_device = s.groupBy("mid").agg(
        F.bool_or(F.col("log_date") == day).alias("today"), F.min("log_date").alias("first")
    )
    devices = per_device.agg(
        F.count_if("today").cast("double").alias("dau"),
        F.count_if(F.col("today") & (F.col("first") == day)).cast("double").alias("new_mid"),
    )
    amount = C.orders_table(read_binlog(spark, data_dir)).where(F.col("create_date") == day).agg(
        F.sum("total_amount").cast("double").alias("order_amount")
    )
    def rows(frame: DataFrame, wanted: list) -> DataFrame:
        structs = [
            F.struct(F.lit(o).alias("ord"), F.lit(i).alias("id"), F.lit(n).alias("name"), F.col(i).alias("value"))
            for o, i, n in wanted
        ]
        return frame.select(F.inline(F.array(*structs)))

    return rows(devices, TOTAL_ROWS[:2]).unionByName(rows(amount, TOTAL_ROWS[2:]))


DAILY_TOTALS_SQL = f"""
WITH {POSTS}, {IMAGES},
f AS (SELECT mid, min(log_date) AS d FROM dd GROUP BY mid)
SELECT 1 AS ord, 'dau' AS id, '新增日活' AS name, CAST((SELECT count(*) FROM dd WHERE log_date = DATE '2026-03-05') AS DOUBLE) AS value
UNION ALL SELECT 2, 'new_mid', '新增设备', CAST((SELECT count(*) FROM f WHERE d = DATE '2026-03-05') AS DOUBLE)
UNION ALL SELECT 3, 'order_amount', '新增交易额',
  (SELECT CAST(sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) FROM orders WHERE CAST(create_local AS DATE) = DATE '2026-03-05')
"""


def hourly_comparison(spark: SparkSession, data_dir: str, date=REPORT_DATE, id: str = "dau",
                      offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Hourly values for a date and the day before.

    ``id == "dau"`` counts devices by the hour of their first startup of the
    day; any other id sums order amounts by creation hour.  Both days come
    from one scan and one aggregate.
    """
    d = _as_date(date)
    today, yesterday = F.lit(d).cast("date"), F.lit(d - dt.timedelta(days=1)).cast("date")
    if id == "dau":
        log = read_app_log(spark, data_dir).where(
            (F.col("received_at") >= F.lit(_local_day_start(d - dt.timedelta(days=1), offset_hours)))
            & (F.col("received_at") < F.lit(_local_day_start(d + dt.timedelta(days=1), offset_hours)))
        )
        days = A.first_launch(decode_posts(log, offset_hours))
        per_hour = days.where(F.col("log_date").isin(today, yesterday)).groupBy("log_date", "log_hour").agg(
            F.count(F.lit(1)).cast("double").alias("value")
        )
        per_hour = per_hour.withColumnRenamed("log_date", "d").withColumnRenamed("log_hour", "hour")
    else:
        orders = C.orders_table(read_binlog(spark, data_dir))
        per_hour = (
            orders.where(F.col("create_date").isin(today, yesterday))
            .groupBy(F.col("create_date").alias("d"), F.col("create_hour").alias("hour"))
            .agg(F.sum("total_amount").cast("double").alias("value"))
        )
    label = F.when(F.col("d") == today, F.lit(TODAY)).otherwise(F.lit(YESTERDAY))
    return per_hour.select(label.alias("day"), "hour", "value")


def hourly_comparison_maps(spark: SparkSession, data_dir: str, date=REPORT_DATE, id: str = "dau",
                           offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """The hourly comparison as one row per day with its hours folded into a map (``day``, ``hours``)."""
    rows = hourly_comparison(spark, data_dir, date, id, offset_hours)
    return rows.groupBy("day").agg(hour_map("hour", "value").alias("hours"))


HOURLY_COMPARISON_SQL = f"""
WITH {POSTS}
SELECT CASE WHEN log_date = DATE '2026-03-05' THEN 'today' ELSE 'yesterday' END AS day, log_hour AS hour,
       CAST(count(*) AS DOUBLE) AS value
FROM dd WHERE log_date IN (DATE '2026-03-05', DATE '2026-03-04') GROUP BY 1, 2
"""


def active_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: accounts that launched the app, accounts that ordered, and accounts that did both."""
    launch = A.launchers(decode_posts(read_app_log(spark, data_dir))).withColumn("launched", F.lit(True))
    buy = (
        C.orders_table(read_binlog(spark, data_dir))
        .where(F.col("user_id").isNotNull())
        .select(F.col("create_date").alias("day"), F.col("user_id").alias("account"))
        .distinct()
        .withColumn("bought", F.lit(True))
    )
    both = launch.join(buy, ["day", "account"], "full_outer")
    return both.groupBy("day").agg(
        F.count("launched").alias("launchers"),
        F.count("bought").alias("buyers"),
        F.count_if(F.col("launched") & F.col("bought")).alias("both"),
    )


ACTIVE_BUYERS_DAILY_SQL = f"""
WITH {POSTS}, {IMAGES},
l AS (SELECT DISTINCT log_date AS day, uid AS account FROM su WHERE uid <> ''),
b AS (SELECT DISTINCT CAST(create_local AS DATE) AS day, user_id AS account FROM orders WHERE user_id IS NOT NULL)
SELECT coalesce(l.day, b.day) AS day, count(l.account) AS launchers, count(b.account) AS buyers,
       count(*) FILTER (WHERE l.account IS NOT NULL AND b.account IS NOT NULL) AS both
FROM l FULL OUTER JOIN b ON l.day = b.day AND l.account = b.account GROUP BY 1
"""
