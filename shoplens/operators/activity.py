"""Active devices: the daily first-launch table and the reports built on it.

A device-day is one (local date, device) with at least one startup; its row
is the day's first startup: smallest receipt time, ties to the smallest
log offset.  Everything else in this module aggregates device-days or
posts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.posts import STARTUP_FIELDS, non_empty, startups

DAU_COLUMNS = ["log_date", "mid", "log_hour", "uid", "appid", "area", "os", "ch", "vs", "ts"]


def first_launch(posts: DataFrame, with_offset: bool = False) -> DataFrame:
    """One row per (log_date, mid): that device's first startup of the day.

    Startups without a device id are dropped; ``with_offset`` also keeps the
    winning row's ``log_offset`` (the tie-break, needed to merge partial
    results).  ``min_by`` over a struct is a
    declarative aggregate, so Spark combines map-side before the shuffle and
    a device sending a third of all rows costs one partial row per task.
    """
    s = startups(posts).where(non_empty(F.col("mid")))
    payload = [c for c in STARTUP_FIELDS if c not in ("mid", "type")] + ["log_hour", "ts", "log_offset"]
    extra = ["log_offset"] if with_offset else []
    return (
        s.groupBy("log_date", "mid")
        .agg(F.min_by(F.struct(*payload), F.struct("ts", "log_offset")).alias("first"))
        .select("log_date", "mid", *[F.col(f"first.{c}").alias(c) for c in payload])
        .select(*DAU_COLUMNS, *extra)
    )


def first_batch_wins(posts: DataFrame, batch: str = "batch") -> DataFrame:
    """Device-days as a micro-batch job without cross-batch ordering would keep them.

    A device-day keeps the earliest startup of the first batch that
    contained it: the smallest ``(batch, ts, log_offset)``.  ``batch`` names
    a column giving each post's micro-batch.
    """
    s = startups(posts).where(non_empty(F.col("mid")))
    payload = [c for c in STARTUP_FIELDS if c not in ("mid", "type")] + ["log_hour", "ts", batch]
    return (
        s.groupBy("log_date", "mid")
        .agg(F.min_by(F.struct(*payload), F.struct(batch, "ts", "log_offset")).alias("first"))
        .select("log_date", "mid", *[F.col(f"first.{c}").alias(c) for c in payload])
        .select(*DAU_COLUMNS, F.col(batch).alias("first_batch"))
    )


def drop_seen(device_days: DataFrame, seen: DataFrame) -> DataFrame:
    """Device-days whose (log_date, mid) is not already in ``seen``: a left anti-join on the key.

    Spark picks a broadcast or a sort-merge plan from the sizes; the seen
    side is read with only its key columns.
    """
    return device_days.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def dau_daily(device_days: DataFrame) -> DataFrame:
    return device_days.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly(device_days: DataFrame) -> DataFrame:
    """Device-days by the two-digit hour of their first startup; a date's hours sum to its dau."""
    return device_days.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices"))


def with_first_date(device_days: DataFrame) -> DataFrame:
    """``(log_date, mid, first_date)``: each device-day with its device's first active date.

    A window over the device, not a join back to a per-device aggregate, so
    the device-days are read once and the plan stays one line from the scan.
    A device has at most one row per active day, so even the busiest
    device's window partition is as small as the number of days.
    """
    return device_days.select("log_date", "mid").withColumn("first_date", F.min("log_date").over(Window.partitionBy("mid")))


def new_devices_daily(device_days: DataFrame) -> DataFrame:
    """Per date with device-days: devices first seen that day and the day's dau."""
    return with_first_date(device_days).groupBy("log_date").agg(
        F.count_if(F.col("log_date") == F.col("first_date")).alias("new_devices"),
        F.count(F.lit(1)).alias("dau"),
    )


def device_first_seen(device_days: DataFrame) -> DataFrame:
    """Per device: first and last active date, first startup time and account, and active days."""
    return device_days.groupBy("mid").agg(
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        F.min_by(F.struct("ts", "uid"), "log_date").alias("first"),
        F.count(F.lit(1)).alias("active_days"),
    ).select("mid", "first_date", "last_date", F.col("first.ts").alias("first_ts"), "active_days",
             F.col("first.uid").alias("first_uid"))


def dau_by_segment(device_days: DataFrame) -> DataFrame:
    """Device-days by channel, version, OS and area of the day's first startup."""
    return device_days.groupBy("log_date", "ch", "vs", "os", "area").agg(F.count(F.lit(1)).alias("devices"))


def next_day_retention(device_days: DataFrame) -> DataFrame:
    """Of the devices new on a day, how many had a device-day the next day.

    Device-days are unique per (date, device), so per first date the rows
    on that date count the new devices and the rows one day later count
    those that came back.
    """
    day = F.col("log_date")
    return (
        with_first_date(device_days)
        .groupBy(F.col("first_date").alias("log_date"))
        .agg(
            F.count_if(day == F.col("first_date")).alias("new_devices"),
            F.count_if(day == F.date_add(F.col("first_date"), 1)).alias("retained"),
        )
        .withColumn("rate", F.col("retained") / F.col("new_devices"))
    )


def active_accounts_daily(posts: DataFrame) -> DataFrame:
    """Per date with posts: distinct accounts, distinct devices and devices shared by 2+ accounts.

    One line of aggregates, so the log is decoded once: posts collapse to
    distinct (date, device, account) triples with empty ids as NULL; each
    triple then stands once for its device (with its account) and once for
    its account; grouping by (date, kind, id) counts each device's accounts,
    and a last per-date aggregate counts ids and shared devices.  A device
    used by a third of all accounts is one group, reduced map-side.
    """
    triples = (
        posts.where(~F.col("malformed"))
        .select(
            "log_date",
            F.when(non_empty(F.col("mid")), F.col("mid")).alias("mid"),
            F.when(non_empty(F.col("uid")), F.col("uid")).alias("uid"),
        )
        .distinct()
    )
    as_device = F.struct(F.lit("device").alias("kind"), F.col("mid").alias("id"), F.col("uid").alias("account"))
    as_account = F.struct(F.lit("account").alias("kind"), F.col("uid").alias("id"), F.lit(None).cast("string").alias("account"))
    ids = (
        triples.select("log_date", F.inline(F.array(as_device, as_account)))
        .groupBy("log_date", "kind", "id")
        .agg(F.count("account").alias("accounts"))
    )
    # NULL-id groups are kept so that a date whose posts carry no ids still gets its row.
    known = F.col("id").isNotNull()
    device = known & (F.col("kind") == F.lit("device"))
    return ids.groupBy("log_date").agg(
        F.count_if(known & (F.col("kind") == F.lit("account"))).alias("accounts"),
        F.count_if(device).alias("devices"),
        F.count_if(device & (F.col("accounts") >= 2)).alias("shared_devices"),
    )


def device_account_fanout(posts: DataFrame) -> DataFrame:
    """Per (date, device): distinct accounts, coupon claims and posts, over posts with a device id."""
    valid = posts.where(~F.col("malformed") & non_empty(F.col("mid")))
    is_coupon = ~F.coalesce(F.col("is_startup"), F.lit(False)) & (F.col("evid") == F.lit("coupon"))
    return valid.groupBy("log_date", "mid").agg(
        F.count_distinct(F.when(non_empty(F.col("uid")), F.col("uid"))).alias("accounts"),
        F.count_if(is_coupon).alias("coupons"),
        F.count(F.lit(1)).alias("posts"),
    )


def launchers(posts: DataFrame) -> DataFrame:
    """Distinct (day, account) pairs with a startup."""
    return (
        startups(posts)
        .where(non_empty(F.col("uid")))
        .select(F.col("log_date").alias("day"), F.col("uid").alias("account"))
        .distinct()
    )
