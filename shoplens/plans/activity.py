"""Active-device and behaviour reports over the app log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity as A
from shoplens.operators import behaviour as B
from shoplens.operators import graph as G
from shoplens.operators import sketches as S
from shoplens.operators.posts import decode_posts
from shoplens.operators.ranking import top_per_group
from shoplens.plans.sql import POSTS
from shoplens.sources.tables import read_app_log


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_posts(read_app_log(spark, data_dir))


def device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_launch(_posts(spark, data_dir))


def dau_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily active device table: each device's first startup of each local day."""
    return device_days(spark, data_dir)


DAU_TABLE_LOAD_SQL = f"WITH {POSTS} SELECT log_date, mid, log_hour, uid, appid, area, os, ch, vs, ts FROM dd"


def dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per local day."""
    return A.dau_daily(device_days(spark, data_dir))


DAU_DAILY_SQL = f"WITH {POSTS} SELECT log_date, count(*) AS dau FROM dd GROUP BY log_date"


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per local day and hour of their first startup."""
    return A.dau_hourly(device_days(spark, data_dir))


DAU_HOURLY_SQL = f"WITH {POSTS} SELECT log_date, log_hour, count(*) AS devices FROM dd GROUP BY log_date, log_hour"


def new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen for the first time, per day, next to the day's active devices."""
    return A.new_devices_daily(device_days(spark, data_dir))


NEW_DEVICES_DAILY_SQL = f"""
WITH {POSTS}, f AS (SELECT mid, min(log_date) AS d FROM dd GROUP BY mid)
SELECT log_date, (SELECT count(*) FROM f WHERE f.d = x.log_date) AS new_devices, count(*) AS dau
FROM dd x GROUP BY log_date
"""


def device_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first and last active day, first startup time and account, active days."""
    return A.device_first_seen(device_days(spark, data_dir))


DEVICE_FIRST_SEEN_SQL = f"""
WITH {POSTS}
SELECT mid, min(log_date) AS first_date, max(log_date) AS last_date, arg_min_null(ts, log_date) AS first_ts,
       count(*) AS active_days, arg_min_null(uid, log_date) AS first_uid
FROM dd GROUP BY mid
"""


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day by channel, version, OS and area of the first startup."""
    return A.dau_by_segment(device_days(spark, data_dir))


DAU_BY_SEGMENT_SQL = f"WITH {POSTS} SELECT log_date, ch, vs, os, area, count(*) AS devices FROM dd GROUP BY ALL"


def next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of each day's new devices, how many came back the next day."""
    return A.next_day_retention(device_days(spark, data_dir))


NEXT_DAY_RETENTION_SQL = f"""
WITH {POSTS}, f AS (SELECT mid, min(log_date) AS d FROM dd GROUP BY mid)
SELECT f.d AS log_date, count(*) AS new_devices, count(n.mid) AS retained, count(n.mid) / count(*) AS rate
FROM f LEFT JOIN dd n ON n.mid = f.mid AND n.log_date = f.d + 1
GROUP BY f.d
"""


def active_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts and devices posting per day, and devices shared by several accounts."""
    return A.active_accounts_daily(_posts(spark, data_dir))


ACTIVE_ACCOUNTS_DAILY_SQL = f"""
WITH {POSTS}, v AS (SELECT * FROM p WHERE NOT malformed),
s AS (SELECT log_date, count(*) AS shared_devices FROM (
        SELECT log_date, mid FROM v WHERE uid <> '' AND mid <> '' GROUP BY log_date, mid
        HAVING count(DISTINCT uid) >= 2) GROUP BY log_date)
SELECT v.log_date, count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts,
       count(DISTINCT CASE WHEN mid <> '' THEN mid END) AS devices,
       coalesce(any_value(s.shared_devices), 0) AS shared_devices
FROM v LEFT JOIN s USING (log_date) GROUP BY v.log_date
"""


def event_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events per day, hour and action with distinct devices and accounts."""
    return B.event_counts_hourly(_posts(spark, data_dir))


EVENT_COUNTS_HOURLY_SQL = f"""
WITH {POSTS}
SELECT log_date, log_hour, evid, count(*) AS events,
       count(DISTINCT CASE WHEN mid <> '' THEN mid END) AS devices,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts
FROM ev GROUP BY log_date, log_hour, evid
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-next-page moves per day with their share of the moves leaving the page."""
    return B.page_transitions(_posts(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
WITH {POSTS}, m AS (
  SELECT log_date, pgid, npgid, count(*) AS moves FROM ev
  WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY log_date, pgid) AS share FROM m
"""


def item_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and item: counts of each behaviour and distinct accounts."""
    return B.item_engagement_daily(_posts(spark, data_dir))


ITEM_ENGAGEMENT_DAILY_SQL = f"""
WITH {POSTS}
SELECT log_date, itemid,
       count(*) FILTER (WHERE evid = 'clickItem') AS clicks, count(*) FILTER (WHERE evid = 'addCart') AS carts,
       count(*) FILTER (WHERE evid = 'addFavor') AS favors, count(*) FILTER (WHERE evid = 'addComment') AS comments,
       count(*) FILTER (WHERE evid = 'coupon') AS coupons,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts
FROM ev WHERE itemid IS NOT NULL GROUP BY log_date, itemid
"""


def device_account_fanout(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Per day, the devices used by the most accounts, with their coupon claims and posts."""
    per_device = A.device_account_fanout(_posts(spark, data_dir))
    order = [F.desc("accounts"), F.desc("posts"), F.asc("mid")]
    return top_per_group(per_device, ["log_date"], order, top).select(
        "log_date", "rank", "mid", "accounts", "coupons", "posts"
    )


DEVICE_ACCOUNT_FANOUT_SQL = f"""
WITH {POSTS}, d AS (
  SELECT log_date, mid, count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts,
         count(*) FILTER (WHERE type IS DISTINCT FROM 'startup' AND evid = 'coupon') AS coupons, count(*) AS posts
  FROM p WHERE NOT malformed AND mid <> '' GROUP BY log_date, mid)
SELECT log_date, rank, mid, accounts, coupons, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY accounts DESC, posts DESC, mid) AS rank FROM d)
WHERE rank <= 20
"""


def dau_first_batch_wins(spark: SparkSession, data_dir: str, batch_rows: int = 1000) -> DataFrame:
    """Device-days as a job that trusts each micro-batch's earliest startup would keep them.

    Posts are grouped into micro-batches of ``batch_rows`` consecutive log
    offsets (arrival order); a device-day keeps the earliest startup of the
    first batch that contained it.
    """
    posts = _posts(spark, data_dir).withColumn("batch", F.floor(F.col("log_offset") / F.lit(batch_rows)))
    return A.first_batch_wins(posts, "batch")


DAU_FIRST_BATCH_WINS_SQL = f"""
WITH {POSTS},
b AS (SELECT *, CAST(floor(log_offset / 1000) AS BIGINT) AS batch FROM su WHERE mid <> '')
SELECT log_date, mid, arg_min_null(log_hour, (batch, ts, log_offset)) AS log_hour,
       arg_min_null(uid, (batch, ts, log_offset)) AS uid, arg_min_null(appid, (batch, ts, log_offset)) AS appid,
       arg_min_null(area, (batch, ts, log_offset)) AS area, arg_min_null(os, (batch, ts, log_offset)) AS os,
       arg_min_null(ch, (batch, ts, log_offset)) AS ch, arg_min_null(vs, (batch, ts, log_offset)) AS vs,
       arg_min_null(ts, (batch, ts, log_offset)) AS ts, min(batch) AS first_batch
FROM b GROUP BY log_date, mid
"""


def approx_dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active devices and accounts per day from hourly HLL sketches merged per day."""
    return S.approx_dau_daily(_posts(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most-claimed coupon items per day."""
    return S.approx_top_items(_posts(spark, data_dir), top)


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into rings connected through shared devices."""
    return G.shared_device_rings(_posts(spark, data_dir))
