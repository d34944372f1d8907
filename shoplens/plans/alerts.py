"""Coupon-abuse reports over the app log's behaviour events."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.defaults import ALERT_MIN_CLAIMANTS, ALERT_SLIDE_SECONDS, ALERT_WINDOW_SECONDS
from shoplens.operators import alerts as AL
from shoplens.operators.posts import decode_posts
from shoplens.plans.sql import POSTS
from shoplens.sources.checkpoints import materialize
from shoplens.sources.tables import read_app_log


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.alert_events(decode_posts(read_app_log(spark, data_dir)))


def _candidate_panes(spark: SparkSession, data_dir: str, min_claimants: int, slide_s: int) -> DataFrame:
    """Pane contents of the devices that can alert at all, written once: the rule and the documents both read them.

    The device filter reads the events twice (to list the devices, then to
    keep their events).  The app log is decoded only once for it: its usable
    events are first written as a narrow table of device, account, action,
    item and time, far smaller than the JSON bodies, and both reads scan
    that.  The kept events are then collapsed to (device, account, pane)
    rows and written.
    """
    events = materialize(_events(spark, data_dir), "alert_events")
    candidates = AL.candidate_events(events, min_claimants)
    return materialize(AL.pane_contents(candidates, slide_s), "alert_panes")


def coupon_claimants(spark: SparkSession, data_dir: str, window_s: int = ALERT_WINDOW_SECONDS,
                     slide_s: int = ALERT_SLIDE_SECONDS) -> DataFrame:
    """Per sliding window and device, the accounts that claimed a coupon there."""
    return AL.coupon_claimants(_events(spark, data_dir), window_s, slide_s)


COUPON_CLAIMANTS_SQL = f"""
WITH {POSTS},
e AS (SELECT mid, uid, evid, ts FROM ev WHERE mid <> '' AND uid <> '' AND evid <> ''),
w AS (SELECT mid, uid, evid, unnest(generate_series(ts // 10000 * 10000 - 290000, ts // 10000 * 10000, 10000)) AS ws
      FROM e)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end, mid, uid,
       count(*) AS events, bool_or(evid = 'clickItem') AS clicked
FROM w GROUP BY ws, mid, uid HAVING bool_or(evid = 'coupon')
"""


def coupon_alerts(spark: SparkSession, data_dir: str, window_s: int = ALERT_WINDOW_SECONDS,
                  slide_s: int = ALERT_SLIDE_SECONDS, min_claimants: int = ALERT_MIN_CLAIMANTS) -> DataFrame:
    """Every window and device where enough accounts claimed coupons and no claimant clicked an item."""
    panes = _candidate_panes(spark, data_dir, min_claimants, slide_s)
    return AL.coupon_alerts_from_panes(panes, window_s, slide_s, min_claimants)


def coupon_alerts_strict(spark: SparkSession, data_dir: str, window_s: int = ALERT_WINDOW_SECONDS,
                         slide_s: int = ALERT_SLIDE_SECONDS, min_claimants: int = ALERT_MIN_CLAIMANTS) -> DataFrame:
    """Alerts under the strict rule: every account on the device claimed and nobody clicked."""
    panes = _candidate_panes(spark, data_dir, min_claimants, slide_s)
    return AL.coupon_alerts_from_panes(panes, window_s, slide_s, min_claimants, strict=True)


def coupon_alert_index(spark: SparkSession, data_dir: str, window_s: int = ALERT_WINDOW_SECONDS,
                       slide_s: int = ALERT_SLIDE_SECONDS, min_claimants: int = ALERT_MIN_CLAIMANTS) -> DataFrame:
    """Alert documents throttled to one per device and minute, keyed by ``alert_id``."""
    panes = _candidate_panes(spark, data_dir, min_claimants, slide_s)
    return AL.throttled_documents(panes, window_s, slide_s, min_claimants).drop("ws")


def _alert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert documents, written once for reports that read them several times."""
    return materialize(coupon_alert_index(spark, data_dir), "coupon_alert_index")


def top_alert_items(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per day, the items found in the most alert documents."""
    return AL.top_alert_items(_alert_index(spark, data_dir), top)


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: alert documents and the devices, accounts and items they flag."""
    return AL.alert_daily_summary(_alert_index(spark, data_dir))
