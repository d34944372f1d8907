"""Coupon-abuse alerts over sliding windows.

Windows are ``[s, s + window)`` on the receipt time, ``s`` a multiple of
the slide, so each event lies in ``window / slide`` windows (30 for the
default 5 minutes sliding by 10 s).  Per window and device, the claimants
are the accounts with a ``coupon`` event there.  The default rule alerts at
3 or more claimants when no claimant clicked an item; the strict rule also
requires every account active on the device to be a claimant and no click
at all.

Work is done in 10 s panes first: events collapse to one row per (device,
account, pane).  A pane changes what windows hold at two window starts only:
the first that contains it and the first after it.  Running sums over these
changes tell what every window holds, so no pane is copied 30 times, and a
row per window is made only for the windows a report returns.  The arrays a
document carries (accounts, items, actions) are only assembled for windows
that alert, after throttling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.defaults import (
    ALERT_MIN_CLAIMANTS,
    ALERT_SLIDE_SECONDS,
    ALERT_WINDOW_SECONDS,
    LOCAL_UTC_OFFSET_HOURS,
)
from shoplens.functions.times import floor_div, local_date, local_minute_label
from shoplens.operators.posts import events, non_empty
from shoplens.operators.ranking import top_per_group

COUPON = "coupon"
CLICK_ITEM = "clickItem"
# One device may send a large part of all events; its rows are dealt out in this many shares.
DEVICE_SHARES = 16


def alert_events(posts: DataFrame) -> DataFrame:
    """Events usable by the rule: device, account and action all present and non-empty."""
    return events(posts).where(non_empty(F.col("mid")) & non_empty(F.col("uid")) & non_empty(F.col("evid"))).select(
        "mid", "uid", "evid", "itemid", "ts"
    )


def _check(window_s: int, slide_s: int) -> None:
    if window_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")


def with_pane(ev: DataFrame, slide_s: int = ALERT_SLIDE_SECONDS) -> DataFrame:
    slide_ms = slide_s * 1000
    return ev.withColumn("pane", floor_div(F.col("ts"), slide_ms) * F.lit(slide_ms))


def pane_flags(ev: DataFrame, slide_s: int = ALERT_SLIDE_SECONDS) -> DataFrame:
    """Per (device, account, pane): claimed a coupon, clicked an item, number of events."""
    return with_pane(ev, slide_s).groupBy("mid", "uid", "pane").agg(
        F.bool_or(F.col("evid") == F.lit(COUPON)).alias("coupon"),
        F.bool_or(F.col("evid") == F.lit(CLICK_ITEM)).alias("click"),
        F.count(F.lit(1)).alias("events"),
    )


def _account_spans(panes: DataFrame, window_s: int, slide_s: int, events: Column) -> DataFrame:
    """What windows hold of each device and account, from the window start ``ws`` on up to ``until``.

    ``coupon`` and ``click`` are numbers of panes and ``events`` is a sum.  Panes that
    enter or leave together give equal rows, of which all but the last have an empty span.
    """
    _check(window_s, slide_s)
    enters = F.struct((F.col("pane") - F.lit((window_s - slide_s) * 1000)).alias("ws"), F.lit(1).alias("sign"))
    leaves = F.struct((F.col("pane") + F.lit(slide_s * 1000)).alias("ws"), F.lit(-1).alias("sign"))
    counts = {"coupon": F.col("coupon").cast("int"), "click": F.col("click").cast("int"), "events": events}
    changes = panes.select("mid", "uid", *[c.alias(name) for name, c in counts.items()], F.inline(F.array(enters, leaves)))
    by_start = Window.partitionBy("mid", "uid").orderBy("ws")
    return changes.select(
        "mid", "uid", "ws", F.lead("ws").over(by_start).alias("until"),
        *[F.sum(F.col(c) * F.col("sign")).over(by_start).alias(c) for c in counts],
    )


def _each_window(slide_s: int) -> Column:
    """The window starts of a non-empty span, one row each."""
    slide_ms = slide_s * 1000
    return F.explode(F.sequence("ws", F.col("until") - F.lit(slide_ms), F.lit(slide_ms))).alias("ws")


def window_activity(
    ev: DataFrame, window_s: int = ALERT_WINDOW_SECONDS, slide_s: int = ALERT_SLIDE_SECONDS
) -> DataFrame:
    """Per (window start ms ``ws``, device, account): coupon and click flags and the event count."""
    spans = _account_spans(pane_flags(ev, slide_s), window_s, slide_s, F.col("events"))
    return spans.where((F.col("events") > 0) & (F.col("until") > F.col("ws"))).select(
        _each_window(slide_s), "mid", "uid", (F.col("coupon") > 0).alias("coupon"), (F.col("click") > 0).alias("click"), "events"
    )


def _window_bounds(window_s: int) -> list[Column]:
    return [
        F.timestamp_millis(F.col("ws")).alias("window_start"),
        F.timestamp_millis(F.col("ws") + F.lit(window_s * 1000)).alias("window_end"),
    ]


def coupon_claimants(
    ev: DataFrame, window_s: int = ALERT_WINDOW_SECONDS, slide_s: int = ALERT_SLIDE_SECONDS
) -> DataFrame:
    """Per window and device, the accounts that claimed a coupon, their event count and whether they clicked."""
    act = window_activity(ev, window_s, slide_s).where(F.col("coupon"))
    return act.select(*_window_bounds(window_s), "mid", "uid", F.col("events").cast("bigint").alias("events"),
                      F.col("click").alias("clicked"))


def alerting_windows(
    ev: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    min_claimants: int = ALERT_MIN_CLAIMANTS,
    strict: bool = False,
) -> DataFrame:
    """``(ws, mid)`` of every window and device that meets the rule (unthrottled)."""
    panes = pane_flags(candidate_events(ev, min_claimants), slide_s)
    return alerting_windows_from_panes(panes, window_s, slide_s, min_claimants, strict)


def alerting_windows_from_panes(
    panes: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    min_claimants: int = ALERT_MIN_CLAIMANTS,
    strict: bool = False,
) -> DataFrame:
    """``(ws, mid)`` meeting the rule, from pane rows carrying ``coupon`` and ``click`` flags.

    Accounts change a device's counts only where their own state changes.
    These changes are summed per window start, so a device has at most one row
    per slide, however many accounts and events it has.  The arrays a document
    carries are assembled later, for the windows that alert.
    """
    claims, clicks = F.col("coupon") > 0, F.col("click") > 0
    if strict:
        prevents = clicks | ((F.col("events") > 0) & ~claims)
    else:
        prevents = claims & clicks
        panes = panes.where(F.col("coupon") | F.col("click"))
    states = {"claimants": claims, "preventing": prevents}
    by_start = Window.partitionBy("mid", "uid").orderBy("ws")
    accounts = _account_spans(panes, window_s, slide_s, F.lit(1)).select(
        "mid", "uid", "ws", *[state.cast("int").alias(name) for name, state in states.items()]
    )
    changes = accounts.select("mid", "ws", *[(F.col(s) - F.lag(s, 1, 0).over(by_start)).alias(s) for s in states])
    changes = changes.where((F.col("claimants") != 0) | (F.col("preventing") != 0))
    of_device = Window.partitionBy("mid").orderBy("ws")
    per_device = changes.groupBy("mid", "ws").agg(*[F.sum(s).alias(s) for s in states]).select(
        "mid", "ws", F.lead("ws").over(of_device).alias("until"), *[F.sum(s).over(of_device).alias(s) for s in states]
    )
    # A window without any claimant never alerts.
    rule = (F.col("claimants") >= F.lit(max(min_claimants, 1))) & (F.col("preventing") == 0)
    return per_device.where(rule).select(_each_window(slide_s), "mid")


def _on_devices(rows: DataFrame, devices: DataFrame, spread_by: list[str]) -> DataFrame:
    """The rows of the listed devices (``mid``, each once).

    Rows are matched on their device and a share number taken from ``spread_by``,
    so no task gets all rows of a busy device.
    """
    share = F.pmod(F.hash(*spread_by), F.lit(DEVICE_SHARES))
    every_share = F.explode(F.sequence(F.lit(0), F.lit(DEVICE_SHARES - 1)))
    listed = devices.select("mid", every_share.alias("_share"))
    return rows.withColumn("_share", share).join(listed, ["mid", "_share"], "left_semi").select(*rows.columns)


def candidate_events(ev: DataFrame, min_claimants: int = ALERT_MIN_CLAIMANTS) -> DataFrame:
    """Events of devices on which at least ``min_claimants`` accounts ever claimed a coupon.

    A window's claimants are a subset of its device's claimants over all
    time, so no other device can alert: dropping them is exact and removes
    most single-account devices before any window is looked at.
    The device list is an aggregate with one row per device; the semi-join
    is left to adaptive execution to broadcast or shuffle by its size.
    """
    devices = (
        ev.where(F.col("evid") == F.lit(COUPON))
        .groupBy("mid")
        .agg(F.count_distinct("uid").alias("claimants"))
        .where(F.col("claimants") >= F.lit(min_claimants))
        .select("mid")
    )
    return _on_devices(ev, devices, ["uid", "ts"])


def candidate_panes(panes: DataFrame, min_claimants: int = ALERT_MIN_CLAIMANTS) -> DataFrame:
    """Pane rows of devices with at least ``min_claimants`` claiming accounts among these panes.

    Windows built from these panes only can alert on such devices, so the
    filter is exact for them (see ``candidate_events``).
    """
    devices = (
        panes.where(F.col("coupon"))
        .groupBy("mid")
        .agg(F.count_distinct("uid").alias("claimants"))
        .where(F.col("claimants") >= F.lit(min_claimants))
        .select("mid")
    )
    return _on_devices(panes, devices, ["uid", "pane"])


def throttle(windows: DataFrame, window_s: int = ALERT_WINDOW_SECONDS, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """At most one alert per device and local minute of the window end: the latest window end wins.

    Adds ``alert_id`` = ``<mid>_<yyyy-MM-dd HH:mm>``.
    """
    end = F.timestamp_millis(F.col("ws") + F.lit(window_s * 1000))
    keyed = windows.withColumn("alert_id", F.concat(F.col("mid"), F.lit("_"), local_minute_label(end, offset_hours)))
    return keyed.groupBy("alert_id").agg(F.max_by(F.struct("ws", "mid"), "ws").alias("w")).select(
        "alert_id", "w.ws", "w.mid"
    )


def pane_contents(ev: DataFrame, slide_s: int = ALERT_SLIDE_SECONDS) -> DataFrame:
    """Per (device, account, pane): the flags, the actions ``(ts, uid, evid)`` and the coupon items."""
    return with_pane(ev, slide_s).groupBy("mid", "uid", "pane").agg(*window_row_aggregates())


def alert_details(
    ev: DataFrame,
    windows: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    min_claimants: int = ALERT_MIN_CLAIMANTS,
) -> DataFrame:
    """The arrays of each alerting window, from events (see ``details_from_panes``)."""
    panes = pane_contents(candidate_events(ev, min_claimants), slide_s)
    return details_from_panes(panes, windows, window_s, slide_s)


def details_from_panes(
    panes: DataFrame,
    windows: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
) -> DataFrame:
    """The arrays of each alerting window: sorted claimants, their coupon items, their actions.

    ``windows`` has ``ws`` and ``mid`` and may carry more key columns (such
    as ``alert_id``), which are kept.  Time is cut into stretches as long as a
    window, so a window lies in two of them at most: it is joined to its device's
    panes there, and those outside the window are dropped.
    Claimants are re-derived from the panes.  Actions are ordered by
    (ts, uid, evid) with repeats kept.
    """
    _check(window_s, slide_s)
    window_ms = window_s * 1000
    keys = windows.columns
    last = F.col("ws") + F.lit(window_ms - slide_s * 1000)
    stretches = F.array_distinct(F.array(floor_div(F.col("ws"), window_ms), floor_div(last, window_ms)))
    placed = windows.select(*keys, last.alias("last"), F.explode(stretches).alias("stretch"))
    contents = panes.select("mid", "pane", "uid", "coupon", "acts", "items", floor_div(F.col("pane"), window_ms).alias("stretch"))
    in_window = placed.join(contents, ["mid", "stretch"]).where(F.col("pane").between(F.col("ws"), F.col("last")))
    claim = in_window.groupBy(*keys, "uid").agg(
        F.bool_or("coupon").alias("coupon"),
        F.flatten(F.collect_list("acts")).alias("acts"),
        F.flatten(F.collect_list("items")).alias("items"),
    ).where(F.col("coupon"))
    return claim.groupBy(*keys).agg(
        F.array_sort(F.collect_list("uid")).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"),
        F.transform(F.array_sort(F.flatten(F.collect_list("acts"))), lambda a: a["evid"]).alias("events"),
    )


def coupon_alerts(
    ev: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    min_claimants: int = ALERT_MIN_CLAIMANTS,
    strict: bool = False,
) -> DataFrame:
    """Every alerting window and device with its claimants, items and actions (unthrottled)."""
    windows = alerting_windows(ev, window_s, slide_s, min_claimants, strict)
    details = alert_details(ev, windows, window_s, slide_s, min_claimants)
    return details.select(*_window_bounds(window_s), "mid", "uids", "item_ids", "events")


def coupon_alerts_from_panes(
    panes: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    min_claimants: int = ALERT_MIN_CLAIMANTS,
    strict: bool = False,
) -> DataFrame:
    """``coupon_alerts`` from pane contents (see ``pane_contents``) rather than events."""
    windows = alerting_windows_from_panes(panes, window_s, slide_s, min_claimants, strict)
    details = details_from_panes(panes, windows, window_s, slide_s)
    return details.select(*_window_bounds(window_s), "mid", "uids", "item_ids", "events")


def alert_documents(
    ev: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    min_claimants: int = ALERT_MIN_CLAIMANTS,
    offset_hours: int = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Throttled alert documents keyed by ``alert_id``: one per device and minute of the window end."""
    kept = throttle(alerting_windows(ev, window_s, slide_s, min_claimants), window_s, offset_hours)
    details = alert_details(ev, kept, window_s, slide_s, min_claimants)
    return details.select(*document_columns(window_s, offset_hours))


def document_columns(window_s: int = ALERT_WINDOW_SECONDS, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> list[Column]:
    """Alert document fields from a details row: ``dt`` and ``ts`` come from the window end."""
    end = F.col("ws") + F.lit(window_s * 1000)
    return [
        "alert_id",
        local_date(F.timestamp_millis(end), offset_hours).alias("dt"),
        "mid",
        "uids",
        "item_ids",
        "events",
        end.alias("ts"),
    ]


def throttled_documents(
    panes: DataFrame,
    window_s: int = ALERT_WINDOW_SECONDS,
    slide_s: int = ALERT_SLIDE_SECONDS,
    min_claimants: int = ALERT_MIN_CLAIMANTS,
    offset_hours: int = LOCAL_UTC_OFFSET_HOURS,
    windows_from=None,
) -> DataFrame:
    """Alert documents (with ``ws``) from pane contents, throttled among the windows given here.

    The rule runs on pane flags; only the latest window of each device and
    minute gets its arrays built.  ``windows_from`` (a function of the
    alerting ``(ws, mid)`` frame) keeps the windows a caller may emit, such
    as the ones a micro-batch completed.  Readers that combine several
    calls keep the latest ``ws`` per ``alert_id``.
    """
    windows = alerting_windows_from_panes(panes, window_s, slide_s, min_claimants)
    if windows_from is not None:
        windows = windows_from(windows)
    kept = throttle(windows, window_s, offset_hours)
    details = details_from_panes(panes, kept, window_s, slide_s)
    return details.select(*document_columns(window_s, offset_hours), "ws")


def top_alert_items(docs: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the items found in the most alert documents (each document counts once per item)."""
    counts = (
        docs.select("dt", "alert_id", F.explode(F.array_distinct("item_ids")).alias("item_id"))
        .groupBy("dt", "item_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    return top_per_group(counts, ["dt"], [F.desc("alerts"), F.asc("item_id")], top).select("dt", "rank", "item_id", "alerts")


def alert_daily_summary(docs: DataFrame) -> DataFrame:
    """Per day: alert documents, distinct devices, distinct flagged accounts and distinct items."""
    base = docs.groupBy("dt").agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices"))
    accounts = docs.select("dt", F.explode("uids").alias("uid")).groupBy("dt").agg(
        F.count_distinct("uid").alias("accounts")
    )
    items = docs.select("dt", F.explode("item_ids").alias("item")).groupBy("dt").agg(
        F.count_distinct("item").alias("items")
    )
    return (
        base.join(accounts, "dt", "left")
        .join(items, "dt", "left")
        .select(
            "dt",
            "alerts",
            "devices",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        )
    )


def window_row_aggregates() -> list[Column]:
    """The per-(pane, device, account) aggregates shared by the batch and streaming forms."""
    return [
        F.bool_or(F.col("evid") == F.lit(COUPON)).alias("coupon"),
        F.bool_or(F.col("evid") == F.lit(CLICK_ITEM)).alias("click"),
        F.collect_list(F.struct("ts", "uid", "evid")).alias("acts"),
        F.collect_set(F.when(F.col("evid") == F.lit(COUPON), F.col("itemid"))).alias("items"),
    ]
