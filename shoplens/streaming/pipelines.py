"""The streaming jobs: log routing, active devices, orders, users, coupon alerts and sale details.

Every ``start_*`` function starts a query and returns its
``StreamingQuery``; every ``read_*`` function resolves the table a query
writes.  A ``source`` is the path of a feed's files or any streaming DataFrame
with the feed's columns.  ``trigger`` is a processing-time interval such as ``"10 seconds"``
or ``"available_now"`` to process what is there and stop.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.defaults import (
    AGE_AS_OF,
    ALERT_MIN_CLAIMANTS,
    ALERT_SLIDE_SECONDS,
    ALERT_WINDOW_SECONDS,
    ORDER_LINE_JOIN_SECONDS,
)
from shoplens.functions.times import local_date
from shoplens.operators import alerts as AL
from shoplens.operators import changes as C
from shoplens.operators import quality as Q
from shoplens.operators import sales as S
from shoplens.operators.activity import DAU_COLUMNS, drop_seen, first_launch
from shoplens.operators.posts import STARTUP_FIELDS, decode_posts, non_empty, route_posts
from shoplens.operators.revenue import gmv_hourly
from shoplens.sources.keyed import read_batches, read_day, resolve, write_batch
from shoplens.sources.tables import APP_LOG_SCHEMA
from shoplens.streaming.sources import read_stream

AVAILABLE_NOW = "available_now"


def start_batches(df: DataFrame, handler, checkpoint: str, trigger: str, name: str, mode: str = "append") -> StreamingQuery:
    """Starts a query that hands every micro-batch of ``df`` with its number to ``handler``."""
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


# ------------------------------------------------------------------ log routing

ROUTED_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("topic", T.StringType()),
    ]
)


def start_log_router(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, trigger: str = "10 seconds",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stamps and routes every post: ``<out>/topics`` by topic, ``<out>/archive`` by day, ``<out>/quarantine``.

    Each of the three reads the batch from its source, as a cached copy would hold all bodies unpacked.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = decode_posts(batch, keep_body=True)
        routed = route_posts(posts)
        write_batch(routed.where(~F.col("malformed")).select("log_offset", "value", "log_date", "topic"),
                    f"{out}/topics", batch_id, ["topic"])
        archive = batch.select("log_offset", "received_at", "logger_host", "body", local_date(F.col("received_at")).alias("log_date"))
        write_batch(archive, f"{out}/archive", batch_id, ["log_date"])
        write_batch(Q.rejected_posts(posts), f"{out}/quarantine", batch_id)

    return start_batches(read_stream(spark, source, "app_log", max_files_per_trigger), handle, checkpoint, trigger, "log_router")


def read_topic(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """Stamped posts of one topic, each log offset once."""
    rows = read_batches(spark, f"{out}/topics", ROUTED_SCHEMA).where(F.col("topic") == F.lit(topic))
    return resolve(rows.drop("batch_id"), ["log_offset"], ["log_offset"])


# ------------------------------------------------------------------ active devices

DAU_TABLE_SCHEMA = T.StructType(
    [T.StructField("mid", T.StringType()), T.StructField("log_hour", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ["uid", "appid", "area", "os", "ch", "vs"]]
    + [T.StructField("ts", T.LongType()), T.StructField("log_offset", T.LongType()), T.StructField("log_date", T.DateType())]
)


def start_dau_stream(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str, trigger: str = "10 seconds",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the daily active device table current.

    Each batch writes its own first startup per device-day; the table keeps
    the earliest across batches on read, so late rows of any age correct
    their own day and no state has to outlive a watermark.  Rows read,
    parsed and usable startups per batch are reported as the observed
    metrics ``dau_stages`` of each progress report.  A batch is decoded once and
    cached without behaviour events and without the bodies of usable startups.
    """
    posts = decode_posts(read_stream(spark, source, "app_log", max_files_per_trigger), keep_body=True)
    is_startup = ~F.col("malformed") & F.coalesce(F.col("is_startup"), F.lit(False))
    observed = posts.observe(
        "dau_stages",
        F.count(F.lit(1)).alias("read"),
        F.count_if(~F.col("malformed")).alias("parsed"),
        F.count_if(is_startup & F.col("mid").isNotNull() & (F.col("mid") != F.lit(""))).alias("startups"),
    )
    rejected = F.col("malformed") | ~non_empty(F.col("mid"))
    used = observed.where(F.col("malformed") | is_startup).select(
        "log_offset", "ts", "log_date", "log_hour", "malformed", "is_startup", *STARTUP_FIELDS,
        F.when(rejected, F.col("body")).alias("body"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(first_launch(batch, with_offset=True), table, batch_id, ["log_date"])
        write_batch(Q.rejected_posts(batch), f"{table}_quarantine", batch_id)
        batch.unpersist()

    return start_batches(used, handle, checkpoint, trigger, "dau")


def start_first_batch_wins_stream(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                                  trigger: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Device-days kept the way a job without cross-batch ordering keeps them: first batch wins.

    Each batch takes its earliest startup per device-day and drops the
    device-days an earlier batch already stored (an anti-join against the
    table, read per batch); later, earlier-timed startups never replace
    them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = first_launch(decode_posts(batch), with_offset=True)
        seen = read_batches(spark, table, DAU_TABLE_SCHEMA).where(F.col("batch_id") < F.lit(batch_id))
        write_batch(drop_seen(firsts, seen), table, batch_id, ["log_date"])

    return start_batches(read_stream(spark, source, "app_log", max_files_per_trigger), handle, checkpoint, trigger,
                  "first_batch_wins")


def read_first_batch_wins(spark: SparkSession, table: str) -> DataFrame:
    """The first-batch-wins device-day table (one row per key by construction)."""
    rows = read_batches(spark, table, DAU_TABLE_SCHEMA)
    return resolve(rows, ["log_date", "mid"], ["batch_id"], latest=False).select(*DAU_COLUMNS, F.col("batch_id").alias("first_batch"))


def read_dau_table(spark: SparkSession, table: str) -> DataFrame:
    """The daily active device table: the earliest startup per (log_date, mid) over all batches."""
    rows = read_batches(spark, table, DAU_TABLE_SCHEMA).drop("batch_id")
    return resolve(rows, ["log_date", "mid"], ["ts", "log_offset"], latest=False).select(*DAU_COLUMNS)


# ------------------------------------------------------------------ orders

ORDER_TABLE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("executed_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in C.ORDER_COLUMNS if c != "total_amount"]
    + [
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("create_date", T.DateType()),
        T.StructField("create_hour", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def start_orders_stream(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str, trigger: str = "10 seconds",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the order table current from the change log; unparseable orders also go to quarantine.

    Both read the batch from its source, as a cached copy would hold the images of every table unpacked.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        images = C.decode_orders(C.order_images(batch)).select(*ORDER_TABLE_SCHEMA.fieldNames())
        write_batch(images, table, batch_id)
        write_batch(Q.rejected_orders(batch), f"{table}_quarantine", batch_id)

    return start_batches(read_stream(spark, source, "binlog", max_files_per_trigger), handle, checkpoint, trigger, "orders")


def read_orders_table(spark: SparkSession, table: str) -> DataFrame:
    """The order table: latest insert image per id, orders with an unreadable creation time left out."""
    rows = read_batches(spark, table, ORDER_TABLE_SCHEMA).drop("batch_id")
    latest = resolve(rows, ["id"], ["seq", "pos"])
    return latest.where(F.col("error").isNull()).drop("error")


def read_hourly_gmv(spark: SparkSession, table: str) -> DataFrame:
    """Hourly order value from the current order table."""
    return gmv_hourly(read_orders_table(spark, table))


# ------------------------------------------------------------------ users

USER_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("executed_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in C.USER_KEPT_COLUMNS]
)


def start_users_stream(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str, trigger: str = "5 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps every version of every user profile (kept fields only); the dimension resolves the latest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.user_images(batch).select(*USER_VERSION_SCHEMA.fieldNames()), table, batch_id)

    return start_batches(read_stream(spark, source, "binlog", max_files_per_trigger), handle, checkpoint, trigger, "users")


def read_user_versions(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, USER_VERSION_SCHEMA).drop("batch_id")


def read_user_dimension(spark: SparkSession, table: str) -> DataFrame:
    """Current profile per user: the highest ``seq``, whatever order the changes arrived in."""
    return C.user_dimension(read_user_versions(spark, table))


# ------------------------------------------------------------------ coupon alerts

ALERT_DOC_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("mid", T.StringType()),
        T.StructField("uids", T.ArrayType(T.StringType())),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
        T.StructField("events", T.ArrayType(T.StringType())),
        T.StructField("ts", T.LongType()),
        T.StructField("ws", T.LongType()),
        T.StructField("dt", T.DateType()),
    ]
)


PANE_SCHEMA = T.StructType(
    [
        T.StructField("pane", T.LongType()),
        T.StructField("mid", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("coupon", T.BooleanType()),
        T.StructField("click", T.BooleanType()),
        T.StructField(
            "acts",
            T.ArrayType(T.StructType([
                T.StructField("ts", T.LongType()), T.StructField("uid", T.StringType()), T.StructField("evid", T.StringType()),
            ])),
        ),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("pane_day", T.LongType()),
    ]
)
PROGRESS_SCHEMA = T.StructType([T.StructField("complete_to", T.LongType())])
_DAY_MS = 86_400_000
# Documents written when a stream closes have a folder of their own, which no batch of a resumed stream replaces.
CLOSING_BATCH = -1


def start_alert_stream(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str, watermark: str = "10 minutes",
                       trigger: str = "10 seconds", window_s: int = ALERT_WINDOW_SECONDS,
                       slide_s: int = ALERT_SLIDE_SECONDS, min_claimants: int = ALERT_MIN_CLAIMANTS,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Raises coupon-abuse alerts with event-time windows built from 10 s panes.

    Spark keeps state only for tumbling panes of one slide per (device,
    account): each event is held once, not once per window it belongs to.
    A pane is emitted when the watermark passes its end and is written to
    ``<table>_panes``.  Every sliding window whose end is at or before the
    newest emitted pane end is complete (all its panes are final), so each
    batch builds exactly the windows that became complete since the last
    one, from the panes just written plus the recent ones read back, and
    writes their documents keyed by ``(dt, alert_id)``.  The rule runs on the
    panes' flags first; arrays are built only for the latest alerting window
    of each device and minute.  An event counts as long as one of its windows is
    open, that is, until the watermark passes the end of the last one; panes therefore
    stay open for a window's length longer than the watermark alone would keep them.
    """
    AL._check(window_s, slide_s)
    slide_ms, window_ms = slide_s * 1000, window_s * 1000
    ev = AL.alert_events(decode_posts(read_stream(spark, source, "app_log", max_files_per_trigger)))
    ev = ev.withColumn("event_time", F.timestamp_millis("ts")).withWatermark(
        "event_time", f"{watermark} {window_s - slide_s} seconds"
    )
    panes = ev.groupBy(F.window("event_time", f"{slide_s} seconds"), "mid", "uid").agg(*AL.window_row_aggregates())
    panes = panes.select(F.unix_millis("window.start").alias("pane"), "mid", "uid", "coupon", "click", "acts", "items")
    pane_table, progress_table = f"{table}_panes", f"{table}_progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("pane_day", F.floor(F.col("pane") / F.lit(_DAY_MS)).cast("bigint"))
        # Sorted by pane time, so the range reads below skip row groups by their statistics.
        write_batch(batch.select(*PANE_SCHEMA.fieldNames()).sortWithinPartitions("pane"), pane_table, batch_id,
                    ["pane_day"])
        done_before = read_batches(spark, progress_table, PROGRESS_SCHEMA).where(F.col("batch_id") < F.lit(batch_id))
        before = done_before.agg(F.max("complete_to")).first()[0]
        newest = read_batches(spark, pane_table, PANE_SCHEMA).where(F.col("batch_id") == F.lit(batch_id)).agg(
            F.max("pane")
        ).first()[0]
        known = [v for v in (before, None if newest is None else newest + slide_ms) if v is not None]
        complete_to = max(known) if known else None
        if complete_to is not None:
            write_batch(spark.createDataFrame([(complete_to,)], PROGRESS_SCHEMA), progress_table, batch_id)
        if newest is None:
            return
        # Windows ending in (before, complete_to]; their panes start within the same span less one window.
        lo_end = before if before is not None else -(2**62)
        first_ws, last_ws = lo_end - window_ms, complete_to - window_ms
        recent = read_batches(spark, pane_table, PANE_SCHEMA).where(
            (F.col("pane_day") >= F.lit(max(first_ws, 0) // _DAY_MS))
            & (F.col("pane") > F.lit(first_ws))
            & (F.col("pane") < F.lit(complete_to))
        )
        cand = AL.candidate_panes(recent, min_claimants)
        in_batch = (F.col("ws") > F.lit(first_ws)) & (F.col("ws") <= F.lit(last_ws))
        docs = AL.throttled_documents(cand, window_s, slide_s, min_claimants, windows_from=lambda w: w.where(in_batch))
        write_batch(docs.select(*ALERT_DOC_SCHEMA.fieldNames()), table, batch_id, ["dt"])

    return start_batches(panes, handle, checkpoint, trigger, "coupon_alerts")


def close_open_windows(spark: SparkSession, source: str | DataFrame, table: str, query: StreamingQuery,
                       window_s: int = ALERT_WINDOW_SECONDS, slide_s: int = ALERT_SLIDE_SECONDS,
                       min_claimants: int = ALERT_MIN_CLAIMANTS) -> None:
    """After a stream has stopped, writes the documents of the windows it had not yet completed.

    Those are the windows ending after the last completed point; only the
    events of one window length before that point are read (a pushed-down
    time filter), so the step stays small.  ``source`` is the log as a table: its
    path or a DataFrame.
    """
    progress = read_batches(spark, f"{table}_progress", PROGRESS_SCHEMA).agg(F.max("complete_to")).first()[0]
    done_ms = progress if progress is not None else -(2**62)
    log = source if isinstance(source, DataFrame) else spark.read.schema(APP_LOG_SCHEMA).parquet(source)
    if progress is not None:
        since = dt.datetime.fromtimestamp((done_ms - window_s * 1000) / 1000, dt.timezone.utc)
        log = log.where(F.col("received_at") >= F.lit(since))
    panes = AL.pane_contents(AL.candidate_events(AL.alert_events(decode_posts(log)), min_claimants), slide_s)
    docs = AL.throttled_documents(
        panes, window_s, slide_s, min_claimants,
        windows_from=lambda w: w.where(F.col("ws") + F.lit(window_s * 1000) > F.lit(done_ms)),
    )
    write_batch(docs.select(*ALERT_DOC_SCHEMA.fieldNames()), table, CLOSING_BATCH, ["dt"])


def read_alert_documents(spark: SparkSession, table: str) -> DataFrame:
    """Alert documents: per (dt, alert_id) the one with the latest window, throttling across batches."""
    rows = read_batches(spark, table, ALERT_DOC_SCHEMA).drop("batch_id")
    return resolve(rows, ["dt", "alert_id"], ["ws"]).select("alert_id", "dt", "mid", "uids", "item_ids", "events", "ts")


# ------------------------------------------------------------------ sale details

SALE_PAIR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["order_detail_id", "order_id", "order_status", "create_time", "user_id"]]
    + [T.StructField(c, T.StringType()) for c in ["sku_id", "sku_name"]]
    + [
        T.StructField("sku_price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("profile_at", T.TimestampType()),
        T.StructField("order_seq", T.LongType()),
        T.StructField("order_pos", T.IntegerType()),
        T.StructField("line_seq", T.LongType()),
        T.StructField("line_pos", T.IntegerType()),
        T.StructField("dt", T.DateType()),
    ]
)
#: One row per order or order-line image, paired or not; the other id is NULL.
SALE_IMAGE_SCHEMA = T.StructType(
    [SALE_PAIR_SCHEMA[c] for c in ["order_id", "order_seq", "order_pos", "order_detail_id", "line_seq", "line_pos"]]
)


def start_sale_detail_stream(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                             lateness: str = "60 seconds", trigger: str = "5 seconds",
                             within_seconds: int = ORDER_LINE_JOIN_SECONDS,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Joins live orders and lines committed within ``within_seconds`` of each other, in either arrival order.

    A stream-stream inner join with watermarks on both commit times: Spark
    keeps each side's state only until the other side can no longer match
    (the time bound plus ``lateness`` past the watermark).  Pairs go to
    ``<table>/pairs`` by day.  The ids and log positions of all images go to
    ``<table>/images``, so that readers can tell a pair whose order or line
    was inserted again later.
    """
    b = read_stream(spark, source, "binlog", max_files_per_trigger)
    order_images, line_images = C.order_images(b), C.detail_images(b)
    orders = (
        C.decode_orders(order_images)
        .where(F.col("error").isNull())
        .select(
            F.col("id").alias("order_id"), "order_status", "create_time", "user_id", F.col("create_date").alias("dt"),
            F.col("executed_at").alias("order_at"), F.col("seq").alias("order_seq"), F.col("pos").cast("int").alias("order_pos"),
        )
        .withWatermark("order_at", lateness)
    )
    lines = (
        C.decode_details(line_images)
        .where(F.col("id").isNotNull())
        .select(
            F.col("id").alias("order_detail_id"), F.col("order_id").alias("line_order_id"), "sku_id", "sku_name",
            F.col("order_price").try_cast("double").alias("sku_price"), "quantity",
            F.col("executed_at").alias("line_at"), F.col("seq").alias("line_seq"), F.col("pos").cast("int").alias("line_pos"),
        )
        .withWatermark("line_at", lateness)
    )
    bound = F.expr(f"INTERVAL {within_seconds} SECONDS")
    joined = lines.join(
        orders,
        (F.col("line_order_id") == F.col("order_id"))
        & F.col("line_at").between(F.col("order_at") - bound, F.col("order_at") + bound),
    )
    pairs = joined.withColumn("profile_at", F.greatest("line_at", "order_at")).select(*SALE_PAIR_SCHEMA.fieldNames())
    seen = [
        images.select(F.col("id").alias(key), F.col("seq").alias(f"{kind}_seq"), F.col("pos").cast("int").alias(f"{kind}_pos"))
        for images, key, kind in [(order_images, "order_id", "order"), (line_images, "order_detail_id", "line")]
    ]
    rows = pairs
    for images in seen:
        rows = rows.unionByName(images, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        is_pair = F.col("order_seq").isNotNull() & F.col("line_seq").isNotNull()
        write_batch(batch.where(is_pair), f"{table}/pairs", batch_id, ["dt"])
        write_batch(batch.where(~is_pair).select(*SALE_IMAGE_SCHEMA.fieldNames()), f"{table}/images", batch_id)
        batch.unpersist()

    return start_batches(rows, handle, checkpoint, trigger, "sale_details")


def read_sale_details(spark: SparkSession, table: str, users_table: str, day=None, as_of=AGE_AS_OF) -> DataFrame:
    """Sale-detail documents, one per order line, optionally of one ``day``, whose folders alone are then read for pairs.

    Only pairs of the latest image of an order with the latest image of a line
    count.  Buyers' profiles come from the versions that ``start_users_stream``
    keeps in ``users_table``, so a change that arrives after the sale still counts.
    """
    pairs = read_batches(spark, f"{table}/pairs", SALE_PAIR_SCHEMA).drop("batch_id")
    if day is not None:
        pairs = read_day(pairs, day)
    images = read_batches(spark, f"{table}/images", SALE_IMAGE_SCHEMA)
    for key, kind in [("order_id", "order"), ("order_detail_id", "line")]:
        place = [f"{kind}_seq", f"{kind}_pos"]
        latest = images.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*place)).alias("latest"))
        pairs = pairs.join(latest.select(key, "latest.*"), [key, *place], "left_semi")
    # An entry delivered twice gives the same pair twice.
    once = resolve(pairs, ["order_detail_id"], ["line_seq"])
    return S.enrich_with_profile(once, read_user_versions(spark, users_table), as_of).select(*S.SALE_DETAIL_COLUMNS)
