"""What customers did over time: profile versions, app sessions, the way to an order, and orders after abuse alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.defaults import LOCAL_UTC_OFFSET_HOURS
from shoplens.functions.times import floor_div, local_date, local_datetime_epoch_seconds
from shoplens.operators.changes import USER_KEPT_COLUMNS
from shoplens.operators.posts import non_empty
from shoplens.sources.checkpoints import materialize

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
SESSION_PAUSE_MS = 1_800_000
FUNNEL_DAYS = 7
REVIEW_HOURS = 24


def profile_versions(images: DataFrame) -> DataFrame:
    """Every version of each user's profile with the time it was valid.

    ``images`` are user images (``id, seq, pos, executed_at`` and the kept fields), each once.
    Successive images that agree in all kept fields are one version, NULL being equal to NULL.
    """
    fields = [c for c in USER_KEPT_COLUMNS if c != "id"]
    log = Window.partitionBy("id").orderBy("seq", "pos")
    now, before = F.struct(*fields), F.lag(F.struct(*fields)).over(log)
    starts = images.where(F.col("id").isNotNull()).withColumn("starts", before.isNull() | ~now.eqNullSafe(before)).where("starts")
    return starts.select(
        "id",
        F.row_number().over(log).cast("bigint").alias("version"),
        *fields,
        F.col("executed_at").alias("valid_from"),
        F.lead("executed_at").over(log).alias("valid_to"),
    )


def app_sessions(posts: DataFrame, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """Splits each device's posts where more than ``pause_ms`` pass between two of them, and sums up every session.

    ``posts`` are decoded posts, each once.  Posts are first gathered within an hour, so that a
    device with very many posts is spread over tasks; only the pieces, a few per
    hour, are then put in order for the whole device.
    """
    place = F.struct("ts", "log_offset")
    hour = Window.partitionBy("mid", "hour").orderBy("ts", "log_offset")
    is_event = ~F.coalesce(F.col("is_startup"), F.lit(False))
    paused = F.coalesce(F.col("ts") - F.lag("ts").over(hour) > pause_ms, F.lit(False))
    gathered = (
        posts.where(~F.col("malformed") & non_empty(F.col("mid")))
        .withColumn("hour", floor_div(F.col("ts"), HOUR_MS))
        .withColumn("paused", paused.cast("int"))
        .withColumn("piece", F.sum("paused").over(hour))
        .groupBy("mid", "hour", "piece", F.when(non_empty(F.col("uid")), F.col("uid")).alias("uid"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("posts"),
            F.count_if(~is_event).alias("startups"),
            F.count_if(is_event & (F.col("evid") == F.lit("coupon"))).alias("coupons"),
            F.min(F.when(is_event & F.col("pgid").isNotNull(), F.struct(place.alias("place"), "pgid"))).alias("entry"),
            F.max(F.when(is_event & F.col("npgid").isNotNull(), F.struct(place.alias("place"), "npgid"))).alias("exit"),
        )
    )
    by_account = materialize(gathered, "session_pieces")
    piece = ["mid", "hour", "piece"]
    device = Window.partitionBy("mid").orderBy("hour", "piece")
    pieces = by_account.groupBy(*piece).agg(F.min("start_ts").alias("first_ts"), F.max("end_ts").alias("last_ts"))
    opens = F.coalesce(F.col("first_ts") - F.lag("last_ts").over(device) > pause_ms, F.lit(True))
    numbered = pieces.withColumn("opens", opens.cast("bigint")).select(*piece, F.sum("opens").over(device).alias("session_no"))
    return by_account.join(numbered, piece).groupBy("mid", "session_no").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("posts").alias("posts"),
        F.sum("startups").alias("startups"),
        F.sum("coupons").alias("coupons"),
        F.count_distinct("uid").alias("accounts"),
        F.min("entry")["pgid"].alias("entry_page"),
        F.max("exit")["npgid"].alias("exit_page"),
    )


def placed_ms(orders: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> F.Column:
    """When an order was placed, in epoch milliseconds."""
    return local_datetime_epoch_seconds(orders["create_local"], offset_hours) * 1000


def purchase_funnel(events: DataFrame, orders: DataFrame, lines: DataFrame, days: int = FUNNEL_DAYS,
                    offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Per day of the first click: pairs of account and item that were clicked, then put in the cart, then ordered.

    Both later steps have to follow within ``days`` of the first click.  All steps of a
    pair are brought together once and passed over in order of time.
    """
    steps = events.where(non_empty(F.col("uid")) & non_empty(F.col("itemid")) & F.col("evid").isin("clickItem", "addCart")).select(
        F.col("uid").alias("account"), F.col("itemid").alias("item"), F.col("evid").alias("step"), "ts"
    )
    bought = lines.select("order_id", F.col("sku_id").alias("item")).join(
        orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("account"), placed_ms(orders, offset_hours).alias("ts")), "order_id"
    )
    steps = steps.unionByName(bought.select("account", "item", F.lit("order").alias("step"), "ts"))

    pair = Window.partitionBy("account", "item")
    ts, in_time = F.col("ts"), F.col("ts") <= F.col("clicked_at") + days * DAY_MS

    def first(step: str, after: str | None = None) -> F.Column:
        fits = F.col("step") == F.lit(step)
        return F.min(F.when(fits & (ts >= F.col(after)) & in_time if after else fits, ts)).over(pair)

    passed = (
        steps.withColumn("clicked_at", first("clickItem"))
        .where(F.col("clicked_at").isNotNull())
        .withColumn("carted_at", first("addCart", "clicked_at"))
        .withColumn("ordered_at", first("order", "carted_at"))
    )
    pairs = passed.groupBy("account", "item").agg(*[F.min(c).alias(c) for c in ("clicked_at", "carted_at", "ordered_at")])
    return pairs.groupBy(local_date(F.timestamp_millis("clicked_at"), offset_hours).alias("log_date")).agg(
        F.count(F.lit(1)).alias("clicked"), F.count("carted_at").alias("carted"), F.count("ordered_at").alias("ordered")
    )


def orders_after_alerts(alerts: DataFrame, orders: DataFrame, hours: int = REVIEW_HOURS,
                        offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Orders that accounts named in an alert placed at most ``hours`` after it, with the first such alert.

    Time is cut into stretches of ``hours``, and an order meets only the alerts of its own
    stretch and of the one before.
    """
    span = hours * HOUR_MS
    stretch = floor_div(F.col("ts"), span)
    named = alerts.select("alert_id", "mid", "ts", F.explode("uids").alias("user_id")).select("*", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    placed = orders.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("order_id"), "user_id", "create_time", "total_amount", placed_ms(orders, offset_hours).alias("placed")
    ).withColumn("stretch", floor_div(F.col("placed"), span))
    met = placed.join(named, ["user_id", "stretch"]).where(F.col("placed").between(F.col("ts"), F.col("ts") + span))
    return met.groupBy("order_id", "user_id", "create_time", "total_amount").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("mid").alias("devices"),
        F.min(F.struct("ts", "alert_id"))["alert_id"].alias("first_alert_id"),
        F.floor((F.min("placed") - F.min("ts")) / 1000).alias("wait_s"),
    )
