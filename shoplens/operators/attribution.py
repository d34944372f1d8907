"""What stood nearest in time: the launch that brought an order's buyer, and the account behind posts without login."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.defaults import LOCAL_UTC_OFFSET_HOURS
from shoplens.functions.times import floor_div
from shoplens.operators.customers import DAY_MS, HOUR_MS, placed_ms
from shoplens.operators.posts import non_empty
from shoplens.sources.checkpoints import materialize

ATTRIBUTION_DAYS = 7
VISITOR_HOURS = 24


def with_nearest(rows: DataFrame, marks: DataFrame, key: str, mark: str, name: str, before: bool = True) -> DataFrame:
    """Adds the column ``name``: the nearest ``mark`` of the same key at or before (else at or after) each row's ``ts``.

    ``mark`` is a struct that starts with ``ts``, or NULL for rows that mark nothing; of several
    at one time the greatest counts (after a row, the smallest).  The rows of a key are put in
    order hour by hour, and only one mark per hour is handed on, so a key with very
    many rows is spread over tasks.  ``marks`` is the written table that ``rows`` come from.
    """
    pick, direction = (F.max, F.asc) if before else (F.min, F.desc)
    inside = Window.partitionBy(key, "hour").orderBy(direction("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    passed = Window.partitionBy(key).orderBy(direction("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hour = floor_div(F.col("ts"), HOUR_MS).alias("hour")
    hours = marks.groupBy(key, hour).agg(pick(mark).alias("best")).select(key, "hour", pick("best").over(passed).alias("handed_on"))
    return rows.select("*", hour).join(hours, [key, "hour"]).withColumn(name, F.coalesce(pick(mark).over(inside), "handed_on")).drop("hour", "handed_on")


def attribute_orders(launches: DataFrame, orders: DataFrame, days: int = ATTRIBUTION_DAYS,
                     offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Every order with the buyer's latest app launch in the ``days`` before it, if any.

    ``launches`` are startup records.  Of launches at one time the first in the log counts.
    """
    launch = F.struct("ts", (-F.col("log_offset")).alias("place"), "ch", "vs", "mid")
    launched = launches.where(non_empty(F.col("uid"))).select(F.col("uid").alias("buyer"), "ts", launch.alias("launch"))
    placed = orders.select(
        # No launch has an empty account, so orders without a buyer find none.
        F.coalesce("user_id", F.lit("")).alias("buyer"),
        placed_ms(orders, offset_hours).alias("ts"),
        F.struct(F.col("id").alias("order_id"), "create_date", "user_id", "total_amount").alias("order"),
    )
    merged = materialize(launched.unionByName(placed, allowMissingColumns=True), "launches_and_orders")
    found = with_nearest(merged, merged, "buyer", "launch", "latest").where(F.col("order").isNotNull())
    wait = F.col("ts") - F.col("latest.ts")
    found = found.withColumn("latest", F.when(wait <= days * DAY_MS, F.col("latest")))
    return found.select("order.*", "latest.ch", "latest.vs", "latest.mid", floor_div(F.col("ts") - F.col("latest.ts"), 1000).alias("wait_s"))


def channel_earnings(attributed: DataFrame) -> DataFrame:
    """Orders and their value per day and channel; those without a channel stand under NULL."""
    return attributed.groupBy("create_date", "ch").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))


def identify_visitors(posts: DataFrame, hours: int = VISITOR_HOURS) -> DataFrame:
    """Gives posts without an account that of the nearest post of the same device that has one.

    ``posts`` are decoded posts, each once.  The other post may stand before or after, at most
    ``hours`` away; the earlier one wins a tie.  Accounts given this way are not handed on.
    """
    uid = F.when(non_empty(F.col("uid")), F.col("uid"))
    known = posts.where(~F.col("malformed") & non_empty(F.col("mid"))).select("log_offset", "mid", "ts", uid.alias("uid"))
    known = materialize(known, "device_posts")
    mark = lambda place: F.when(F.col("uid").isNotNull(), F.struct("ts", place.alias("place"), "uid"))
    marked = known.withColumn("own_before", mark(-F.col("log_offset"))).withColumn("own_after", mark(F.col("log_offset")))
    found = with_nearest(marked, marked, "mid", "own_before", "before")
    found = with_nearest(found, marked, "mid", "own_after", "after", before=False)
    back, ahead = F.col("ts") - F.col("before.ts"), F.col("after.ts") - F.col("ts")
    nearest = F.when(back.isNotNull() & (ahead.isNull() | (back <= ahead)), F.struct(back.alias("gap_ms"), "before.uid")).when(
        ahead.isNotNull(), F.struct(ahead.alias("gap_ms"), "after.uid")
    )
    found = found.withColumn("nearest", F.when(F.col("uid").isNull(), nearest))
    found = found.withColumn("nearest", F.when(F.col("nearest.gap_ms") <= hours * HOUR_MS, F.col("nearest")))
    origin = F.when(F.col("uid").isNotNull(), F.lit("own")).when(F.col("nearest").isNotNull(), F.lit("device")).otherwise(F.lit("none"))
    return found.select("log_offset", "mid", F.coalesce("uid", "nearest.uid").alias("uid"), origin.alias("origin"), "nearest.gap_ms")
