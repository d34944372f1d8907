"""Behaviour events: hourly action counts, page flows and item engagement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.posts import events, non_empty

# Item actions counted by the engagement report: (output column, evid).
ITEM_ACTIONS = [
    ("clicks", "clickItem"),
    ("carts", "addCart"),
    ("favors", "addFavor"),
    ("comments", "addComment"),
    ("coupons", "coupon"),
]


def event_counts_hourly(posts: DataFrame) -> DataFrame:
    """Events per (date, hour, action): rows, distinct devices and distinct accounts."""
    return events(posts).groupBy("log_date", "log_hour", "evid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(non_empty(F.col("mid")), F.col("mid"))).alias("devices"),
        F.count_distinct(F.when(non_empty(F.col("uid")), F.col("uid"))).alias("accounts"),
    )


def page_transitions(posts: DataFrame) -> DataFrame:
    """Moves from page to next page per day, with each move's share of the moves leaving its page.

    The share divides by a per-(day, page) total computed with a window over
    the already aggregated rows, so the window sees one row per page pair.
    """
    moves = (
        events(posts)
        .where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
        .groupBy("log_date", "pgid", "npgid")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    from_page = Window.partitionBy("log_date", "pgid")
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(from_page))


def item_engagement_daily(posts: DataFrame) -> DataFrame:
    """Per (date, item): a count per kind of action and the distinct accounts acting on it."""
    ev = events(posts).where(F.col("itemid").isNotNull())
    return ev.groupBy("log_date", "itemid").agg(
        *[F.count_if(F.col("evid") == F.lit(evid)).alias(name) for name, evid in ITEM_ACTIONS],
        F.count_distinct(F.when(non_empty(F.col("uid")), F.col("uid"))).alias("accounts"),
    )
