"""Sale details: order lines joined to their orders and enriched with the buyer.

A line joins its order when the order id matches and the two commits are
at most ``ORDER_LINE_JOIN_SECONDS`` apart, in either order.  The buyer's
profile is the one known at the later of the two commits: the user image
with the highest ``seq`` committed no later than that.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.defaults import AGE_AS_OF, ORDER_LINE_JOIN_SECONDS
from shoplens.functions.times import MICROS_PER_SECOND, age_years

SALE_DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name",
    "sku_price", "user_gender", "user_age", "user_level", "user_known", "dt",
]


def join_order_lines(orders: DataFrame, lines: DataFrame, within_seconds: int = ORDER_LINE_JOIN_SECONDS) -> DataFrame:
    """Inner join of lines to orders on id with commits at most ``within_seconds`` apart.

    Output: one row per joined line with the order and line fields a sale
    detail needs, ``quantity`` and ``profile_at`` (the later commit).  The
    join is an equi-join on order id, shuffled by that key; the time bound
    is a join filter.
    """
    o = orders.select(
        F.col("id").alias("order_id"),
        "order_status",
        "create_time",
        "user_id",
        F.col("create_date").alias("dt"),
        F.col("executed_at").alias("order_at"),
    )
    ln = lines.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        "sku_id",
        "sku_name",
        F.col("order_price").try_cast("double").alias("sku_price"),
        "quantity",
        F.col("executed_at").alias("line_at"),
    )
    gap = F.abs(F.unix_micros("line_at") - F.unix_micros("order_at"))
    joined = ln.join(o, "order_id").where(gap <= F.lit(within_seconds * MICROS_PER_SECOND))
    return joined.withColumn("profile_at", F.greatest("line_at", "order_at")).drop("line_at", "order_at")


def enrich_with_profile(sales: DataFrame, users: DataFrame, as_of=AGE_AS_OF) -> DataFrame:
    """Adds the buyer's profile as known at ``profile_at``.

    ``users`` are user images (``id, seq, pos, executed_at`` and the kept
    fields).  Sales and images of a buyer are merged in order of their commits,
    and every sale takes the image with the highest ``(seq, pos)`` so far: one
    pass, however many sales and images a buyer has.  A buyer with no such
    image keeps the row with ``user_known`` false, NULL gender and level and
    age 0.
    """
    image = F.struct("seq", "pos", "gender", "user_level", "birthday")
    changes = users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("buyer"), F.col("executed_at").alias("at"), image.alias("image")
    )
    # Sales without a buyer have nothing to wait for, so they are spread by their own ids.
    alone = F.when(F.col("user_id").isNull(), F.col("order_detail_id"))
    asked = sales.select(
        F.col("user_id").alias("buyer"), F.col("profile_at").alias("at"), alone.alias("alone"), F.struct(*sales.columns).alias("sale")
    )
    merged = changes.unionByName(asked, allowMissingColumns=True)
    # Rows of one time are taken together, so an image committed with the sale counts.
    until_now = Window.partitionBy("buyer", "alone").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = merged.withColumn("profile", F.max("image").over(until_now)).where(F.col("sale").isNotNull())
    known = F.col("profile").isNotNull()
    age = F.when(known, F.coalesce(age_years(F.col("profile.birthday"), as_of), F.lit(0))).otherwise(F.lit(0))
    return best.select(
        "sale.*",
        F.col("profile.gender").alias("user_gender"),
        age.cast("int").alias("user_age"),
        F.col("profile.user_level").alias("user_level"),
        known.alias("user_known"),
    )


def sale_details(orders: DataFrame, lines: DataFrame, user_images: DataFrame, as_of=AGE_AS_OF,
                 within_seconds: int = ORDER_LINE_JOIN_SECONDS) -> DataFrame:
    """Sale-detail documents with ``quantity`` kept for the sku reports."""
    joined = join_order_lines(orders, lines, within_seconds)
    return enrich_with_profile(joined, user_images, as_of).select(*SALE_DETAIL_COLUMNS, "quantity")


def pair_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer pairing of orders and lines by order id, with no time limit.

    ``status`` is ``matched``, ``line_only`` or ``order_only``; ``gap_s`` is
    the line's commit minus the order's, in whole seconds, for matches.
    """
    o = orders.select(F.col("id").alias("o_id"), F.col("executed_at").alias("order_at"), F.lit(True).alias("has_order"))
    ln = lines.select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"),
        F.col("executed_at").alias("line_at"), F.lit(True).alias("has_line"),
    )
    paired = ln.join(o, ln["l_order_id"] == o["o_id"], "full_outer")
    status = (
        F.when(F.col("has_order") & F.col("has_line"), F.lit("matched"))
        .when(F.col("has_line"), F.lit("line_only"))
        .otherwise(F.lit("order_only"))
    )
    gap = ((F.unix_micros("line_at") - F.unix_micros("order_at")) / F.lit(MICROS_PER_SECOND)).cast("bigint")
    return paired.select(
        F.coalesce("l_order_id", "o_id").alias("order_id"),
        "order_detail_id",
        status.alias("status"),
        F.when(F.col("has_order") & F.col("has_line"), gap).alias("gap_s"),
    )


def age_band(age) -> F.Column:
    """``under_20``, ``20_29`` or ``30_up``."""
    return F.when(age < 20, F.lit("under_20")).when(age < 30, F.lit("20_29")).otherwise(F.lit("30_up"))


def sku_sales_daily(details: DataFrame) -> DataFrame:
    """Per (dt, sku): quantity sold, revenue and lines; a missing quantity counts as 0."""
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    return details.groupBy("dt", "sku_id").agg(
        F.sum(qty).cast("bigint").alias("quantity"),
        F.sum(F.col("sku_price") * qty).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_by_age_gender_daily(details: DataFrame) -> DataFrame:
    """Per (dt, buyer age band, gender): lines, line value and distinct buyers."""
    return details.groupBy("dt", age_band(F.col("user_age")).alias("age_band"), F.col("user_gender").alias("gender")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sku_price").cast("double").alias("value"),
        F.count_distinct("user_id").alias("buyers"),
    )


def user_demographics(users: DataFrame, as_of=AGE_AS_OF) -> DataFrame:
    """Current users by level, gender and age band (``unknown`` when the birthday does not parse)."""
    age = age_years(F.col("birthday"), as_of)
    band = F.when(age.isNull(), F.lit("unknown")).otherwise(age_band(age))
    return users.groupBy("user_level", "gender", band.alias("age_band")).agg(F.count(F.lit(1)).alias("users"))
