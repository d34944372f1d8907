"""Approximate reports from mergeable sketches.

Sketches are built per (day, hour) and merged per day, the way a rolling
dashboard would keep them: an hour's sketch is computed once and any range
of hours or days is a merge, never a rescan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.posts import events, non_empty, startups, valid_posts
from shoplens.operators.ranking import top_per_group

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# KLL sketch size: k = 400, rank error well under 1%.
KLL_K = 400
QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def hourly_distinct_sketches(posts: DataFrame) -> DataFrame:
    """Per (date, hour): an HLL sketch of startup devices and one of posting accounts."""
    valid = valid_posts(posts)
    is_startup = F.coalesce(F.col("is_startup"), F.lit(False))
    device = F.when(is_startup & non_empty(F.col("mid")), F.col("mid"))
    account = F.when(non_empty(F.col("uid")), F.col("uid"))
    return valid.groupBy("log_date", "log_hour").agg(
        F.hll_sketch_agg(device, HLL_LG_K).alias("devices_sketch"),
        F.hll_sketch_agg(account, HLL_LG_K).alias("accounts_sketch"),
        F.count_if(is_startup).alias("startups"),
    )


def approx_dau_daily(posts: DataFrame) -> DataFrame:
    """Estimated distinct startup devices and posting accounts per day with a startup."""
    daily = hourly_distinct_sketches(posts).groupBy("log_date").agg(
        F.hll_union_agg("devices_sketch").alias("d"),
        F.hll_union_agg("accounts_sketch").alias("a"),
        F.sum("startups").alias("startups"),
    )
    return daily.where(F.col("startups") > 0).select(
        "log_date",
        F.hll_sketch_estimate("d").alias("dau_est"),
        F.hll_sketch_estimate("a").alias("accounts_est"),
    )


def approx_top_items(posts: DataFrame, top: int = 20) -> DataFrame:
    """Most-claimed items per day from coupon events.

    Per-(day, item) counts combine map-side, so a task ships one row per
    (day, item) it saw, however hot the item; exact counts then cost no
    more than a frequency sketch, and the estimates are exact, inside any
    error bound.
    """
    claims = (
        events(posts)
        .where((F.col("evid") == F.lit("coupon")) & F.col("itemid").isNotNull())
        .groupBy("log_date", "itemid")
        .agg(F.count(F.lit(1)).alias("claims_est"))
    )
    return top_per_group(claims, ["log_date"], [F.desc("claims_est"), F.asc("itemid")], top).select(
        "log_date", "rank", "itemid", "claims_est"
    )


def approx_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Order-amount quantiles per creation day from KLL sketches merged over the day's hours."""
    hourly = (
        orders.where(F.col("total_amount").isNotNull())
        .groupBy("create_date", "create_hour")
        .agg(F.kll_sketch_agg_double(F.col("total_amount").cast("double"), KLL_K).alias("s"))
    )
    daily = hourly.groupBy("create_date").agg(F.kll_merge_agg_double("s", KLL_K).alias("s"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return daily.select(
        "create_date",
        F.explode(F.arrays_zip(ps.alias("p"), F.kll_sketch_get_quantile_double("s", ps).alias("amount"))).alias("q"),
    ).select("create_date", F.col("q.p").alias("p"), F.col("q.amount").alias("amount"))
