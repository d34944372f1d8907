"""Scores of buyers by how recently, how often and for how much they ordered."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.posts import non_empty
from shoplens.sources.checkpoints import materialize

LEVELS = 5


def score(rows: DataFrame, measure: Column, levels: int = LEVELS) -> Column:
    """A score from 1 to ``levels``: 1 + levels * w / n rounded down, where w of the n rows have a smaller ``measure``.

    Rows of one value share a score.  The distinct values are counted and put in order in
    ranges, each by its own task; only the values at which the score rises reach Spark's driver.
    ``rows`` should be a written table.
    """
    counts = rows.groupBy(measure.alias("value")).agg(F.count(F.lit(1)).alias("held"))
    ranges = materialize(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "measured_values")
    # One row per range, however many buyers there are.
    in_order, whole = Window.orderBy("range"), Window.partitionBy()
    totals = ranges.groupBy("range").agg(F.sum("held").alias("held")).select(
        "range",
        F.sum("held").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.sum("held").over(whole).alias("all"),
    )
    below = F.sum("held").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    smaller = F.coalesce(F.col("earlier"), F.lit(0)) + F.coalesce(below, F.lit(0))
    placed = ranges.join(F.broadcast(totals), "range").select("value", "all", smaller.alias("smaller"))
    rises = placed.agg(*(F.min(F.when(levels * F.col("smaller") >= k * F.col("all"), F.col("value"))) for k in range(1, levels))).first()
    return sum((F.when(measure >= F.lit(value), 1).otherwise(0) for value in rises if value is not None), F.lit(1)).cast("int")


def customer_segments(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Every buyer of the order table with an order before ``as_of``, with three scores from 1 (worst) to 5 (best)."""
    buyers = (
        orders.where(non_empty(F.col("user_id")) & (F.col("create_date") < F.lit(as_of)))
        .groupBy("user_id")
        .agg(
            F.date_diff(F.lit(as_of), F.max("create_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias("amount"),
        )
    )
    buyers = materialize(buyers, "buyers")
    return buyers.select(
        "*",
        score(buyers, -F.col("recency_days")).alias("recency_score"),
        score(buyers, F.col("orders")).alias("orders_score"),
        score(buyers, F.col("amount")).alias("amount_score"),
    )
