"""Ordering helpers: a distributed global rank, pages and top-k per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds a 1-based rank over the whole DataFrame in ``order`` (which must be a total order).

    No single task sees all rows: the rows are range-partitioned on the
    order, sorted within partitions and numbered locally; a per-partition
    count (one row per partition) is prefix-summed and broadcast back as
    each partition's starting rank.  The numbered rows are written once and
    both uses read that copy, so they agree on the partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_row_id", _ROW_BITS)).withColumn(
        "_local", F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    )
    ordered = materialize(ordered, "ranked_rows")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_start")
    # One row per range partition: a bounded broadcast.
    ranked = ordered.join(F.broadcast(starts), "_part")
    return ranked.withColumn(rank_col, (F.col("_start") + F.col("_local") + F.lit(1)).cast("int")).drop(
        "_row_id", "_part", "_local", "_start"
    )


def page(df: DataFrame, order: list[Column], offset: int, size: int, rank_col: str = "rank") -> DataFrame:
    """Rows at 0-based positions ``offset`` .. ``offset + size - 1`` of ``order``, with their 1-based rank.

    ``orderBy().offset().limit()`` plans as a per-partition top-(offset+size)
    followed by one small merge, so a page never sorts the whole input.
    """
    if size <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    top = df.orderBy(*order).offset(offset).limit(size)
    return top.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a map-side group limit before
    the shuffle, so each task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k)).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
