"""Mixing sources to target weights: each document is taken a whole number of times, without sorting documents.

A source whose target is 2.3 times its size has every document twice and 30% of
its words a third time.  Which documents those are is decided by a hash of the
document: words are summed by source and hash bucket, the bucket where the
running total crosses the budget is found, and only that bucket is split again,
until a threshold on the hash meets the budget.  A filter on the hash then picks
the documents, so that nothing is sorted and reruns agree.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.documents import read_documents
from shoplens.sources.checkpoints import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Most times that a document may be repeated.
MAX_REPEATS = 3
#: Weights that the sources get in order of their names, again and again.
WEIGHTS = (1, 2, 3)
#: Each level of the histogram splits a bucket into 2 ** BUCKET_BITS.
BUCKET_BITS = 12
LEVELS = 3
HASH_BITS = BUCKET_BITS * LEVELS


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``, one row per source.

    Targets share the sum of all sizes by weight.  A target stops at
    ``max_repeats`` times its source's size, and the excess is shared again by
    weight.  Sources that stop are those with the least room per weight, so
    running sums in that order give the final share of the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    room = F.col("source_size") * max_repeats
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        totals.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place))
        .withColumn("room", room)
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("share", F.col("left") / F.col("weight_left"))
        .withColumn("rank", F.row_number().over(by_room))
    )
    # The first source whose room is enough settles the share for itself and all after it.
    share = F.min(F.when(F.col("share") * F.col("weight") <= F.col("room"), F.struct("rank", "share"))).over(every)
    return ranked.select(
        "source", "source_size", F.least(F.col("room").cast("double"), share["share"] * F.col("weight")).alias("target")
    )


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, its words (0 for a null text), and ``place``, a hash of the document; both names are replaced."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    return docs.withColumns({"size": size, "place": place})


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``repeats`` and ``bound``.

    Every document of the source is taken ``repeats`` times, and once more if its
    ``place`` lies below ``bound``.  ``sized`` needs source, size and place.  Each
    level reads the documents of one bucket per source, so the bound comes within
    a few documents of the target.
    """
    targets = materialize(source_targets(sized, weights, max_repeats), "mixing_targets")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("repeats", repeats.cast("bigint"))
    # The stretch of places that is still open begins at start; words are what is left to take from it.
    opened = targets.select(
        "source",
        F.lit(0).cast("bigint").alias("start"),
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("words"),
    )
    for level in range(LEVELS):
        width = 1 << (HASH_BITS - BUCKET_BITS * (level + 1))
        bucket = F.col("place").bitwiseAND(-width).alias("bucket")
        rows = sized.select("source", "size", bucket)
        if level:
            inside = (F.col("bucket") >= F.col("start")) & (F.col("bucket") < F.col("start") + (width << BUCKET_BITS))
            rows = rows.join(opened, _same_source(rows, opened) & inside).select(rows["source"], "size", "bucket")
        sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
        running = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("total", F.sum("held").over(running))
        left = opened.select("source", "words")
        crossed = sums.join(left, _same_source(sums, left) & (F.col("total") > F.col("words")))
        first = F.min(F.struct("bucket", (F.col("words") - F.col("total") + F.col("held")).alias("words"), "held"))
        opened = crossed.groupBy(sums["source"]).agg(first.alias("first"))
        opened = opened.select("source", F.col("first.bucket").alias("start"), "first.words", "first.held")
        opened = materialize(opened, "mixing_buckets")
    # The last bucket is taken if that comes nearer.  A source without one has nothing to choose from.
    nearest = F.col("start") + (F.col("words") * 2 >= F.col("held")).cast("bigint")
    plan = targets.join(opened, _same_source(targets, opened), "left").select(
        targets["source"], "source_size", "target", "repeats", F.coalesce(nearest, F.lit(0)).alias("bound")
    )
    return materialize(plan, "mixing_plan")


def mixed(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    The plan is a written table of one row per source, so Spark knows its size
    and moves it to the documents while it is small.
    """
    copies = F.col("repeats") + (F.col("place") < F.col("bound")).cast("bigint")
    kept = [sized[c] for c in sized.columns if c not in ("place", "source_size", "target", "copies")]
    return sized.join(plan, _same_source(sized, plan)).select(*kept, plan["source_size"], plan["target"], copies.alias("copies"))


def repeated(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    # Whole rows ride along in one column, so that none of their own columns is replaced.
    rows = docs.select(F.struct(*docs.columns).alias("doc")).select("doc", "doc.doc_id", "doc.text", "doc.source")
    sized = measured(rows)
    plan = mixing_plan(materialize(sized.select("source", "size", "place"), "mixing_sizes"))
    taken = mixed(sized.select("doc", "source", "place"), plan).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's size and target."""
    docs = read_documents(spark, data_dir)
    sized = materialize(measured(docs).select("doc_id", "source", "size", "place"), "mixing_sizes")
    return mixed(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
