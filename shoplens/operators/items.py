"""What is ordered and used together: pairs of items, and suggestions learned from them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.posts import non_empty
from shoplens.operators.ranking import top_per_group
from shoplens.sources.checkpoints import materialize

#: Members of a group that one task pairs with the whole group; larger groups are split.
PAIRED_AT_A_TIME = 200
#: Standard deviations by which a pair has to exceed chance before it counts as related.
CLEARLY = 4.0
RELATED_ITEMS = 20
SUGGESTIONS = 10


def pair_counts(members: DataFrame, group: str, member: str) -> DataFrame:
    """``(a, b, together)``: in how many groups two members are found together, a before b in text order.

    ``members`` has each member of a group once.  The members of a large group are dealt
    into shares, and each share is paired with the group by a task of its own.
    """
    sized = members.withColumn("shares", F.ceil(F.count(F.lit(1)).over(Window.partitionBy(group)) / PAIRED_AT_A_TIME))
    left = sized.select(group, F.col(member).alias("a"), F.pmod(F.xxhash64(member), "shares").alias("share"))
    right = sized.select(group, F.col(member).alias("b"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"))
    pairs = left.join(right, [group, "share"]).where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of items found in one order, with the share of either's orders and the lift over chance.

    ``lines`` are the order lines, one per id.  Quantities and repeated lines of an item do not matter.
    """
    named = lines.where(non_empty(F.col("order_id")) & non_empty(F.col("sku_id")))
    baskets = materialize(named.select("order_id", "sku_id").distinct(), "baskets")
    held = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("held"))
    total = baskets.select(F.count_distinct("order_id").alias("total")).scalar()
    pairs = pair_counts(baskets, "order_id", "sku_id")
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("sku_id").alias(side), F.col("held").alias(f"held_{side}")), side)
    return pairs.select(
        F.col("a").alias("sku_a"),
        F.col("b").alias("sku_b"),
        F.col("together").alias("baskets"),
        (F.col("together") / F.col("held_a")).alias("share_a"),
        (F.col("together") / F.col("held_b")).alias("share_b"),
        (F.col("together").cast("double") * total / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift"),
    )


class Suggestions(NamedTuple):
    """A fitted recommender: ``items`` (itemid, place, share) by popularity and ``related`` (itemid, other, gain)."""

    items: DataFrame
    related: DataFrame


def item_use(events: DataFrame) -> DataFrame:
    """``(uid, itemid, uses)`` of behaviour events that name both."""
    named = events.where(non_empty(F.col("uid")) & non_empty(F.col("itemid")))
    return named.groupBy("uid", "itemid").agg(F.count(F.lit(1)).alias("uses"))


def fit_suggestions(use: DataFrame, path: str) -> Suggestions:
    """Learns from ``item_use`` which items are popular and which ones go together, and stores both under ``path``.

    Two items are related if clearly more accounts used both than chance would
    have it; each keeps its ``RELATED_ITEMS`` closest ones.  ``gain`` is how much likelier
    an account uses the other item if it used the first.
    """
    popular = use.groupBy("itemid").agg(F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("accounts"))
    accounts = use.select(F.count_distinct("uid").cast("double").alias("n")).scalar()
    # The catalogue is small beside its use, so one task can number it.
    placed = popular.select("*", F.row_number().over(Window.orderBy(F.desc("uses"), "itemid")).alias("place"))
    placed.select("itemid", "place", "accounts", (F.col("accounts") / accounts).alias("share")).write.mode("overwrite").parquet(f"{path}/items")
    items = use.sparkSession.read.parquet(f"{path}/items")

    pairs = pair_counts(use.select("uid", "itemid"), "uid", "itemid")
    directions = [F.struct(F.col(x).alias("itemid"), F.col(y).alias("other"), "together") for x, y in ("ab", "ba")]
    both = pairs.select(F.inline(F.array(*directions)))
    own = items.select("itemid", "accounts")
    others = items.select(F.col("itemid").alias("other"), "share")
    expected = F.col("accounts") * F.col("share")
    clear = both.join(own, "itemid").join(others, "other").where(F.col("together") > expected + CLEARLY * F.sqrt(expected))
    gained = clear.select("itemid", "other", (F.col("together") / F.col("accounts") - F.col("share")).alias("gain"))
    top_per_group(gained, ["itemid"], [F.desc("gain"), F.col("other")], RELATED_ITEMS).drop("rank").write.mode("overwrite").parquet(f"{path}/related")
    return read_suggestions(use.sparkSession, path)


def read_suggestions(spark: SparkSession, path: str) -> Suggestions:
    return Suggestions(spark.read.parquet(f"{path}/items"), spark.read.parquet(f"{path}/related"))


def popular_open_items(use: DataFrame, items: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """``(uid, itemid, share)``: for each account the ``k`` most popular items that it has not used.

    An account that used n items finds them among the first n + k, so no account meets the whole catalogue.
    """
    wanted = use.groupBy("uid").agg(F.count(F.lit(1)).alias("used")).select(
        "uid", F.explode(F.sequence(F.lit(1), (F.col("used") + k).cast("int"))).alias("place")
    )
    found = wanted.join(items.select("place", "itemid", "share"), "place").join(use.select("uid", "itemid"), ["uid", "itemid"], "left_anti")
    return top_per_group(found, ["uid"], [F.col("place")], k).select("uid", "itemid", "share")


def suggest(use: DataFrame, model: Suggestions, k: int = SUGGESTIONS) -> DataFrame:
    """``(uid, rank, itemid, score)``: the ``k`` items an account is most likely to use next, of those it has not used.

    The score is the item's share of all accounts plus the mean gain from the items
    that the account used.  Accounts with fewer open items get all of them.
    """
    used = use.groupBy("uid").agg(F.count(F.lit(1)).alias("used"))
    related = use.select("uid", "itemid").join(model.related, "itemid").groupBy("uid", F.col("other").alias("itemid")).agg(F.sum("gain").alias("gain"))
    gained = (
        related.join(use.select("uid", "itemid"), ["uid", "itemid"], "left_anti")
        .join(used, "uid")
        .join(model.items.select("itemid", "share"), "itemid")
        .select("uid", "itemid", "share", (F.col("gain") / F.col("used")).alias("gain"))
    )
    both = gained.unionByName(popular_open_items(use, model.items, k).withColumn("gain", F.lit(0.0)))
    scored = both.groupBy("uid", "itemid").agg((F.max("share") + F.max("gain")).alias("score"))
    return top_per_group(scored, ["uid"], [F.desc("score"), F.col("itemid")], k).select("uid", "rank", "itemid", "score")


def suggestion_hits(suggested: DataFrame, use: DataFrame, model: Suggestions, later: DataFrame) -> DataFrame:
    """One row: accounts that later used an item open to them, and the shares that the suggestions and the popular items reached.

    ``later`` is the ``item_use`` of the time after the one learned from.
    """
    known = model.items.select("itemid")
    came = later.select("uid", "itemid").join(known, "itemid", "left_semi").join(use.select("uid").distinct(), "uid", "left_semi")
    came = came.join(use.select("uid", "itemid"), ["uid", "itemid"], "left_anti")
    marked = came
    for name, offer in [("suggested", suggested), ("popular", popular_open_items(use, model.items))]:
        marked = marked.join(offer.select("uid", "itemid", F.lit(1).alias(name)), ["uid", "itemid"], "left")
    by_account = marked.groupBy("uid").agg(F.count("suggested").alias("suggested"), F.count("popular").alias("popular"))
    return by_account.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg((F.col("suggested") > 0).cast("double")).alias("suggested_share"),
        F.avg((F.col("popular") > 0).cast("double")).alias("popular_share"),
    )
