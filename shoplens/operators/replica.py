"""What the change log does to the rows of the shop's tables.

Every changed row becomes one or two effects: it stores an image under the
row's id, or removes an id.  Effects are ordered by ``(seq, pos, step)``, and the
last effect of an id decides what is left of it, whatever order they arrive in.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import mask_phone
from shoplens.operators.changes import ORDER_INFO, ROWDATA, SUBSCRIBED_DB, USER_INFO, USER_KEPT_COLUMNS, image_value
from shoplens.sources.keyed import resolve

NO_ID = "image_without_id"
EFFECT_KEY = ["table_name", "id"]
EFFECT_ORDER = ["seq", "pos", "step"]


def _protected(image: Column, table_name: Column) -> Column:
    """An image as it may be stored: users without contact data and passwords, orders with a masked phone."""
    people = F.map_filter(image, lambda name, _: name.isin(USER_KEPT_COLUMNS))
    masked = F.transform_values(image, lambda name, value: F.when(name == F.lit("consignee_tel"), mask_phone(value)).otherwise(value))
    return F.when(table_name == F.lit(USER_INFO), people).when(table_name == F.lit(ORDER_INFO), masked).otherwise(image)


def changed_rows(binlog: DataFrame, db: str = SUBSCRIBED_DB) -> DataFrame:
    """Every row changed in database ``db``: ``table_name, op, seq, pos, executed_at``, its image, the one before, and the ids of both.

    The image is the one that has to name the row: the after-image, or for a
    deletion the before-image.
    """
    entries = binlog.where(
        (F.col("entry_type") == F.lit(ROWDATA)) & (F.col("db_name") == F.lit(db)) & F.col("op").isin("INSERT", "UPDATE", "DELETE")
    )
    rows = entries.select("table_name", "op", "seq", "executed_at", F.posexplode("rows").alias("pos", "row"))
    deleted = F.col("op") == F.lit("DELETE")
    images = rows.select(
        "table_name", "op", "seq", "pos", "executed_at",
        F.map_from_entries(F.when(deleted, F.col("row.before")).otherwise(F.col("row.after"))).alias("image"),
        F.map_from_entries("row.before").alias("old_image"),
        F.get(F.filter("row.before", lambda c: c["name"] == F.lit("id")), F.lit(0))["value"].alias("old_id"),
    )
    return images.withColumn("id", image_value(F.col("image"), "id"))


def table_effects(rows: DataFrame) -> DataFrame:
    """What ``changed_rows`` store and remove: ``table_name, id, image`` (NULL if removed) ``, seq, pos, step, changed_at``.

    An update that changes an id removes the old one and stores the new one.
    """
    stores = F.struct(F.col("id").alias("id"), F.when(F.col("op") != F.lit("DELETE"), _protected(F.col("image"), F.col("table_name"))).alias("image"), F.lit(1).alias("step"))
    removes = F.struct(F.col("old_id").alias("id"), F.lit(None).cast("map<string,string>").alias("image"), F.lit(0).alias("step"))
    moved = (F.col("op") == F.lit("UPDATE")) & (F.col("old_id") != F.col("id"))
    effects = F.when(moved, F.array(removes, stores)).otherwise(F.array(stores))
    named = rows.where(F.col("id").isNotNull())
    return named.select("table_name", "seq", "pos", F.col("executed_at").alias("changed_at"), F.inline(effects))


def unnamed_rows(rows: DataFrame) -> DataFrame:
    """Changed rows whose image has no id, with the reason; of their columns only the names are kept."""
    return rows.where(F.col("id").isNull()).select(
        "table_name", "op", "seq", "pos", F.lit(NO_ID).alias("reason"), F.map_keys("image").alias("columns")
    )


def last_effects(effects: DataFrame) -> DataFrame:
    """The last effect per table and id, removals included."""
    # Maps cannot be compared, but they may ride along.
    return resolve(effects, EFFECT_KEY, EFFECT_ORDER)


def current_rows(effects: DataFrame) -> DataFrame:
    """The rows left in each table: ``table_name, id, image, seq, changed_at``."""
    return last_effects(effects).where(F.col("image").isNotNull()).select("table_name", "id", "image", "seq", "changed_at")


def contradictions(rows: DataFrame) -> DataFrame:
    """Changed rows that contradict what the changes before them stored: ``seq, pos, table_name, id, kind, differing``.

    An insert of a stored id "exists" already.  An update or deletion names the row it
    replaces: "gone" if that was removed, and "differs", in the columns listed, if another image is
    stored.  Ids that were never stored say nothing, as a log may start midway.  Repeated
    entries count once.
    """
    op, moved = F.col("op"), ~F.col("old_id").eqNullSafe(F.col("id"))
    nothing = F.lit(None).cast("map<string,string>")

    def step(number: int, of: str, judged: Column, stored: Column, changes: Column) -> Column:
        return F.struct(
            F.lit(number).alias("step"), F.col(of).alias("id"), judged.alias("judged"), stored.alias("stored"), changes.alias("changes")
        )

    yes, no = F.lit(True), F.lit(False)
    put = step(1, "id", op == F.lit("INSERT"), F.col("image"), yes)
    # A row whose new image has no id is not applied, but what it claims to replace still counts.
    leave = step(0, "old_id", yes, nothing, F.col("id").isNotNull())
    steps = (
        F.when(op == F.lit("INSERT"), F.array(put))
        .when(op == F.lit("DELETE"), F.array(step(0, "old_id", yes, nothing, yes)))
        .when(moved, F.array(leave, put))
        .otherwise(F.array(step(0, "old_id", yes, F.col("image"), yes)))
    )
    steps = rows.select("table_name", "op", "seq", "pos", "old_image", F.inline(steps)).where(F.col("id").isNotNull())
    history = Window.partitionBy("table_name", "id").orderBy("seq", "pos", "step")
    place = F.struct("seq", "pos", "step")
    once = steps.withColumn("again", place.eqNullSafe(F.lag(place).over(history))).where(~F.col("again"))

    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    left = F.last(F.when(F.col("changes"), F.struct("stored")), ignorenulls=True).over(earlier)["stored"]
    known = F.coalesce(F.max(F.col("stored").isNotNull()).over(earlier), no)
    judged = once.select("*", left.alias("left"), known.alias("known")).where(F.col("judged") & F.col("known"))

    names = F.array_union(F.map_keys("left"), F.map_keys("old_image"))
    same = lambda name: (
        F.map_contains_key("left", name)
        & F.map_contains_key("old_image", name)
        & F.col("left")[name].eqNullSafe(F.col("old_image")[name])
    )
    inserted, there = op == F.lit("INSERT"), F.col("left").isNotNull()
    differing = F.when(~inserted & there, F.array_sort(F.filter(names, lambda name: ~same(name)))).otherwise(F.array().cast("array<string>"))
    kind = (
        F.when(inserted & there, F.lit("exists"))
        .when(~inserted & ~there, F.lit("gone"))
        .when(F.size("differing") > 0, F.lit("differs"))
    )
    return (
        judged.withColumn("differing", differing)
        .select("seq", "pos", "table_name", "id", kind.alias("kind"), "differing")
        .where(F.col("kind").isNotNull())
    )
