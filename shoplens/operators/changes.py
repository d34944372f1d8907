"""Database change log: routing, flattening and the tables kept from it.

A change entry holds the rows one statement changed; each row has a
``before`` and an ``after`` image, a list of (column name, text value).
Entries are ordered by ``seq``; a redelivered entry is an exact copy with
the same ``seq``.  Jobs that keep the latest image per key do not need to
drop copies (the latest of two equal images is the same image); jobs that
report per image drop them on ``(seq, pos)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import mask_phone, to_amount
from shoplens.functions.times import parse_local_datetime

SUBSCRIBED_DB = "shop"
ROWDATA = "ROWDATA"

ORDER_INFO = "order_info"
ORDER_DETAIL = "order_detail"
USER_INFO = "user_info"

# The subscribed changes: (table, operation) pairs published downstream.
SUBSCRIPTIONS = [(ORDER_INFO, "INSERT"), (ORDER_DETAIL, "INSERT"), (USER_INFO, "INSERT"), (USER_INFO, "UPDATE")]

# Column lists of the images, in table order.
ORDER_COLUMNS = [
    "id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
    "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time", "operate_time",
    "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id",
]
DETAIL_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]
# The only user columns the jobs keep; password, phone, e-mail and name are dropped on read.
USER_KEPT_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender"]

BAD_CREATE_TIME = "bad_create_time"


def is_subscribed(table_name: Column, op: Column) -> Column:
    """True for the (table, operation) pairs the downstream jobs consume."""
    cond = F.lit(False)
    for table, operation in SUBSCRIPTIONS:
        cond = cond | ((table_name == F.lit(table)) & (op == F.lit(operation)))
    return cond


def row_images(
    binlog: DataFrame, table: str, ops: list[str], columns: list[str], db: str = SUBSCRIBED_DB, distinct: bool = False
) -> DataFrame:
    """One row per changed row of ``table`` with an operation in ``ops``.

    Output: ``seq, pos`` (0-based row position), ``op, executed_at`` and the
    ``before`` / ``after`` images as ``MAP<STRING,STRING>`` of the named
    ``columns`` only, so that no other value is shuffled.  ``distinct``
    keeps one row per ``(seq, pos)`` when redelivered copies must count once.
    """
    entries = binlog.where(
        (F.col("entry_type") == F.lit(ROWDATA))
        & (F.col("db_name") == F.lit(db))
        & (F.col("table_name") == F.lit(table))
        & F.col("op").isin(ops)
    ).select("seq", "op", "executed_at", F.posexplode("rows").alias("pos", "row"))

    def image(name: str) -> Column:
        return F.map_from_entries(F.filter(name, lambda c: c["name"].isin(columns)))

    images = entries.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "op",
        "executed_at",
        image("row.before").alias("before"),
        image("row.after").alias("after"),
    )
    return images.dropDuplicates(["seq", "pos"]) if distinct else images


def image_value(image: Column, name: str) -> Column:
    """Text value of one column of an image; NULL when absent or SQL NULL."""
    return F.try_element_at(image, F.lit(name))


def route_changes(binlog: DataFrame) -> DataFrame:
    """Subscribed changes flattened to one JSON record per changed row.

    ``topic`` is the table name; ``value`` is the after-image as a JSON object
    of text values, SQL NULL written as an empty string.  Redelivered
    entries count once.
    """
    entries = binlog.where(
        (F.col("entry_type") == F.lit(ROWDATA))
        & (F.col("db_name") == F.lit(SUBSCRIBED_DB))
        & is_subscribed(F.col("table_name"), F.col("op"))
    ).select("seq", "table_name", "executed_at", "rows")
    entries = entries.dropDuplicates(["seq"])
    rows = entries.select("seq", "table_name", "executed_at", F.posexplode("rows").alias("pos", "row"))
    as_text = F.transform("row.after", lambda c: F.struct(c["name"].alias("k"), F.coalesce(c["value"], F.lit("")).alias("v")))
    return rows.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("table_name").alias("topic"),
        F.to_json(F.map_from_entries(as_text)).alias("value"),
        "executed_at",
    )


# ---------------------------------------------------------------- orders


def order_images(binlog: DataFrame, distinct: bool = False) -> DataFrame:
    """Order insert images with every order column as text, plus ``seq, pos, executed_at``."""
    images = row_images(binlog, ORDER_INFO, ["INSERT"], ORDER_COLUMNS, distinct=distinct)
    return images.select("seq", "pos", "executed_at", *[image_value(F.col("after"), c).alias(c) for c in ORDER_COLUMNS])


def decode_orders(images: DataFrame) -> DataFrame:
    """Adds the typed order fields.

    ``total_amount`` becomes DECIMAL(18,2) (NULL if unparseable), the phone is
    masked, ``create_local`` is ``create_time`` as TIMESTAMP_NTZ (NULL if it
    is not a real date-time), ``create_date`` and unpadded ``create_hour``
    derive from it, and ``error`` names the reason a row is rejected.
    """
    create_local = parse_local_datetime(F.col("create_time"))
    return (
        images.withColumn("raw_total_amount", F.col("total_amount"))
        .withColumn("total_amount", to_amount(F.col("total_amount")))
        .withColumn("consignee_tel", mask_phone(F.col("consignee_tel")))
        .withColumn("create_local", create_local)
        .withColumn("create_date", F.to_date(F.col("create_local")))
        .withColumn("create_hour", F.hour(F.col("create_local")).cast("string"))
        .withColumn("error", F.when(F.col("create_local").isNull(), F.lit(BAD_CREATE_TIME)))
    )


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keeps, for every non-NULL ``key``, the row with the greatest ``order`` tuple.

    ``max_by`` over a struct aggregates partially before the shuffle, so a
    key holding a large share of rows is reduced on the map side first.
    """
    cols = list(df.columns)
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_latest")
    )
    return picked.select("_latest.*")


def orders_table(binlog: DataFrame) -> DataFrame:
    """The order table: latest insert image per order id, orders with an unreadable ``create_time`` left out.

    Keeps ``seq, pos, executed_at, create_local`` besides the order columns
    for downstream joins.
    """
    latest = latest_per_key(order_images(binlog), "id", ["seq", "pos"])
    return decode_orders(latest).where(F.col("error").isNull()).drop("error", "raw_total_amount")


ORDER_TABLE_COLUMNS = ORDER_COLUMNS + ["create_date", "create_hour"]


def order_records(orders: DataFrame) -> DataFrame:
    """The order table in its published column order."""
    return orders.select(*ORDER_TABLE_COLUMNS)


# ---------------------------------------------------------------- order lines


def detail_images(binlog: DataFrame, distinct: bool = False) -> DataFrame:
    """Order-line insert images with every line column as text, plus ``seq, pos, executed_at``."""
    images = row_images(binlog, ORDER_DETAIL, ["INSERT"], DETAIL_COLUMNS, distinct=distinct)
    return images.select("seq", "pos", "executed_at", *[image_value(F.col("after"), c).alias(c) for c in DETAIL_COLUMNS])


def decode_details(images: DataFrame) -> DataFrame:
    """Adds ``price`` DECIMAL(18,2) and ``quantity`` INT, NULL when unparseable."""
    return images.withColumn("price", to_amount(F.col("order_price"))).withColumn(
        "quantity", F.col("sku_num").try_cast("int")
    )


def lines_table(binlog: DataFrame) -> DataFrame:
    """Latest insert image per order-line id, typed."""
    return decode_details(latest_per_key(detail_images(binlog), "id", ["seq", "pos"]))


# ---------------------------------------------------------------- users


def user_images(binlog: DataFrame, distinct: bool = False) -> DataFrame:
    """User insert and update images reduced to the five kept fields, plus ``seq, pos, op, executed_at``."""
    images = row_images(binlog, USER_INFO, ["INSERT", "UPDATE"], USER_KEPT_COLUMNS, distinct=distinct)
    return images.select(
        "seq", "pos", "op", "executed_at", *[image_value(F.col("after"), c).alias(c) for c in USER_KEPT_COLUMNS]
    )


def user_dimension(images: DataFrame) -> DataFrame:
    """Current profile per user id: the image with the highest ``(seq, pos)``; deletes are never read."""
    return latest_per_key(images, "id", ["seq", "pos"]).select(*USER_KEPT_COLUMNS)


def user_changes(binlog: DataFrame) -> DataFrame:
    """Per user, how many updates changed the profile and which kept fields they changed.

    A field changed when before and after differ, NULL equal only to NULL.
    """
    updates = row_images(binlog, USER_INFO, ["UPDATE"], USER_KEPT_COLUMNS, distinct=True)

    def changed(name: str) -> Column:
        return ~image_value(F.col("before"), name).eqNullSafe(image_value(F.col("after"), name))

    uid = F.coalesce(image_value(F.col("after"), "id"), image_value(F.col("before"), "id"))
    return (
        updates.select(
            uid.alias("id"),
            "seq",
            changed("user_level").alias("level_changed"),
            changed("gender").alias("gender_changed"),
            changed("birthday").alias("birthday_changed"),
        )
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_if("level_changed").alias("level_changes"),
            F.count_if("gender_changed").alias("gender_changes"),
            F.count_if("birthday_changed").alias("birthday_changes"),
            F.max("seq").alias("last_seq"),
        )
    )

