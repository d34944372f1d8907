"""App posts: decoding, stamping, routing and de-duplication.

A post is one ``app_log`` row whose body is a JSON object.  Its time is the
collector's receipt time (``received_at``); a clock value sent by the client
is ignored.  All fields are read as text, so page and item ids sent as JSON
numbers become their digits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.defaults import LOCAL_UTC_OFFSET_HOURS
from shoplens.functions.times import epoch_millis, local_date, local_hour, two_digits

STARTUP = "startup"
EVENT = "event"

# Fields a startup carries, and those a behaviour event carries, in record order.
STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
POST_FIELDS = ["type", "mid", "uid", "appid", "area", "os", "ch", "vs", "evid", "pgid", "npgid", "itemid"]

_POST_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in POST_FIELDS]))
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def non_empty(c: Column) -> Column:
    """True when a text field is present and not empty."""
    return c.isNotNull() & (c != F.lit(""))


def decode_posts(
    app_log: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS, keep_body: bool = False
) -> DataFrame:
    """Parses every ``app_log`` row once.

    Output: ``log_offset, received_at, logger_host, ts`` (epoch ms of receipt),
    ``log_date``, ``log_hour`` (two digits), ``malformed`` (body is not a JSON
    object), ``is_startup`` (``type`` is exactly ``startup``) and the post
    fields as text.  Malformed rows keep NULL fields; callers filter on
    ``malformed``.
    ``keep_body`` also passes the raw ``body`` through, for jobs that re-emit it.
    """
    # The parser stops after the first value.  So the body is read as the first of two elements of an array,
    # and the second one, which holds a hash of the body, shows that nothing stood between them.
    mark = F.xxhash64("body").cast("string")
    pair = F.concat(F.lit("["), "body", F.lit(',{"type":"'), mark, F.lit('"}]'))
    listed = F.from_json(pair, _POST_SCHEMA, _STRICT_JSON)

    def whole_object(found: Column) -> Column:
        alone = (F.size(found) == 2) & (F.get(found, F.lit(1))["type"] == mark)
        return F.when(alone, F.get(found, F.lit(0)))

    parsed = F.transform(F.array(listed), whole_object)
    body = ["body"] if keep_body else []
    # The parse sits in a one-row generator so that filters on its fields
    # stay above it: pushed below a plain projection, each filter would
    # inline and re-run the JSON parse.
    df = app_log.select(
        "log_offset", "received_at", "logger_host", *body, F.explode(parsed).alias("j")
    )
    malformed = F.col("j").isNull()
    return df.select(
        "log_offset",
        "received_at",
        "logger_host",
        *body,
        epoch_millis(F.col("received_at")).alias("ts"),
        local_date(F.col("received_at"), offset_hours).alias("log_date"),
        two_digits(local_hour(F.col("received_at"), offset_hours)).alias("log_hour"),
        malformed.alias("malformed"),
        (F.col("j.type") == F.lit(STARTUP)).alias("is_startup"),
        *[F.col(f"j.{f}").alias(f) for f in POST_FIELDS],
    )


def valid_posts(posts: DataFrame) -> DataFrame:
    """Decoded posts whose body is a JSON object."""
    return posts.where(~F.col("malformed"))


def startups(posts: DataFrame) -> DataFrame:
    """Startup posts (``type`` exactly ``startup``), every delivery kept."""
    return posts.where(~F.col("malformed") & F.coalesce(F.col("is_startup"), F.lit(False)))


def events(posts: DataFrame) -> DataFrame:
    """Behaviour events: every valid post that is not a startup, a missing or odd-cased type included."""
    return posts.where(~F.col("malformed") & ~F.coalesce(F.col("is_startup"), F.lit(False)))


def startup_records(posts: DataFrame) -> DataFrame:
    """Typed startup records keyed by ``log_offset``."""
    return startups(posts).select("log_offset", *STARTUP_FIELDS, "log_date", "log_hour", "ts")


def event_records(posts: DataFrame) -> DataFrame:
    """Typed behaviour-event records keyed by ``log_offset``."""
    return events(posts).select("log_offset", *EVENT_FIELDS, "log_date", "log_hour", "ts")


def stamp_body(body: Column, ts_millis: Column) -> Column:
    """The JSON object of ``body`` with ``ts`` set to ``ts_millis``, every other field kept.

    The object is read as ``MAP<STRING, VARIANT>`` so that numbers, nested
    objects and unknown fields survive unchanged.  An object with a repeated
    key has no such map: its text stays as it is, and ``ts`` is put last, where
    readers let it replace an earlier one.  ``body`` has to be an object.
    """
    obj = F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")
    without_ts = F.map_filter(obj, lambda k, _: k != F.lit("ts"))
    stamped = F.to_json(F.map_concat(without_ts, F.create_map(F.lit("ts"), F.parse_json(ts_millis.cast("string")))))
    opened = F.regexp_replace(body, r"\}\s*$", "")
    return F.coalesce(stamped, F.concat(opened, F.lit(',"ts":'), ts_millis.cast("string"), F.lit("}")))


def route_posts(posts_with_body: DataFrame) -> DataFrame:
    """Stamps each post with its receipt time and picks its topic.

    Input: ``decode_posts(..., keep_body=True)``.  ``topic`` is ``startup``
    when ``type`` is exactly ``startup`` and ``event`` otherwise; malformed
    bodies get NULL topic and value and ``malformed`` true.
    """
    ok = ~F.col("malformed")
    topic = F.when(ok, F.when(F.coalesce(F.col("is_startup"), F.lit(False)), F.lit(STARTUP)).otherwise(F.lit(EVENT)))
    return posts_with_body.select(
        "log_offset",
        topic.alias("topic"),
        F.when(ok, stamp_body(F.col("body"), F.col("ts"))).alias("value"),
        "log_date",
        "malformed",
    )


def dedup_deliveries(app_log: DataFrame) -> DataFrame:
    """One row per distinct post: the first delivery and the number of deliveries.

    Two rows are the same post when ``received_at``, ``logger_host`` and
    ``body`` are equal.  The grouping aggregates partially on the map side,
    so repeated deliveries inside a partition collapse before the shuffle.
    """
    return app_log.groupBy("received_at", "logger_host", "body").agg(
        F.min("log_offset").alias("log_offset"), F.count(F.lit(1)).alias("copies")
    ).select("log_offset", "received_at", "logger_host", "body", "copies")
