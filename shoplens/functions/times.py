"""Time helpers that do not depend on the session time zone.

Local dates and hours are computed from epoch microseconds with a fixed
offset, so a job gives the same answer whatever ``spark.sql.session.timeZone``
the caller runs with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.defaults import LOCAL_UTC_OFFSET_HOURS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(col: Column, n: int) -> Column:
    """Integer floor division of a BIGINT column by a positive constant."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("bigint")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP."""
    return F.unix_millis(ts)


def _local_micros(ts: Column, offset_hours: int) -> Column:
    return F.unix_micros(ts) + F.lit(offset_hours * MICROS_PER_HOUR)


def local_date(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    return F.date_from_unix_date(floor_div(_local_micros(ts, offset_hours), MICROS_PER_DAY).cast("int"))


def local_hour(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Hour of day (0-23, INT) of an instant at a fixed UTC offset."""
    return F.pmod(floor_div(_local_micros(ts, offset_hours), MICROS_PER_HOUR), F.lit(24)).cast("int")


def local_minute(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Minute of hour (0-59, INT) of an instant at a fixed UTC offset."""
    return F.pmod(floor_div(_local_micros(ts, offset_hours), MICROS_PER_MINUTE), F.lit(60)).cast("int")


def two_digits(n: Column) -> Column:
    """Zero-padded two-digit text of a small integer ("05")."""
    return F.lpad(n.cast("string"), 2, "0")


def local_minute_label(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm`` of an instant at a fixed UTC offset."""
    return F.concat(
        local_date(ts, offset_hours).cast("string"),
        F.lit(" "),
        two_digits(local_hour(ts, offset_hours)),
        F.lit(":"),
        two_digits(local_minute(ts, offset_hours)),
    )


def truncate_to_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, as TIMESTAMP."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


_LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_LOCAL_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_local_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; NULL when it is not a real date-time.

    Empty text, ``0000-00-00 00:00:00`` and impossible dates give NULL.
    """
    return F.when(text.rlike(_LOCAL_DATETIME), text.try_cast("timestamp_ntz"))


def parse_local_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as DATE; NULL when it is not a real date (``0000-00-00``)."""
    return F.when(text.rlike(_LOCAL_DATE), text.try_cast("date"))


def local_datetime_epoch_seconds(ntz: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Epoch seconds of a local TIMESTAMP_NTZ read at a fixed UTC offset."""
    return (
        F.unix_date(F.to_date(ntz)).cast("bigint") * F.lit(86_400)
        + F.hour(ntz) * F.lit(3_600)
        + F.minute(ntz) * F.lit(60)
        + F.second(ntz)
        - F.lit(offset_hours * 3_600)
    )


def age_years(birthday: Column, as_of) -> Column:
    """Whole years from a ``yyyy-MM-dd`` birthday to ``as_of``: elapsed days / 365, truncated.

    A 365-day year runs slightly ahead of calendar age; NULL when the
    birthday does not parse.
    """
    days = F.datediff(F.lit(as_of).cast("date"), parse_local_date(birthday))
    return (days / F.lit(365)).cast("int")


def hour_map(hour: str, value: str) -> Column:
    """Aggregate folding (hour, value) rows into a sparse ``MAP<hour, value>``; hours without rows are absent."""
    return F.map_from_entries(F.collect_list(F.struct(F.col(hour), F.col(value))))
