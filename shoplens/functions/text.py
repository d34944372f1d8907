"""Text helpers: phone masking, amounts, search tokens and share formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of 7+ ASCII word characters keeps its first 3 and last 4 around ****.
_PHONE_RUN = r"(\w{3})\w*(\w{4})"
_PHONE_MASK = "$1****$2"

# Search tokens: each Han character alone, or a maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def mask_phone(tel: Column) -> Column:
    """Masks the middle of every run of 7 or more ASCII letters, digits or underscores.

    ``13900001234`` becomes ``139****1234``; shorter runs, empty text and
    NULL are left as they are.
    """
    return F.regexp_replace(tel, _PHONE_RUN, _PHONE_MASK)


def to_amount(text: Column) -> Column:
    """Money text as DECIMAL(18,2); NULL when absent or unparseable."""
    return text.try_cast("decimal(18,2)")


def tokens(text: Column) -> Column:
    """Search tokens of a text: lower-cased, Han characters singly, other letter/digit runs whole.

    NULL text gives an empty array.
    """
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` to two places, half-even on the exact binary value.

    ``format_number`` rounds the double as it is stored (2.675 gives 2.67),
    unlike ``round``; a zero total gives NULL.
    """
    ratio = F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)
    return F.call_function("format_number", ratio, F.lit("###.00")).cast("double")
