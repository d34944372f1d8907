"""The documents table, and a way to run a function of texts over it in Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.sources.tables import table_path

#: Bytes of text handed to one call at a time, so that many long texts never meet in memory.
CALL_BYTES = 2_000_000

#: ASCII letters in lower case and digits stay; other ASCII characters separate words.
_SEPARATED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def plain_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8: runs of ASCII letters, in lower case, digits and characters beyond ASCII."""
    return text.encode().translate(_SEPARATED).split()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def doc_id_remainder(n: int = 5) -> Column:
    """crc32 of the document id as text, modulo ``n``: the fold a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def hashed_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the rows, picked by a hash of doc_id so that every run picks the same.

    A threshold on the hash leaves about that many rows before they are put in order.
    """
    share = min(1.0, 1.1 * most / max(1, rows.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    return rows.where(place < int(share * (1 << 40))).orderBy(place, *rows.columns).limit(most)


def runs_of_texts(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Splits a column into runs ``(start, end)`` of about ``most`` bytes, one text at least."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        size += length
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    docs: DataFrame,
    fields: str,
    work: Callable[[list[str]], Sequence],
    keep: Sequence[str] = ("doc_id",),
    call_bytes: int = CALL_BYTES,
) -> DataFrame:
    """The ``keep`` columns of every document with the columns ``fields`` (a DDL string) that ``work`` makes.

    ``work`` gets a list of texts (a null text as an empty one) and returns one
    sequence per field.  Nothing is shuffled and no other column is read.
    """
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text to map"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([*rows.schema.fields[:-1], *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            for a, b in runs_of_texts(texts, call_bytes):
                made = work(texts.slice(a, b - a).to_pylist())
                kept = [batch.column(i).slice(a, b - a).cast(arrow.field(i).type) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(v, type=arrow.field(len(keep) + i).type) for i, v in enumerate(made))],
                    schema=arrow,
                )
            # Idle workers keep what they once took unless it is given back.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def value_of_text(kind: str, work: Callable[[str], object]) -> Column:
    """One value per row, computed from its text (a null one as an empty one).

    Only the text goes to Python, so this suits tables whose other columns, or the text itself, are needed later.
    """

    @F.pandas_udf(kind)
    def value(texts: pd.Series) -> pd.Series:
        return texts.map(work)

    return value(F.coalesce("text", F.lit("")))
