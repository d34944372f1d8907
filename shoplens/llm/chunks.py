"""Document fingerprints from content-defined chunks, and how much of one text another contains.

A text is cut where a rolling hash of its last bytes has a given pattern, so an
insertion or deletion moves only the cuts next to it.  Cuts are normalised: up to
the wanted size a rarer pattern is needed than beyond it, which keeps chunks near
that size.  The fingerprint is the set of the chunks' digests with their
lengths; the share of a text's length in chunks that another text also has
measures containment.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_hexdigest

from shoplens.llm.documents import read_documents
from shoplens.llm.rolling import rolling_hash

#: Sizes of chunks in bytes.
LEAST, WANTED, MOST = 16, 48, 256
#: Bits of the rolling hash that must be zero before and after the wanted size.
RARE_BITS, COMMON_BITS = 7, 4
#: Documents in a stretch of neighbouring ids, and how many stretches there are at most.
STRETCH_ROWS, MOST_STRETCHES = 2_000, 10_000
#: Where rows without an id stand in the order.
LAST_PLACE = (1 << 63) - 1
FIELDS = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def chunks(data: bytes) -> list[bytes]:
    """Splits bytes at content-defined cuts; together the chunks are the data."""
    if not data:
        return []
    # The middle bits depend on the last 16 bytes only.
    hashes = rolling_hash(np.frombuffer(data, np.uint8)) >> np.uint32(16 - RARE_BITS)
    common = np.flatnonzero((hashes & np.uint32((1 << COMMON_BITS) - 1)) == 0) + 1
    rare = (hashes[common - 1] & np.uint32((1 << RARE_BITS) - 1)) == 0
    found, start = [], 0
    for cut, is_rare in zip(common.tolist(), rare.tolist(), strict=True):
        while cut - start > MOST:
            found.append(data[start : start + MOST])
            start += MOST
        if cut - start >= (LEAST if is_rare else WANTED):
            found.append(data[start:cut])
            start = cut
    while start < len(data):
        found.append(data[start : start + MOST])
        start += MOST
    return found


def digests(text: str) -> dict[str, int]:
    """Digest and length in bytes of each distinct chunk."""
    return {xxh64_hexdigest(chunk): len(chunk) for chunk in chunks(text.encode())}


def fingerprint(found: dict[str, int]) -> str:
    """The digests in order, each with its length in hexadecimal; equal texts have equal fingerprints."""
    return ",".join(f"{digest}:{length:x}" for digest, length in sorted(found.items()))


def containment(one: dict[str, int], other: dict[str, int]) -> float:
    """Share of ``one``'s length in chunks that ``other`` has too; two empty texts contain each other."""
    if not one:
        return float(not other)
    return sum(length for digest, length in one.items() if digest in other) / sum(one.values())


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents dealt into stretches of neighbouring ids, sorted, each stretch followed by the document after it.

    The added row has ``after`` set.  The first document of all follows the last
    stretch.  Rows without an id come last.  The stretches begin at ids that are
    quantiles of all ids, so their number is bounded and they are about even.
    """
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_PLACE))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    stretches = min(MOST_STRETCHES, 1 + rows.count() // STRETCH_ROWS)
    shares = [i / stretches for i in range(stretches)]
    found = rows.agg(F.min("place").alias("first"), F.percentile_approx("place", shares).alias("others")).first()
    starts = np.unique([found.first or 0, *(found.others or [])])

    @F.pandas_udf("array<struct<stretch:int,after:boolean>>")
    def stretches_of(places: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, places, "right") - 1
        begins = starts[own] == places
        return pd.Series(
            [
                [(i, False), ((i - 1) % len(starts), True)] if begin else [(i, False)]
                for i, begin in zip(own.tolist(), begins.tolist(), strict=True)
            ]
        )

    dealt = rows.withColumn("dealt", stretches_of("place")).select("doc_id", "text", "place", F.inline("dealt"))
    return dealt.repartition("stretch").sortWithinPartitions("stretch", "after", "place", "text")


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how much of the text each neighbour contains.

    The edited text has its last half (rounded down, in code points) replaced by
    the beginning of the next document's text, in order of doc_id.  A single
    document is its own next one.  A null text counts as an empty one, and
    repeated ids follow each other in order of their texts.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(FIELDS).fields])
    arrow = to_arrow_schema(schema)

    def compare(doc_id: object, text: str, own: dict[str, int], following: str, next_own: dict[str, int]) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        changed = digests(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        near = containment(own, changed), containment(own, next_own)
        return doc_id, len(text), digest, fingerprint(own), fingerprint(changed), *near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            made = []
            columns = (batch.column(name) for name in ("doc_id", "text", "stretch", "after"))
            for doc_id, text, stretch, after in zip(*columns, strict=True):
                text, stretch = text.as_py(), stretch.as_py()
                own = digests(text)
                if before and before[0] == stretch:
                    made.append(compare(*before[1:], text, own))
                # A start that several rows share was added several times; the first is enough.
                before = None if after.as_py() else (stretch, doc_id.as_py(), text, own)
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=t) for v, t in zip(zip(*made, strict=True), arrow.types, strict=True)], schema=arrow
                )

    return _in_order(docs).mapInArrow(run, schema)


def chunk_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    return compared_with_next(read_documents(spark, data_dir))
