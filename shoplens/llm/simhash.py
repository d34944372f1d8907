"""Near-duplicate documents by SimHash: fingerprints linked when they differ in at most two bits.

A 64-bit fingerprint is cut into four blocks.  Two fingerprints that differ in
at most two bits agree on at least two blocks, so every close pair shares one
of the six pairs of blocks.  Fingerprints are joined on those 32-bit keys and
the Hamming distance of each pair is verified.  Equal texts collapse into one
fingerprint before the join, and a key shared by many different fingerprints is
not paired up: its members are linked through the values one bit away from
them, which two fingerprints share exactly if they differ in at most two bits.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.documents import read_documents, value_of_text
from shoplens.operators.graph import smallest_connected
from shoplens.sources.checkpoints import materialize

SHINGLE_WORDS = 3
SEED = 42
BLOCK_BITS = 16
#: A key with more fingerprints than this is linked through one-bit neighbours instead of pair by pair.
PAIRED_AT_MOST = 16
#: Hashes whose bits are counted at a time.
COUNTED_AT_A_TIME = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the word shingles of a text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if more than half of the shingles' hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_A_TIME):
        part = hashes[i : i + COUNTED_AT_A_TIME].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each row's text; a null text counts as an empty one."""
    return value_of_text("bigint", lambda text: simhash(text, shingle_words))


def _one_bit_away() -> Column:
    """The fingerprint itself and the 64 values one bit away."""
    masks = np.concatenate([[0], np.left_shift(np.int64(1), np.arange(64))]).tolist()
    return F.transform(F.array(*map(F.lit, masks)), lambda mask: F.col("simhash").bitwiseXOR(mask.cast("bigint")))


def links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(simhash, link)``: fingerprints that share a link differ in at most ``max_distance`` bits.

    ``distinct`` has one row per fingerprint.  ``max_distance`` is 2, the
    distance for which four blocks and one-bit neighbours are exact.
    """
    if max_distance != 2:
        raise ValueError("fingerprints are linked at a distance of 2 bits")
    block = [F.shiftrightunsigned("simhash", BLOCK_BITS * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = [
        F.lit(n << 32).bitwiseOR(F.shiftleft(block[i], BLOCK_BITS)).bitwiseOR(block[j])
        for n, (i, j) in enumerate(combinations(range(4), 2))
    ]
    blocks = distinct.select("simhash", F.explode(F.array(*keys)).alias("key"))
    shared = blocks.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(blocks.join(shared, "key"), "simhash_blocks")

    paired = shared.where(F.col("members") <= PAIRED_AT_MOST).select("key", "simhash")
    other = paired.withColumnRenamed("simhash", "other")
    close = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= max_distance
    pairs = (
        paired.join(other, (paired["key"] == other["key"]) & (F.col("simhash") < F.col("other")) & close)
        .select("simhash", "other")
        .distinct()
    )
    by_pair = pairs.select(
        F.explode(F.array("simhash", "other")).alias("node"), F.struct("simhash", "other").alias("link")
    )
    crowded = shared.where(F.col("members") > PAIRED_AT_MOST).select("simhash").distinct()
    near = crowded.select("simhash", F.explode(_one_bit_away()).alias("near"))
    # At most 65 fingerprints lie within one bit of a value, so the set is small.
    by_near = (
        near.groupBy("near")
        .agg(F.collect_set("simhash").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(
            F.explode("nodes").alias("node"),
            F.struct(F.col("near").alias("simhash"), F.col("near").alias("other")).alias("link"),
        )
    )
    return by_pair.unionByName(by_near).withColumnRenamed("node", "simhash")


def groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(simhash, group)``: every fingerprint with the smallest one connected to it.

    ``prints`` is a written table with the column ``simhash``.
    """
    distinct = prints.select("simhash").distinct()
    linked = materialize(links(distinct, max_distance), "simhash_links")
    labels = smallest_connected(linked, "simhash", "link")
    return distinct.join(labels, "simhash", "left").select("simhash", F.coalesce("label", "simhash").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = 2) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Rows with a null doc_id take part in links, and have a null
    component_id only if no row connected to them has an id.  Repeated rows
    give repeated results; other columns of ``docs`` are ignored.
    """
    prints = materialize(docs.select("doc_id", fingerprints(shingle_words).alias("simhash")), "simhash_fingerprints")
    first = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc"))
    members = materialize(groups(prints, max_distance).join(first, "simhash"), "simhash_groups")
    components = members.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    return prints.join(members.join(components, "group"), "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    A row with a null doc_id stays only if its group has no other; of rows
    repeated as a whole one stays.  The rows are written with a number each, so
    that equal rows can be told apart.
    """
    numbered = docs.select(
        F.struct(*docs.columns).alias("doc"),
        fingerprints(shingle_words).alias("simhash"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(numbered, "simhash_rows")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    own = rows.groupBy("simhash").agg(F.min(order).alias("first"))
    found = materialize(groups(rows, max_distance).join(own, "simhash"), "simhash_groups")
    first = found.groupBy("group").agg(F.min("first")["row"].alias("stays"))
    copies = rows.select("simhash", "row").join(found.select("simhash", "group").join(first, "group"), "simhash")
    dropped = materialize(copies.where(F.col("row") != F.col("stays")).select("row"), "simhash_copies")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint as 16 hex digits and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
