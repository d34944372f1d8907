"""A trie of conversations: which beginnings they share, and how many words that sharing saves.

A node is a distinct beginning, a sequence of turns; its members are the
conversations that start with it.  Each conversation is cut into blocks of
``BLOCK_TURNS`` turns, and conversations are grouped by the digests of their
successive blocks first.  Only in blocks where siblings diverge are single turns
compared, to find where exactly.

A node belongs to its smallest member.  A conversation's own nodes are the last
ones of its path, so the depth of the first one tells what it adds to every node
above: new words, perhaps a leaf, perhaps a child.  Totals of subtrees are
therefore plain sums over members, which combine before they are shuffled, and
no step follows the depth of the trie.

Beginnings are told apart by 128-bit digests: the XOR of one hash per turn and
its place.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize
from shoplens.sources.tables import table_path

BLOCK_TURNS = 4
#: Every so many conversations continue the first of them.
FAMILY = 20
#: Nodes with more than this share of all nodes as children, of which there are few, are looked up apart.
CROWDED_SHARE = 1 / 10_000
#: Numbers joined into one row before they are hashed.
LISTED_AT_A_TIME = 2_000

NODE = ["depth", "p1", "p2"]
WORD = r"[^\x20\x09-\x0D]+"


def turns_of(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, g1, g2, words)``: the turns of every conversation, numbered from 1, as hashes and word counts.

    Turns are in order of ``turn``, nulls first; equal ones in order of role and text.  A null role or text is an
    empty one, and rows without a conv_id take no part.
    """
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        family.cast("bigint").alias("family"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Families stay together from here on, so that nothing needs another shuffle.
    own = Window.partitionBy("family", "conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.repartition("family").select(
        "family",
        "conv_id",
        F.row_number().over(own).alias("place"),
        F.xxhash64(F.lit(1), "role", "text").alias("g1"),
        F.xxhash64(F.lit(2), "role", "text").alias("g2"),
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
    )


def continued(turns: DataFrame) -> DataFrame:
    """Conversations that begin like the first of their family.

    Conversation c takes the first h turns of c - c % 20, h being crc32(c) % 4,
    in place of its own first h; every conversation also gets a row of place 0, its
    empty beginning.
    """

    def borrowed(conv_id: Column) -> Column:
        return F.crc32(conv_id.cast("string").cast("binary")) % 4

    members = F.collect_set("conv_id").over(Window.partitionBy("family"))
    is_first = F.col("conv_id") == F.col("family")
    takers = F.when(is_first, F.filter("members", lambda c: borrowed(c) >= F.col("place"))).otherwise(F.array())
    own = F.when(F.col("place") > borrowed(F.col("conv_id")), F.array("conv_id")).otherwise(F.array())
    root = F.when(F.col("place") == 1, F.array("conv_id")).otherwise(F.array())

    def parts(convs: Column, part: int) -> Column:
        return F.transform(convs, lambda c: F.struct(c.alias("conv"), F.lit(part).alias("part")))

    spread = turns.withColumn("members", members).select(
        "family", "place", "g1", "g2", "words", F.inline(F.concat(parts(root, 0), parts(takers, 1), parts(own, 2)))
    )
    is_root = F.col("part") == 0
    return spread.select(
        "family",
        F.col("conv").alias("conv_id"),
        "part",
        "place",
        *[F.when(~is_root, F.col(c)).otherwise(0).alias(c) for c in ("g1", "g2", "words")],
    )


def blocks_of(turns: DataFrame) -> DataFrame:
    """One row per conversation and block, with the digest of every beginning that ends in it.

    ``before`` is the beginning up to the block, ``nodes`` those that end in it,
    each with the words from its last turn on; ``length`` is the conversation's number
    of turns.  The empty beginning has a block of its own.
    """
    own = Window.partitionBy("family", "conv_id").orderBy("part", "place")
    whole = Window.partitionBy("family", "conv_id")
    depth = F.col("depth")
    numbered = turns.withColumn("depth", F.row_number().over(own) - 1)
    hashed = numbered.select(
        "family",
        "conv_id",
        "part",
        "place",
        "depth",
        "words",
        *[F.when(depth > 0, F.xxhash64(F.lit(i), "depth", "g1", "g2")).otherwise(0).alias(f"e{i}") for i in (1, 2)],
    )
    running = own.rowsBetween(Window.unboundedPreceding, 0)
    beginnings = hashed.select(
        "family",
        "conv_id",
        "depth",
        F.bit_xor("e1").over(running).alias("p1"),
        F.bit_xor("e2").over(running).alias("p2"),
        "e1",
        "e2",
        (F.sum("words").over(whole) - F.sum("words").over(running) + F.col("words")).alias("rest"),
        (F.count(F.lit(1)).over(whole) - 1).alias("length"),
    )
    block = F.ceil(depth / BLOCK_TURNS).cast("int")
    first = F.struct(
        (depth - 1).alias("depth"), F.col("p1").bitwiseXOR(F.col("e1")).alias("p1"), F.col("p2").bitwiseXOR(F.col("e2")).alias("p2")
    )
    rows = beginnings.groupBy("family", "conv_id", block.alias("block"), "length").agg(
        F.min(first).alias("before"), F.sort_array(F.collect_list(F.struct(*NODE, "rest"))).alias("nodes")
    )
    return rows.select("conv_id", "length", "before", "nodes")


def first_own_nodes(blocks: DataFrame) -> DataFrame:
    """For every conversation that has nodes of its own: the first one's depth, parent and rest of words, and whether the last is a leaf."""
    end = F.element_at("nodes", -1)
    by_block = (
        blocks.select("conv_id", "length", "before", "nodes", *[end[c].alias(c) for c in NODE])
        .groupBy(*NODE)
        .agg(
            F.min(F.struct("conv_id", "before", "nodes")).alias("owner"),
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("length") == F.col("depth")).alias("ended"),
            F.max("length").alias("longest"),
        )
        .select("owner.*", "depth", "members", "ended", "longest")
    )
    # Siblings diverge in a block that not all who got there share, or whose beginning belongs to another conversation.
    above = Window.partitionBy("conv_id").orderBy("depth")
    arrived = F.lag(F.col("members") - F.col("ended")).over(above)
    judged = by_block.withColumn("diverges", F.coalesce(F.col("members") < arrived, F.lit(True)))

    parents = F.concat(F.array("before"), F.transform("nodes", lambda n: F.struct(*[n[c].alias(c) for c in NODE])))
    single_turns = (
        judged.where("diverges")
        .select("conv_id", "longest", F.inline(F.arrays_zip("nodes", F.slice(parents, 1, F.size("nodes")).alias("parents"))))
        .groupBy(*[F.col("nodes")[c].alias(c) for c in NODE])
        .agg(F.min(F.struct("conv_id", "nodes.rest", "parents")).alias("owner"), F.max("longest").alias("longest"))
        .select("owner.conv_id", "depth", "owner.rest", F.col("owner.parents").alias("parent"), (F.col("longest") == F.col("depth")).alias("leaf"))
    )
    whole_blocks = judged.where("not diverges").select(
        "conv_id",
        F.col("nodes")[0]["depth"].alias("depth"),
        F.col("nodes")[0]["rest"].alias("rest"),
        F.col("before").alias("parent"),
        (F.col("longest") == F.col("depth")).alias("leaf"),
    )
    return single_turns.unionByName(whole_blocks).groupBy("conv_id").agg(
        F.min("depth").alias("first_own"),
        F.max("rest").alias("new_words"),
        F.min("parent").alias("parent"),
        F.max("leaf").alias("leaf"),
    )


def nodes_of(blocks: DataFrame, own: DataFrame) -> DataFrame:
    """Every node with its smallest member and the totals over its members and its subtree."""
    joined = blocks.select("conv_id", "length", "nodes").join(own.drop("parent"), "conv_id", "left")
    beginnings = joined.select("conv_id", "length", "first_own", "new_words", "leaf", F.inline("nodes"))
    adds_child = (F.col("first_own") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))
    return beginnings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if(adds_child).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(F.col("rest") - F.least("rest", F.coalesce("new_words", F.lit(0)))).alias("saved_tokens"),
    )


def parents_of(own: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(conv_id, first_own, above)``: whose node is the parent of each conversation's first own node.

    Very many conversations may branch off one node.  Such nodes are few, as all
    children together are no more than all nodes, so they are broadcast.
    """
    asked = own.select("conv_id", "first_own", *[F.col("parent")[c].alias(c) for c in NODE])
    owner = nodes.select(*NODE, F.col("conv_id").alias("above"), "n_children")
    most = F.lit(nodes.count() * CROWDED_SHARE)
    crowded = owner.where(F.col("n_children") > most).drop("n_children")
    others = owner.where(F.col("n_children") <= most).drop("n_children")
    found = asked.join(F.broadcast(crowded), NODE, "left")
    plain = found.where("above is null").drop("above").join(others, NODE, "left")
    return found.where("above is not null").unionByName(plain).select("conv_id", "first_own", "above")


def digest_of_ids(rows: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``ends_sha256``, the SHA-256 of the key's conv_ids in ascending order, joined by commas.

    A key may have any number of ids: sorted runs of them are joined first,
    wherever they lie, and the runs of one key are then hashed one after the other.
    """
    names = ", ".join(f"{c} bigint" for c in key)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(len(key))), strict=True))
            ids = batch.column(len(key)).to_pylist()
            starts = [i for i in range(len(ids)) if i == 0 or keys[i] != keys[i - 1]]
            cuts = sorted({c for a, b in zip(starts, [*starts[1:], len(ids)], strict=True) for c in range(a, b, LISTED_AT_A_TIME)})
            lists = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
            columns = [pa.array(v, pa.int64()) for v in zip(*[(*keys[a], ids[a]) for a in cuts], strict=True)]
            if cuts:
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lists)], names=[*key, "first", "ids"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            columns = [batch.column(i).to_pylist() for i in range(len(key))]
            for *own, ids in zip(*columns, batch.column(len(key) + 1).to_pylist(), strict=True):
                if own == current:
                    digest.update(f",{ids}".encode())
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = own, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*done, strict=True)], names=[*key, "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, digest.hexdigest())], names=[*key, "ends_sha256"])

    keys = [F.col(c).cast("bigint").alias(c) for c in key]
    ordered = rows.select(*keys, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    listed = ordered.mapInArrow(runs, f"{names}, first bigint, ids string")
    return listed.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(hashes, f"{names}, ends_sha256 string")


def trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations`` (``conv_id, turn, role, text``), each under its smallest member and depth.

    Besides the totals of a node, ``ends_sha256`` is a digest of the members that
    end there.  Repeated rows are turns of their own; other columns are ignored; an empty table has no nodes.
    """
    blocks = materialize(blocks_of(continued(turns_of(conversations))), "conversation_blocks")
    own = materialize(first_own_nodes(blocks), "conversation_owners")
    nodes = materialize(nodes_of(blocks, own), "conversation_nodes")
    last = F.element_at("nodes", -1)
    ended = blocks.where(last["depth"] == F.col("length")).select("conv_id", *[last[c].alias(c) for c in NODE])
    # A first own node lies right below one of another conversation, every other node below one of the same.
    with_parent = nodes.join(parents_of(own, nodes), "conv_id", "left")
    above = F.when(F.col("depth") == F.col("first_own"), F.col("above")).otherwise(F.col("conv_id"))
    return with_parent.join(digest_of_ids(ended, NODE), NODE, "left").select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        above.alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie over the whole conversations table."""
    return trie(spark.read.parquet(table_path(data_dir, "conversations")))
