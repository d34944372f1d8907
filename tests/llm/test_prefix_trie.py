"""The trie of conversations against one built turn by turn; all turns are made up for the test."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, family int, nodes int"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(found)] for conv, found in turns.items()}
    rebuilt = {}
    for conv in own:
        h = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = tuple(own.get(conv - conv % 20, [])[:h] + own[conv][h:])
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, path in rebuilt.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    found = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return sorted(found, key=lambda row: row[:2])


def test_nodes_are_those_of_a_plain_trie(spark):
    rng = random.Random(3)
    rows = []
    for conv in rng.sample(range(400), 150):
        # Few texts, so that conversations share beginnings of any length and some are equal or part of another.
        rows += [(conv, i, rng.choice(["user", None]), rng.choice(["yes", "no  thanks", "", None])) for i in range(rng.randint(1, 11))]
    rows += [(401, i, "user", "again") for i in range(60)] + [(402, i, "user", "again") for i in range(57)]
    rows += [(7, None, "system", "first"), (7, 0, "user", "twice"), (7, 0, "user", "twice"), (None, 0, "user", "no id")]
    table = spark.createDataFrame([(*row, "x", 1, 1) for row in rows], SCHEMA).repartition(5)
    found = sorted(map(tuple, prefix_trie.trie(table).collect()), key=lambda row: row[:2])
    assert found == plain_trie(rows)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_many_ids_are_hashed_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LISTED_AT_A_TIME", 7)
    rows = spark.range(3000).select((F.col("id") % 2).alias("k"), F.col("id").alias("conv_id")).repartition(9)
    found = dict(map(tuple, prefix_trie.digest_of_ids(rows, ["k"]).collect()))
    assert found == {k: hashlib.sha256(",".join(map(str, range(k, 3000, 2))).encode()).hexdigest() for k in (0, 1)}
