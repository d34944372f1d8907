"""Connected components of things that share a group, such as accounts linked by shared devices.

Label propagation runs as DataFrame joins and ``min`` aggregates until no
label changes.  Plain propagation needs as many rounds as the widest
component is long, so every round also jumps each label to its label's
label, which shortens chains quickly.  Each round's labels are written once
under the session's checkpoint folder and read back: the plan never grows,
and a lost executor only repeats its own round.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoplens.operators.posts import non_empty
from shoplens.sources.checkpoints import materialize


def account_device_edges(posts: DataFrame) -> DataFrame:
    """Distinct (uid, mid) pairs of valid posts with both ids present."""
    return (
        posts.where(~F.col("malformed") & non_empty(F.col("uid")) & non_empty(F.col("mid")))
        .select("uid", "mid")
        .distinct()
    )


def smallest_connected(links: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, label)``: each node with the smallest node connected to it through shared groups.

    ``links`` holds one row per node and group it belongs to, and is read
    several times, so it should be a written table.  Labels only ever
    decrease, so the rounds end by themselves.
    """
    labels = materialize(links.select(node).distinct().withColumn("label", F.col(node)), "component_labels")
    for n in count(1):
        # Smallest label among the nodes of each group, then back to the nodes.
        group_label = links.join(labels, node).groupBy(group).agg(F.min("label").alias("label"))
        via_groups = links.join(group_label, group).groupBy(node).agg(F.min("label").alias("cand"))
        stepped = labels.join(via_groups, node, "left").select(
            node, F.col("label").alias("old"), F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        # Pointer jump: adopt the label of the node named by the label.
        jump = stepped.select(F.col(node).alias("label"), F.col("label").alias("jumped"))
        new_labels = stepped.join(jump, "label", "left").select(
            node, "old", F.least("label", F.coalesce("jumped", "label")).alias("label")
        )
        # The write itself counts changed labels; only zero against non-zero
        # matters, which a retried task cannot turn around.
        changes = Observation(f"component_round_{n}")
        new_labels = new_labels.observe(changes, F.count_if(F.col("label") != F.col("old")).alias("changed"))
        labels = materialize(new_labels, "component_labels").select(node, "label")
        if changes.get["changed"] == 0:
            return labels


def connected_accounts(edges: DataFrame) -> DataFrame:
    """``(uid, ring_id)``: each account with the smallest uid (text order) of its component."""
    return smallest_connected(materialize(edges, "account_devices"), "uid", "mid").withColumnRenamed("label", "ring_id")


def shared_device_rings(posts: DataFrame) -> DataFrame:
    """Per account: its ring, the ring's size in accounts and the distinct devices its accounts used."""
    # The edges are written once: the rounds and the device counts below both read that copy.
    edges = materialize(account_device_edges(posts), "account_devices")
    rings = smallest_connected(edges, "uid", "mid").withColumnRenamed("label", "ring_id")
    sizes = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"))
    devices = edges.join(rings, "uid").groupBy("ring_id").agg(F.count_distinct("mid").alias("devices"))
    return rings.join(sizes, "ring_id").join(devices, "ring_id").select("uid", "ring_id", "ring_size", "devices")
