"""Connected components of records linked through shared keys.

Records that share a key value are linked, transitively. Instead of pairing
the records of a key (quadratic in the key's size), the graph is kept
bipartite, record -- key value, and labels are propagated by alternating two
aggregations: each key value takes the smallest label of its records, then
each record the smallest label of its key values. Each round also lets a
record take the label of its label (pointer jumping); labels are always ids of
records in the same component, so this is safe and makes long chains settle in
a number of rounds that grows with the logarithm of their length. Labels are
checkpointed every round so lineage stays short and a lost executor repeats at
most one round.

One key or one component may hold a large share of all records. Such keys are
split before the first round, and frequent labels are broadcast, so that no
group meets in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookup import FREQUENT, look_up
from tillbook.sources.workspace import shared_root

SPLIT_FROM = 100  # records of a key; smaller keys are never split


def split_large_keys(edges: DataFrame) -> DataFrame:
    """``edges`` (n, k) with a ``part`` of the key, so that no (k, part) is frequent.

    A key on more than a thousandth of all edges is cut into as many parts as a
    part has records, and the smallest records of its parts are linked by one
    more part. This leaves the components as they are."""
    least = max(edges.count() / FREQUENT, SPLIT_FROM)
    large = (edges.groupBy("k").count().where(F.col("count") > least)
             .select("k", F.ceil(F.sqrt("count")).alias("parts")))
    # At most a thousand keys are so frequent.
    dealt = edges.join(F.broadcast(large), "k", "left").select(
        "n", "k", F.coalesce(F.pmod(F.xxhash64("n"), "parts"), F.lit(-1)).alias("part"))
    heads = dealt.where("part >= 0").groupBy("k", "part").agg(F.min("n").alias("n"))
    return dealt.unionByName(heads.withColumn("part", F.lit(-1).cast("long")))


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """``edges`` holds ``(node, key)`` pairs (node a bigint id). Returns
    ``(node, component, size)`` for every node that has a key, ``component``
    being the smallest node id of its component. Pairs with a null are ignored."""
    shared_root(edges.sparkSession)
    given = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).dropna().distinct().checkpoint()
    e = split_large_keys(given).checkpoint()
    labelled, last = e.withColumn("label", F.col("n")), None
    while True:
        of_key = labelled.groupBy("k", "part").agg(F.min("label").alias("label"))
        labels = e.join(of_key, ["k", "part"]).groupBy("n").agg(F.min("label").alias("label")).checkpoint()
        hop = labels.select(F.col("n").alias("label"), F.col("label").alias("hop"))
        hops = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).join(hop, "label").checkpoint()
        # Labels only ever fall, so they have settled once their sum stays the same.
        total = hops.agg(F.sum(F.col("hop").cast("decimal(38,0)") * F.col("size"))).first()[0]
        jumped = look_up(labels, hops, ["label"], "size")
        if total == last:
            return jumped.select(F.col("n").alias(node), F.col("label").alias("component"), "size")
        labelled, last = e.join(jumped.select("n", F.col("hop").alias("label")), "n"), total
