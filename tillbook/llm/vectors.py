"""Groups of embeddings that point nearly the same way.

Distinct vectors are dealt into shards, each with a navigable small-world graph,
and every vector is looked up in every shard. Beams widen until they end below
the threshold, and until an audit finds vectors turned by just the threshold's
angle and the links of real vectors that an exact product finds. Links found are checked in double precision. Shards report how many links
a vector has and one spanning link per group, never all pairs of a group.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.hnsw import Graph, build
from tillbook.llm.tables import written
from tillbook.operators.graph import connected_components
from tillbook.operators.lookup import look_up

THRESHOLD = 0.9
RECALL = 0.99
SHARDS = 4
SHARD_VECTORS = 1 << 16
QUERY_VECTORS = 1 << 13
BEAM = 32
AUDITS = 256
PAIRS = 1 << 22  # compared at once when a shard is searched in full

_KEYS = ["size", "shard", "block"]
_GRAPH = ("size int, shard int, nodes array<bigint>, copies array<bigint>, vectors binary, layers array<binary>, "
          "tops array<int>, beam int")


def _matrix(column) -> np.ndarray:
    """Rows of an Arrow column of lists of equal length, scaled to unit length."""
    x = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def audited_beam(graph: Graph, threshold: float, recall: float = RECALL) -> int:
    """The narrowest beam that finds vectors at the threshold's angle from a query,
    and the share ``recall`` of the links that real vectors have."""
    rng = np.random.default_rng(5)
    chosen = rng.choice(len(graph.x), min(AUDITS, len(graph.x)), replace=False)
    near = graph.x[chosen]
    aside = rng.normal(size=near.shape).astype(np.float32)
    aside -= (aside * near).sum(1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    queries = threshold * near + math.sqrt(1 - threshold ** 2) * aside
    links = (near @ graph.x.T >= threshold).sum(1) - 1  # without the vector itself
    linked = links > 0
    beam = BEAM
    while beam < len(graph.x) // 4:  # wider ones give way to a full search
        nodes, score = graph.search(queries, beam)
        # A beam full of links is widened by the search itself.
        if ((nodes == chosen[:, None]).any(1) | (score[:, -1] >= threshold)).mean() >= recall:
            nodes, score = graph.search(near, beam)
            found = ((score >= threshold) & (nodes != chosen[:, None])).sum(1)
            share = np.where(score[:, -1] >= threshold, 1, found / np.maximum(links, 1))
            if not linked.any() or share[linked].mean() >= recall:
                break
        beam *= 2
    return beam


def _build(threshold):
    def of_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        unit = _matrix(table["vector"])
        graph = build(unit.astype(np.float32))
        beam = audited_beam(graph, threshold) if graph.layers else len(unit)
        return pa.table({
            "size": table["size"][:1], "shard": table["shard"][:1], "nodes": pa.array([table["node"].to_pylist()], pa.list_(pa.int64())),
            "copies": pa.array([table["copies"].to_pylist()], pa.list_(pa.int64())),
            "vectors": pa.array([unit.tobytes()], pa.binary()),
            "layers": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary())),
            "tops": pa.array([graph.tops.tolist()], pa.list_(pa.int32())),
            "beam": pa.array([beam], pa.int32())})
    return of_shard


def _near_pairs(graph: Graph, queries: np.ndarray, beam: int, least: float):
    """Pairs (query, node) with at least the similarity ``least``, in pieces."""
    left = np.arange(len(queries))
    while len(left):
        if not graph.layers or beam >= len(graph.x) // 4:
            step = max(1, PAIRS // len(graph.x))
            for low in range(0, len(left), step):
                a, b = np.nonzero(queries[left[low:low + step]] @ graph.x.T >= least)
                yield left[low + a], b
            break
        nodes, score = graph.search(queries[left], beam)
        full = score[:, -1] >= least
        a, b = np.nonzero((score >= least) & ~full[:, None])
        yield left[a], nodes[a, b]
        left, beam = left[full], beam * 2


def _groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that links (a, b) lead to, for each of 0 to n - 1."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _search(threshold):
    def of_block(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(shard) or not len(queries):
            return pa.table({"node": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        row = shard.to_pylist()[0]
        nodes, copies = np.array(row["nodes"]), np.array(row["copies"])
        unit = np.frombuffer(row["vectors"]).reshape(len(nodes), -1)
        graph = Graph(unit.astype(np.float32), [np.frombuffer(x, np.int32).reshape(len(nodes), -1) for x in row["layers"]],
                      np.array(row["tops"]))
        own, vectors = queries["node"].to_numpy(), _matrix(queries["vector"])
        links = np.zeros(len(own), np.int64)
        ids, place = np.unique(np.concatenate([own, nodes]), return_inverse=True)
        root = np.arange(len(ids))
        # A large group has very many pairs: each piece is counted and joined to the groups so far, then dropped.
        for a, b in _near_pairs(graph, vectors.astype(np.float32), row["beam"], threshold - 1e-4):
            exact = np.concatenate([np.zeros(0, bool), *[(vectors[a[i:i + 65536]] * unit[b[i:i + 65536]]).sum(1) >= threshold
                                                         for i in range(0, len(a), 65536)]])
            exact &= own[a] != nodes[b]
            a, b = a[exact], b[exact]
            links += np.bincount(a, copies[b], len(own)).astype(np.int64)
            root = _groups(root[place[a]], root[place[len(own) + b]], len(ids))[root]
        linked = np.flatnonzero(links)
        grouped = np.bincount(root, minlength=len(ids))[root] > 1
        ids, root = ids[grouped], ids[root[grouped]]
        return pa.table({"node": np.concatenate([own[linked], ids]),
                         "n": np.concatenate([links[linked], np.zeros(len(ids), np.int64)]),
                         "root": pa.array([None] * len(linked) + root.tolist(), pa.int64())})
    return of_block


def near_vector_groups(vectors: DataFrame, threshold: float = THRESHOLD, id_column: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """Per row: ``n_links`` (other rows with cosine >= ``threshold``), ``component_id``
    (smallest id reachable by links, its own included) and ``kept`` (it is that one).

    Vectors that are null, empty, all zero or hold a null or non-finite component
    link with nothing, and neither do vectors of different length. Rows of equal
    id count as separate vectors."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(finite & F.exists(x, lambda v: v != 0), x))
    distinct = written(rows.where("vector is not null and id is not null").groupBy("vector")
                       .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
                       .withColumn("size", F.size("vector")), "distinct-vectors")
    n = distinct.count()
    shards, blocks = max(SHARDS, math.ceil(n / SHARD_VECTORS)), max(1, math.ceil(n / QUERY_VECTORS))
    spread = lambda count, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(count)).cast("int")
    graphs = written(distinct.withColumn("shard", spread(shards, 1)).groupBy("size", "shard")
                     .applyInArrow(_build(threshold), _GRAPH), "vector-graphs")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = distinct.withColumn("block", spread(blocks, 2)).withColumn("shard", each(shards))
    found = written(asked.groupBy(*_KEYS).cogroup(graphs.withColumn("block", each(blocks)).groupBy(*_KEYS))
                    .applyInArrow(_search(threshold), "node bigint, n bigint, root bigint"), "vector-links")
    ends = found.where("root is not null").select("node", F.col("root").alias("key"))
    groups = connected_components(ends.union(ends.select("key", "key")), "node", "key").select("node", "component")
    links = found.groupBy("node").agg(F.sum("n").alias("links"))
    named = written(distinct.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
                    .select("node", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "node").alias("component_id")), "named-vectors")
    usable = F.col("vector").isNotNull() & F.col("id").isNotNull()
    known = written(look_up(rows.where(usable), distinct, ["vector"], "copies").select("id", "node"), "vector-nodes")
    # Rows without an id take the links of an equal vector that has one.
    unnamed = (rows.where(~usable).join(distinct.select("vector", "node"), "vector", "left").select("id", "node")
               .join(named.drop("copies"), "node", "left"))
    return (look_up(known, named, ["node"], "copies").drop("copies").unionByName(unnamed)
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
