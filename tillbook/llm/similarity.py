"""Groups of documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. The join is exact. Shingles are ordered from rare to
frequent over the whole corpus; two sets that link share one of their rarest
quarter (the prefix), so documents meet only in those. Length, positional and
suffix filters discard pairs before their sets are compared, once per pair.

A group of thousands of near copies would meet in all its pairs. Documents are
therefore first compared with a few hubs per shingle, documents whose shingles
are most shared; only documents that this leaves apart are paired in full. No
link between groups is lost, and links within a group need no proof.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import ranges
from tillbook.llm.buckets import QUESTION, answers, asked, bucket_count, by_bucket, questions, received
from tillbook.llm.columns import free_name
from tillbook.llm.tables import written
from tillbook.llm.words import find_words, mix, span_hashes, window_starts
from tillbook.operators.graph import connected_components
from tillbook.operators.lookup import look_up

SHINGLE_WORDS = 5
PERCENT = 75
_RANGES = 256  # of shingles, for the suffix filter
_HUBS = (1, 32)  # per shingle, before documents meet in pairs
_TOKEN = np.uint64((1 << 48) - 1)


def _shingles(texts, size):
    """Distinct shingles of each text as 48-bit hashes, in ascending order; their bounds."""
    words = find_words(texts, fold_case=True)
    starts = window_starts(words.bounds, size)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < size))
    begin = np.concatenate([starts, words.bounds[short]])
    end = np.concatenate([starts + size, words.bounds[short + 1]])
    order = np.argsort(begin, kind="stable")
    hashes = span_hashes(words.hashes(), begin[order], end[order]) & _TOKEN
    doc = np.searchsorted(words.bounds, begin[order], "right") - 1
    out, bounds = [], [0]
    for some in range(0, len(texts), 1 << 16):  # the document's number must fit the upper 16 bits
        low, high = np.searchsorted(doc, [some, some + (1 << 16)])
        keys = np.sort(((doc[low:high] - some).astype(np.uint64) << np.uint64(48)) | hashes[low:high])
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        n = min(1 << 16, len(texts) - some)
        bounds.extend(bounds[-1] + np.searchsorted(keys >> np.uint64(48), np.arange(1, n + 1, dtype=np.uint64)))
        out.append(keys & _TOKEN)
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.array(bounds)


def _set_ids(shingles, bounds):
    """One 64-bit id per set of shingles; equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])[bounds]
    return mix(sums[1:] - sums[:-1] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _distinct_sets(table, text, size, buckets):
    """Shingles of each text; which texts are the first with their set; their distinct shingles by bucket."""
    shingles, bounds = _shingles(table[text], size)
    ids = _set_ids(shingles, bounds)
    _, first = np.unique(ids, return_index=True)
    own = np.zeros(len(ids), bool)
    own[first] = True
    own &= np.diff(bounds) > 0
    held, counts = np.unique(shingles[np.repeat(own, np.diff(bounds))], return_counts=True)
    order, cuts = by_bucket(held, buckets)
    return shingles, bounds, ids, own, held, counts, order, cuts


def _sharing(table: pa.Table) -> pa.Table:
    """How many sets hold a shingle, in steps of a quarter of a power of two; 0: one set."""
    table, packed, ends = asked(table)
    packed = packed.view(np.uint64)
    hashes, counts = packed & _TOKEN, packed >> np.uint64(48)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total = np.add.reduceat(counts[order].astype(np.int64), heads)
    steps = np.empty(len(hashes), np.uint8)
    steps[order] = np.repeat(np.minimum(np.ceil(4 * np.log2(total)), 255).astype(np.uint8),
                             np.diff(np.append(heads, len(hashes))))
    return answers(table, steps, ends)


_SETS = ("id bigint, row_key bigint, n_shingles bigint, set_id bigint, n_own bigint, weight double, "
         "shared array<bigint>, spread array<bigint>")


def row_key(id_column: str, text: str):
    """A 64-bit key of a row; rows of equal id and text share it."""
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text).cast("string"))


def shingle_sets(docs: DataFrame, id_column: str, text: str, size: int = SHINGLE_WORDS,
                 percent: int = PERCENT) -> DataFrame:
    """Per document: the size and id of its shingle set.

    One document of each set and range that can have a link also lists, from
    rare to frequent, the shingles it shares with other sets (``shared``), the
    number it shares with none, and a bit per range of hashes that holds an odd
    number of its shared shingles. Sets with too few shared shingles for a link list nothing."""
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"),
                       row_key(id_column, text).alias("row_key"))
    volume = ranges.text_size(docs, "text")
    dealt, _ = ranges.with_part(docs, "id", volume)
    buckets = bucket_count(docs, volume)

    def send(table: pa.Table) -> pa.Table:
        *_, held, counts, order, cuts = _distinct_sets(table, "text", size, buckets)
        packed = held | (np.minimum(counts, 65535).astype(np.uint64) << np.uint64(48))
        return questions(table["part"][0].as_py(), packed[order], cuts)

    steps = (dealt.groupBy("part").applyInArrow(send, QUESTION)
             .groupBy("bucket").applyInArrow(_sharing, "part int, bucket int, answer binary"))

    def receive(table: pa.Table, steps: pa.Table) -> pa.Table:
        shingles, bounds, ids, own, held, _, order, cuts = _distinct_sets(table, "text", size, buckets)
        step = np.zeros(len(held), np.uint8)
        step[order] = received(steps, cuts, np.uint8)
        n = np.diff(bounds)
        n_own, weight = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        shared, spread = [None] * len(ids), [None] * len(ids)
        for d in np.flatnonzero(own):
            mine = shingles[bounds[d]:bounds[d + 1]]
            rank = step[np.searchsorted(held, mine)]
            common = rank > 0
            n_own[d] = n[d] - common.sum()
            if 100 * common.sum() >= percent * n[d]:
                kept, rank = mine[common], rank[common]
                weight[d] = rank.mean()
                shared[d] = kept[np.argsort(rank, kind="stable")].view(np.int64)
                odd = np.bincount((kept % np.uint64(_RANGES)).astype(np.int64), minlength=_RANGES) & 1
                spread[d] = np.packbits(odd.astype(np.uint8)).view(np.int64)
        return pa.table({"id": table["id"], "row_key": table["row_key"], "n_shingles": n, "set_id": pa.array(ids, mask=n == 0), "n_own": n_own,
                         "weight": weight, "shared": pa.array(shared, pa.list_(pa.int64())),
                         "spread": pa.array(spread, pa.list_(pa.int64()))})

    return dealt.groupBy("part").cogroup(steps.groupBy("part")).applyInArrow(receive, _SETS)


def _may_link(a: str, b: str, percent: int):
    """Length, positional and suffix filters for two sets that meet in a shingle."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    least = F.ceil(percent * (n + m) / (100 + percent))
    after = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    before = F.least(F.col(f"{a}.place") - F.col(f"{a}.n_own"), F.col(f"{b}.place") - F.col(f"{b}.n_own"))
    # Sets differ by a shingle at least wherever one has an odd and the other an even number.
    apart = sum(F.bit_count(F.col(f"{a}.spread")[i].bitwiseXOR(F.col(f"{b}.spread")[i])) for i in range(_RANGES // 64))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m)) & (after + before >= least)
            & (apart + F.col(f"{a}.n_own") + F.col(f"{b}.n_own") <= n + m - 2 * least))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets link."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                    F.col("shared").alias(f"s_{name}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def set_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between set ids that join every two linked sets, if not directly.

    ``sets`` has one row per set with a ``shared`` list."""
    n_prefix = F.col("n_shingles") - F.ceil(percent * F.col("n_shingles") / 100) + 1 - F.col("n_own")
    prefix = written(
        sets.where(n_prefix > 0)
        .select("set_id", "weight", F.col("n_shingles").alias("n"), "n_own", "spread",
                F.posexplode(F.slice("shared", F.lit(1), n_prefix.cast("int"))).alias("place", "shingle"))
        .withColumn("place", F.col("place") + F.col("n_own")), "shingle-prefixes")
    meets = F.struct("weight", "set_id", "n", "n_own", "place", "spread")
    labels = prefix.select("set_id", F.col("set_id").alias("label")).distinct()
    known = None
    for hubs in _HUBS:
        labelled = prefix.join(labels, "set_id").select("shingle", "label", meets.alias("own"))
        first = F.row_number().over(Window.partitionBy("shingle").orderBy(F.desc("own.weight"), "own.set_id"))
        heads = (labelled.withColumn("rank", first).where(F.col("rank") <= hubs)
                 .select("shingle", F.col("label").alias("hub_label"), F.col("own").alias("hub")))
        found = written(_verified(_meeting(labelled, heads, "hub", percent), sets, percent), "hub-links")
        known = found if known is None else known.unionByName(found)
        # A set without company takes the label of its best hub, and what that hub's label has become.
        best = (found.join(labels.withColumnsRenamed({"set_id": "b", "label": "up"}), "b")
                .join(sets.select(F.col("set_id").alias("b"), "weight"), "b")
                .groupBy(F.col("a").alias("set_id")).agg(F.max(F.struct("weight", "up"))["up"].alias("up")))
        moved = labels.join(best, "set_id", "left").select(
            "set_id", F.when(F.col("label") == F.col("set_id"), F.coalesce("up", "label")).otherwise(F.col("label")).alias("label"))
        for _ in range(2):
            above = moved.select(F.col("set_id").alias("label"), F.col("label").alias("up"))
            moved = moved.join(above, "label").select("set_id", F.col("up").alias("label"))
        labels = written(moved, "set-labels")
    labelled = prefix.join(labels, "set_id").select("shingle", "label", meets.alias("own"))
    others = labelled.select("shingle", F.col("label").alias("hub_label"), F.col("own").alias("hub"))
    rest = _meeting(labelled, others, "hub", percent).where("a < b")
    return known.unionByName(_verified(rest, sets, percent))


def _meeting(own: DataFrame, others: DataFrame, other: str, percent: int) -> DataFrame:
    """Pairs (a, b) that share a prefix shingle, have different labels and pass the filters, each once."""
    return (own.join(others, "shingle")
            .where((F.col("label") != F.col(f"{other}_label")) & _may_link("own", other, percent))
            .select(F.col("own.set_id").alias("a"), F.col(f"{other}.set_id").alias("b")).distinct())


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                     size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id``, ``kept`` and ``row_key``.

    The component is the smallest id reachable by links, and ``kept`` marks the
    row that stands for it. A text with fewer words than a shingle is one
    shingle; a null text or one without words has none, links with nothing and
    is its own component. Equal rows give equal rows; a row without an id never
    names a component that has one."""
    rows = written(shingle_sets(docs, id_column, text, size, percent), "shingle-sets")
    sets = rows.where(F.col("shared").isNotNull()).dropDuplicates(["set_id"])
    links = written(set_links(sets, percent), "set-links")
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(links.select("b", "b"))
    groups = connected_components(ends, "node", "key").select(F.col("node").alias("set_id"), "component")
    least = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key"))
    known = rows.where("set_id is not null").select("id", "row_key", "n_shingles", "set_id")
    smallest = written(known.groupBy("set_id").agg(least.alias("least"), F.count(F.lit(1)).alias("copies"))
                       .join(groups, "set_id", "left")
                       .withColumn("component", F.coalesce("component", "set_id")), "distinct-sets")
    of_group = written(smallest.groupBy("component").agg(F.min("least").alias("first"), F.count(F.lit(1)).alias("sets")),
                       "group-firsts")
    named = written(look_up(smallest, of_group, ["component"], "sets").select("set_id", "copies", "first"), "named-sets")
    wordless = rows.where("set_id is null").select("id", "row_key", "n_shingles")
    return (look_up(known, named, ["set_id"], "copies").unionByName(wordless, allowMissingColumns=True)
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("first.id", "id").alias("component_id"),
                    F.coalesce(F.col("first.row_key") == F.col("row_key"), F.lit(True)).alias("kept"), "row_key"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; one of equal rows."""
    row = free_name(docs, "_row")
    gone = near_copy_groups(docs, id_column, text).where("not kept").select(F.col("row_key").alias(row))
    # Equal rows are told by their id and text; other columns may differ.
    return (docs.withColumn(row, row_key(id_column, text)).join(gone, row, "left_anti")
            .dropDuplicates([row, id_column, text]).drop(row))
