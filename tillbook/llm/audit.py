"""What each filter of a corpus adds to the others, whatever their order.

For every part of the corpus and every range of ids in it, each filter has a
rising list of the documents that fail it. Merging these lists gives how many
documents any group of filters removes, and how many one more filter removes
after them. These numbers add up over ranges, so no list outgrows its range,
and every order of the filters is a walk through them.
"""

from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import wide_hash
from tillbook.llm.tables import written
from tillbook.operators.lookup import look_up

_KEY = ["hash_a", "hash_b"]
_SUMS = ["documents", "failed", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def with_repeats(docs: DataFrame, id_column: str, text: str, name: str) -> DataFrame:
    """``docs`` without ``text``; ``name`` tells whether a smaller id has exactly the same text (null: empty).

    Rows without an id repeat any row that has one."""
    rows = written(docs.select("*", *wide_hash(F.coalesce(text, F.lit("")))).drop(text), "hashed-texts")
    firsts = written(rows.groupBy(*_KEY).agg(F.min(id_column).alias("first"), F.count(F.lit(1)).alias("n")), "first-texts")
    return look_up(rows, firsts, _KEY, "n").withColumn(
        name, ~F.col(id_column).eqNullSafe(F.col("first"))).drop(*_KEY, "first", "n")


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Members of the rising list ``a`` that the rising list ``b`` lacks; the shorter is looked up in the longer."""
    if not len(a) or not len(b):
        return a
    if len(a) <= len(b):
        return a[b[np.minimum(np.searchsorted(b, a), len(b) - 1)] != a]
    at = np.searchsorted(a, b)
    left = np.ones(len(a), bool)
    left[at[a[np.minimum(at, len(a) - 1)] == b]] = False
    return a[left]


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The members of two rising lists as one."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    new = difference(b, a)
    return np.insert(a, np.searchsorted(a, new), new)


def interactions(failing: dict[str, np.ndarray], good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """What each filter removes after each group of others: (filter, group, the numbers of ``_SUMS``).

    ``failing`` has each filter's rising list of documents, given by their place in
    ``good`` and ``toxic``. Documents of all orders' removals are summed in ``shapley``."""
    names, merged, rows = sorted(failing), {"": np.zeros(0, np.int64)}, []
    for size in range(1, len(names) + 1):
        for group in combinations(names, size):
            merged["".join(group)] = union(merged["".join(group[:-1])], failing[group[-1]])
    for name in names:
        others = [n for n in names if n != name]
        removed = {"".join(before): difference(failing[name], merged["".join(before)])
                   for size in range(len(names)) for before in combinations(others, size)}
        shapley = sum(len(r) * factorial(len(b)) * factorial(len(others) - len(b)) for b, r in removed.items())
        for before, gone in removed.items():
            rows.append((name, before, len(good), len(merged[before]) + len(gone), len(gone), len(failing[name]) - len(gone),
                         len(removed["".join(others)]), int(good[gone].sum()), int(toxic[gone].sum()), shapley))
    return rows


def audit_filters(rows: DataFrame, filters: list[str], part: str = "part", id_column: str = "doc_id",
                  good: str = "good", toxic: str = "toxic") -> DataFrame:
    """Each filter's effect at every step of every order of ``filters``, per ``part``.

    ``rows`` has one row per document: ``filters`` names boolean columns, each a
    single letter, that are true where the document fails; ``good`` and ``toxic`` are
    boolean too, and null is false. One row per part, ``filter_order`` and ``step`` counts the documents kept so
    far, removed here, failing here but removed before (``redundant``), failing this
    filter alone, and good and toxic ones removed here; ``shapley`` adds up what the
    filter removes over all orders. Rows that share an id count one by one, and an
    empty table gives no rows."""
    flags = [*filters, good, toxic]
    lists = written(rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(id_column).alias("id"),
                                *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags]), "failed-filters")

    def count(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for value in table["part"].unique():
                some = table.filter(pa.compute.equal(table["part"], value))
                marks = {f: some[f].to_numpy() for f in flags}
                found = interactions({f: np.flatnonzero(marks[f]) for f in filters}, marks[good], marks[toxic])
                names = ["filter", "before", *_SUMS]
                yield pa.RecordBatch.from_pydict({"part": [value.as_py()] * len(found), **dict(zip(names, zip(*found)))})

    # Ordered by part and id, every batch holds a range of ids of one part or a few.
    ranges = lists.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    totals = (ranges.mapInArrow(count, "part string, filter string, before string, " + ", ".join(f"{s} long" for s in _SUMS))
              .groupBy("part", "filter", "before").agg(*[F.sum(s).alias(s) for s in _SUMS]))
    steps = [("".join(order), step + 1, name, "".join(sorted(order[:step])))
             for order in permutations(filters) for step, name in enumerate(order)]
    orders = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before string")
    return totals.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("failed")).alias("kept"), *_SUMS[2:])


def plain_filters(text: Column) -> dict[str, Column]:
    """Whether a text is short (A), repetitive (B), shouting (C) or has symbols of code (D). Null is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("own")))[0]
    return {"A": counts["all"] < 200, "B": 100 * counts["own"] < 50 * counts["all"],
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), "D": text.rlike(r"[#$%&*|]")}
