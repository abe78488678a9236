"""Mergeable frequency summaries computed per partition.

``heavy_hitters`` finds the keys holding at least a given share of a total
weight in one pass over the data. Each task keeps a Misra-Gries summary of
at most ``capacity`` counters over its Arrow batches (memory bounded by
``capacity``, whatever the partition size); summaries are then added up by
key in one small aggregation. Every counter underestimates its key's weight
by at most ``total / (capacity + 1)``.
"""

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "key bigint, weight bigint, is_total boolean"


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest counter
    from all and drop the counters that are no longer positive."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarize(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            b = b.dropna(subset=["key"])
            w = b["weight"].fillna(0).astype("int64")
            total += int(w.sum())
            batch_counts = w.groupby(b["key"].astype("int64")).sum()
            counts = counts.add(batch_counts, fill_value=0).astype("int64")
            counts = _prune(counts, capacity)
        out = pd.DataFrame({"key": counts.index.astype("int64"),
                            "weight": counts.values.astype("int64"),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"key": [None], "weight": [total],
                                            "is_total": [True]})], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float, error: float) -> DataFrame:
    """Keys whose weight is at least ``share`` of the total.

    Returns ``(key, weight_estimate, total)``: the estimate lies between the
    true weight minus ``error`` times the total and the true weight. Every
    key at or above ``share`` is returned; keys below ``share - error`` never
    are.
    """
    capacity = int(1 / error) + 1
    pairs = df.select(F.col(key).cast("bigint").alias("key"),
                      F.col(weight).cast("bigint").alias("weight"))
    summaries = pairs.mapInPandas(_summarize(capacity), _SUMMARY_SCHEMA)
    # One record per counter per task: kept so the data is read only once.
    merged = (summaries.groupBy("key", "is_total").agg(F.sum("weight").alias("weight"))
              .persist())
    total = merged.where(F.col("is_total")).agg(F.sum("weight")).first()[0] or 0
    return (merged.where(~F.col("is_total")
                         & (F.col("weight") >= F.lit((share - error) * total)))
            .select("key", F.col("weight").alias("weight_estimate"),
                    F.lit(total).cast("bigint").alias("total")))
