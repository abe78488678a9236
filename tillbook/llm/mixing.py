"""A training mix in which every source has its target share.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate, so rates below one thin a source out and rates
above one repeat it. The number comes from inverting the distribution at a hash
of the document and a seed: reruns and retried tasks give the same mix.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillbook.llm.columns import free_name
from tillbook.llm.tables import written


def poisson_quantile(u: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Smallest counts whose cumulative Poisson probability exceeds ``u`` (0 <= u < 1)."""
    count, total = np.zeros(len(u), np.int64), np.zeros(len(u))
    log_mean = np.log(np.maximum(mean, 1e-300))
    open_, log_factorial, k = np.arange(len(u)), 0.0, 0
    while len(open_):
        total[open_] += np.exp(k * log_mean[open_] - mean[open_] - log_factorial)
        # Past the mean, a sum that rounding keeps below u grows no more.
        done = (total[open_] > u[open_]) | (k > mean[open_] + 40 * np.sqrt(mean[open_]) + 60)
        count[open_[done]] = k
        open_ = open_[~done]
        k += 1
        log_factorial += np.log(k)
    return count


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source",
                 text: str = "text") -> DataFrame:
    """Repetition rate per source that gives the mix as many bytes as ``docs``.

    ``weights`` has (source, weight), in any unit; sources it lacks get no
    share. Without it, a source weighs the square root of its bytes, which
    lifts small sources over what their size gives them."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.octet_length(F.coalesce(text, F.lit(""))))
                                                           .alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("bytes"))
    else:
        own = weights.select(F.col("source").alias("_source"), "weight")
        sizes = sizes.join(own, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sizes = written(sizes.withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))), "source-sizes")
    total = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("bytes") * F.col("all_weight") > 0,
                  F.col("weight") / F.col("all_weight") * F.col("all_bytes") / F.col("bytes")).otherwise(0.0)
    return written(sizes.crossJoin(F.broadcast(total)).select("source", rate.alias("rate")), "source-rates")


@F.pandas_udf(LongType())
def _copies(u: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series(poisson_quantile(u.to_numpy(), rate.to_numpy()))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, id_column: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` repeated to the target weights, in random order; ``copy`` counts from 1.

    Documents without a source form a source of their own. Texts that are null
    or empty are repeated like others of their source; a source without any
    text is left out. Equal rows get equal numbers of copies."""
    docs = docs.drop("copy")
    own, rate, place, zero, order = (free_name(docs, n) for n in ("_source", "_rate", "_place", "_zero", "_order"))
    rates = source_rates(docs, weights, source, text).select(F.col("source").alias(own), F.col("rate").alias(rate))
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    chance = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    # Spark broadcasts the rates if their stored size is below its threshold.
    return (docs.join(rates, F.col(source).eqNullSafe(F.col(own)))
            .select("*", F.posexplode(F.array_repeat(F.lit(0), _copies(chance, rate).cast("int"))).alias(place, zero))
            .withColumn("copy", F.col(place) + 1)
            .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col("copy")))
            .repartition(order).sortWithinPartitions(order)
            .drop(own, rate, place, zero, order))
