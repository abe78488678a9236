"""Documents drawn so that their words are spread like those of a target corpus.

Words are counted in hashed buckets, in all documents and in all target texts.
A bucket gains as much as it is more common in the target, and a document's
weight is the mean gain of its words. With Gumbel noise drawn from the id's hash,
the highest scores are a sample without replacement in proportion to the
exponentiated weights, the same on every run.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import lower_ascii
from tillbook.llm.tables import written

BUCKETS = 10_000
SEED = 2024
_LAST = (1 << 63) - 1


def _features(text: Column, longest: int) -> Column:
    """Words of ASCII letters, digits and all other characters beyond ASCII, and runs of up to ``longest`` of them."""
    words = F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    if longest == 1:
        return words
    return F.flatten(F.transform(F.array(words), lambda w: F.flatten(F.array(*[
        F.transform(F.filter(F.sequence(F.lit(1), F.greatest(F.size(w), F.lit(1))), lambda i: i + (n - 1) <= F.size(w)),
                    lambda i: F.array_join(F.slice(w, i, n), " ")) for n in range(1, longest + 1)]))))


def _bucket(feature: Column) -> Column:
    return (F.crc32(feature) % BUCKETS).cast("int")


def _counts(texts: DataFrame, text: str, longest: int) -> np.ndarray:
    """How many features fall into each bucket."""
    found = (texts.select(F.explode(_features(F.col(text), longest)).alias("feature"))
             .groupBy(_bucket(F.col("feature")).alias("bucket")).count().collect())  # at most BUCKETS rows
    out = np.zeros(BUCKETS)
    for bucket, n in found:
        out[bucket] = n
    return out


def bucket_gains(docs: DataFrame, target: DataFrame, text: str, target_text: str, longest: int) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in ``target`` over that in ``docs``, floored."""
    s, t = _counts(docs, text, longest), _counts(target, target_text, longest)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _smallest(low: int, high: int, enough) -> int:
    """The smallest number from ``low`` to ``high`` that is ``enough``, as ``high`` is, by halving."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def _draw(scored: DataFrame, wanted: int) -> Column:
    """Whether a stored row is among the ``wanted`` highest scores, ties to smaller ids, found by counting rows."""
    if not wanted:
        return F.lit(False)
    among = scored.where("among")
    key = F.coalesce("id", F.lit(_LAST))
    low, high, first, last = among.agg(F.min("score"), F.max("score"), F.min(key), F.max(key)).first()
    cut = -_smallest(-high, -low, lambda x: among.where(F.col("score") >= -x).count() >= wanted)
    left = wanted - among.where(F.col("score") > cut).count()
    tied = among.where(F.col("score") == cut)
    end = _smallest(first, last, lambda x: tied.where(key <= x).count() >= left)
    return F.col("among") & ((F.col("score") > cut) | (F.col("score") == cut) & (key <= end))


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank`` from 1, by falling score and rising id: numbers within ranges, after those of the ranges before."""
    placed = written(rows.repartitionByRange(F.desc("score"), F.asc_nulls_last("id"))
                     .sortWithinPartitions(F.desc("score"), F.asc_nulls_last("id"))
                     .withColumn("range", F.spark_partition_id())
                     .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "drawn")
    before = placed.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # One row per range.
    return (placed.join(F.broadcast(before), "range")
            .withColumn("rank", F.col("before") + F.col("place") + 1).drop("range", "place", "before"))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, seed: int = SEED,
                     longest: int = 1, id_column: str = "doc_id", text: str = "text",
                     target_text: str = "text") -> DataFrame:
    """Scores every document and ranks the ``percent`` of them that resemble ``target`` most.

    Features are runs of 1 to ``longest`` words. Only documents with at least
    ``least`` words can be drawn. Returns the id, ``n_features``, ``weight``, ``score``
    and ``rank``, which is null for documents not drawn. Null texts have no
    features, weight 0 and a score from noise alone; so has every text when both tables are empty of words.
    Rows that share an id are drawn one by one; a row without an id has no noise (score: weight) and comes last among ties."""
    gains = F.lit(bucket_gains(docs, target, text, target_text, longest))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32))))
    total = F.aggregate("features", F.lit(0).cast("long"), lambda sum_, f: sum_ + F.get(gains, _bucket(f)))
    words = F.size("features") if longest == 1 else F.size(_features(F.col("text"), 1))
    scored = written(
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .withColumn("features", _features(F.col("text"), longest))
        .select("id", F.size("features").cast("long").alias("n_features"), (words >= least).alias("among"), total.alias("total"))
        .withColumn("weight", F.when(F.col("n_features") > 0, F.floor(F.col("total") / F.col("n_features"))).otherwise(0))
        .select("id", "n_features", "among", "weight", (F.col("weight") + F.coalesce(noise, F.lit(0))).alias("score")),
        "importance-scores")
    wanted = scored.where("among").count() * percent // 100
    drawn = _draw(scored, wanted)
    # Rows that share the last id and score are all in the range, and the ranks tell how many of them count.
    ranked = _ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return (ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank"))
