"""As-of joins: each row meets the value that was in force at its own time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def value_in_force(rows: DataFrame, updates: DataFrame, key: str, value: str, name: str, ts: str = "ts",
                   seq: str = "seq", width: int = DAY) -> DataFrame:
    """Adds ``name``: a struct with the ``value`` of the key's latest update at or before the row's ``ts``.

    Ties go to the larger ``seq``. The struct is null where there is no such
    update, so an update to null is told apart; rows without a time have none.
    Rows and updates are ordered within ranges of ``width`` microseconds, and
    each range takes over the last update of those before it, so that a key with
    very many rows or updates is spread over many tasks."""
    span = F.floor(F.unix_micros(ts) / F.lit(width))
    changes = updates.select(F.col(key).alias("_k"), span.alias("_range"), F.col(ts).alias("_t"), F.col(seq).alias("_seq"),
                             F.struct(F.col(value).alias("value")).alias("_set"), F.lit(None).alias("_row"))
    asked = rows.select(F.col(key).alias("_k"), span.alias("_range"), F.col(ts).alias("_t"), F.lit((1 << 63) - 1).alias("_seq"),
                        F.lit(None).alias("_set"), F.struct("*").alias("_row"))
    events = changes.unionByName(asked)
    within = Window.partitionBy("_k", "_range").orderBy("_t", "_seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_k").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_set").isNotNull(), F.struct("_t", "_seq", "_set")))
    carried = (events.groupBy("_k", "_range").agg(last.alias("_last"))
               .select("_k", "_range", F.last(F.col("_last")["_set"], True).over(earlier).alias("_before")))
    return (events.withColumn("_now", F.last("_set", True).over(within)).where(F.col("_row").isNotNull())
            .join(carried, ["_k", "_range"], "left")
            .select("_row.*", F.coalesce("_now", "_before").alias(name)))
