"""Dense numbering and ordered scans that never funnel a table into one task.

A global ``row_number()`` or an unpartitioned window moves every row into a
single partition. These operators instead work inside bounded ranges (input
partitions, or fixed-width ranges of an ordering key) and combine the ranges
through a small per-range table, so the work stays spread over all tasks
even when one key holds a large share of the rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def number_in_scan_order(df: DataFrame, col: str, start: int = 0) -> DataFrame:
    """Adds ``col`` = start+1 .. start+n, one distinct number per row.

    Numbers follow input partitions and positions within them. Each row's
    position comes from ``monotonically_increasing_id`` (partition index in
    the upper bits); per-partition counts are summed into offsets in a table
    with one row per partition, whose size is bounded by the partition count
    and which is therefore broadcast. ``df`` should be a scan followed by
    narrow steps, so that a recomputed task sees the same rows in the same
    order and hands out the same numbers.
    """
    tagged = (df.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(col, F.lit(start).cast("bigint")
                        + F.coalesce(F.col("_before"), F.lit(0)).cast("bigint")
                        + F.col("_pos") + F.lit(1))
            .drop("_part", "_pos", "_before"))


def number_by_order(df: DataFrame, order_col: str, col: str, start: int = 0,
                    width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adds ``col`` = start+1 .. start+n in ascending ``order_col`` (unique).

    Rows are numbered within ranges of ``width`` consecutive ``order_col``
    values, and each range is shifted by the number of rows in earlier ranges,
    taken from a one-row-per-range table.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(width)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (ranged.withColumn("_rn", within)
            .join(offsets, "_range")
            .withColumn(col, F.lit(start).cast("bigint") + F.col("_before") + F.col("_rn"))
            .drop("_range", "_rn", "_before"))


def max_before(df: DataFrame, order_col: str, value_col: str, col: str,
               width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adds ``col`` = largest ``value_col`` among rows with a smaller
    ``order_col`` (unique); NULL for the first row."""
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(width)))
    range_max = ranged.groupBy("_range").agg(F.max(value_col).alias("_rmax"))
    earlier = range_max.select(
        "_range",
        F.max("_rmax").over(Window.orderBy("_range")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    inside = F.max(value_col).over(Window.partitionBy("_range").orderBy(order_col)
                                   .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_inside", inside)
            .join(earlier, "_range")
            .withColumn(col, F.greatest("_earlier", "_inside"))
            .drop("_range", "_inside", "_earlier"))


def previous_in_group(df: DataFrame, key: str, order_col: str, value_col: str,
                      prev_col: str, has_prev_col: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adds the ``value_col`` of the previous row of the same ``key`` in
    ``order_col`` order (NULL values included) and whether one exists.

    A hot key is split into ranges of ``order_col``: ``lag`` runs within each
    (key, range), and the first row of a range takes the last value of the
    key's nearest earlier range from a one-row-per-(key, range) table.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(width)))
    w_in = Window.partitionBy(key, "_range").orderBy(order_col)
    ranged = (ranged.withColumn("_prev_in", F.lag(value_col).over(w_in))
              .withColumn("_rn", F.row_number().over(w_in)))
    last = (ranged.groupBy(key, "_range")
            .agg(F.max_by(F.struct(F.col(value_col).alias("v")), F.col(order_col)).alias("_last")))
    w_key = Window.partitionBy(key).orderBy("_range")
    carried = last.select(
        key, "_range",
        F.lag("_last").over(w_key).alias("_carry"))
    out = ranged.join(carried, [key, "_range"])
    return (out
            .withColumn(has_prev_col, (F.col("_rn") > 1) | F.col("_carry").isNotNull())
            .withColumn(prev_col, F.when(F.col("_rn") > 1, F.col("_prev_in"))
                        .otherwise(F.col("_carry")["v"]))
            .drop("_range", "_prev_in", "_rn", "_carry"))
