"""Aggregates that gather child rows into ordered arrays or strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_objects(obj: Column) -> Column:
    """Aggregate: every object of the group (repeats kept) in one array sorted
    by the object's fields in order, so by its first field first.

    Put the child id first in ``obj`` to get the array in id order.
    """
    return F.array_sort(F.collect_list(obj))


def large_groups(df: DataFrame, key: str, more_than: int = 1 << 14) -> DataFrame:
    """The values of ``key`` that more than ``more_than`` rows carry, so few that they can be broadcast."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where((F.col("_rows") > more_than) & F.col(key).isNotNull()).select(key))


def id_range(col: str, width: int = 1 << 16) -> Column:
    """The range of ``width`` consecutive ids that ``col`` lies in."""
    return F.floor(F.col(col) / F.lit(width))


def ordered_distinct_concat(df: DataFrame, group_col: str, order_col: str, label_col: str,
                            out_col: str, sep: str = ", ", bucket_width: int = 1 << 16,
                            large: DataFrame = None) -> DataFrame:
    """Per group, the distinct non-NULL labels joined by ``sep`` in ascending
    ``order_col`` (numeric, so 2 comes before 10).

    Each group's labels are made distinct and sorted in ranges of ``order_col``
    (``bucket_width`` ids per range) in parallel, and the sorted pieces are joined
    in range order, so a group holding a large share of all pairs is sorted by many
    tasks. Only the final string, which is the result itself, is assembled in one
    task. If ``large`` names the groups with many rows in its single column, the
    others are not split, so that the number of pieces stays near that of groups.
    """
    pairs = df.where(F.col(label_col).isNotNull()).select(group_col, order_col, label_col)
    bucket = id_range(order_col, bucket_width)
    if large is not None:
        pairs = pairs.join(F.broadcast(large.toDF("_large")), F.col(group_col) == F.col("_large"), "left")
        bucket = F.when(F.col("_large").isNotNull(), bucket).otherwise(F.lit(0))
    # Collecting a set drops repeats before and after the one shuffle of the labels.
    pieces = (pairs.withColumn("_bucket", bucket)
              .groupBy(group_col, "_bucket")
              .agg(F.array_join(
                  F.transform(F.array_sort(F.collect_set(F.struct(order_col, label_col))),
                              lambda x: x[label_col]), sep).alias("_piece")))
    return (pieces.groupBy(group_col)
            .agg(F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "_piece"))),
                            lambda x: x["_piece"]), sep).alias(out_col)))
