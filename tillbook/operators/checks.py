"""Data-quality checks that return violations as DataFrames.

Spark's Parquet tables enforce no primary or foreign keys, so these checks
stand in for them: each returns the offending keys with their row counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys, count_col: str = "rows") -> DataFrame:
    """Key values carried by two or more rows (identical rows included);
    NULL keys are ignored."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str,
            count_col: str = "child_rows") -> DataFrame:
    """Non-NULL foreign-key values of ``child`` that name no ``parent`` row,
    with the number of child rows carrying each.

    Child rows are counted per value before they meet the parents, so that a
    frequent value is one row in the join. An anti join would be moved below the
    count, to all rows of ``child``."""
    parent_keys = (parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
                   .withColumn("_found", F.lit(True)))
    counted = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias(count_col))
    return (counted.join(parent_keys, F.col(fk) == F.col("_pk"), "left")
            .where(F.col("_found").isNull()).select(fk, count_col))


def failed_rules(rules) -> Column:
    """Array of the names of failing rules; ``rules`` maps a rule name to a
    Column that is true when the row breaks it."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
