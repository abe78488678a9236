"""Keyed change operators: feed de-duplication, last change per key, keyed
update and upsert/delete application."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_feed(feed: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per feed position. Rows sharing a ``seq`` are repeated
    deliveries of the same change, so any one of them stands for all."""
    return feed.dropDuplicates([seq])


def restrict(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``; never repeats a row."""
    return df.join(keys, on, "left_semi")


def last_change(changes: DataFrame, keys, seq: str, fields) -> DataFrame:
    """Per key, the fields of the change with the largest ``seq``.

    ``max_by`` aggregates partially on the map side, so a key with very many
    changes costs one small record per task before the shuffle.
    """
    payload = F.struct(*[F.col(f) for f in fields])
    return (changes.groupBy(*keys)
            .agg(F.max_by(payload, F.col(seq)).alias("_last"))
            .select(*keys, *[F.col("_last")[f].alias(f) for f in fields]))


def update_by_key(target: DataFrame, updates: DataFrame, key: str, update_key: str,
                  column: str, new_column: str) -> DataFrame:
    """Replaces ``column`` on rows of ``target`` that have an update, keeping
    every other row as it is; never adds or removes a row. ``updates`` holds
    at most one row per key. A NULL new value is applied as NULL."""
    marked = updates.select(F.col(update_key).alias("_ukey"),
                            F.col(new_column).alias("_new"),
                            F.lit(True).alias("_hit"))
    joined = target.join(marked, target[key] == marked["_ukey"], "left")
    cols = [F.when(F.col("_hit"), F.col("_new")).otherwise(target[c]).alias(c)
            if c == column else target[c] for c in target.columns]
    return joined.select(*cols)


def update_columns(target: DataFrame, updates: DataFrame, key: str, update_key: str, columns) -> DataFrame:
    """Replaces several columns on rows of ``target`` that have an update; see ``update_by_key``."""
    new = updates.select(F.col(update_key).alias("_ukey"), F.struct(*columns).alias("_new"))
    joined = target.join(new, target[key] == new["_ukey"], "left")
    return joined.select(*[F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(target[c]).alias(c)
                           if c in columns else target[c] for c in target.columns])


def compare_rows(before: DataFrame, after: DataFrame, keys) -> DataFrame:
    """One row: how many keys were ``added``, ``changed`` and ``removed``. Two nulls are equal."""
    def packed(df, name):
        return df.select(*keys, F.struct(*[F.col(c) for c in sorted(df.columns)]).alias(name))
    both = packed(before, "old").join(packed(after, "new"), list(keys), "full")
    old, new = F.col("old"), F.col("new")
    return both.agg(F.count_if(old.isNull()).alias("added"),
                    F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed"),
                    F.count_if(new.isNull()).alias("removed"))


def apply_upserts(table: DataFrame, last: DataFrame, keys, op_col: str, insert_op: str,
                  value_cols) -> DataFrame:
    """Applies the last change per key: an insert leaves one row carrying its
    values (replacing any earlier row), a delete leaves none; keys without a
    change keep their rows."""
    survivors = table.join(last.select(*keys), keys, "left_anti")
    upserts = (last.where(F.col(op_col) == F.lit(insert_op))
               .select(*keys, *value_cols))
    return survivors.unionByName(upserts)
