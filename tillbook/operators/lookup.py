"""Joins with a table that has one row per key, where some keys are very frequent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` joined with the stored ``table``, which has one row per value of ``keys``.

    ``count`` tells how many of ``rows`` have that value. Values on more than a
    thousandth of all these rows are fewer than a thousand, so they are
    broadcast; only the others, of which none is frequent, meet in a shuffle.
    Rows whose key is null or not in ``table`` are left out."""
    limit = (table.agg(F.sum(count)).first()[0] or 0) / FREQUENT
    often = F.broadcast(table.where(F.col(count) > limit))
    rest = rows.join(often.select(keys), keys, "left_anti")
    return rows.join(often, keys).unionByName(rest.join(table.where(F.col(count) <= limit), keys))
