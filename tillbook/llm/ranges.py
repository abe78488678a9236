"""Documents dealt into ranges of their id that fit a task's memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BYTES = 8 << 20


def range_number(column: Column, bounds: list[int]) -> Column:
    """How many of the rising ``bounds`` are at or below ``column``.

    Looks up a block of bounds first, then the bound within it, so that a row
    costs the square root of their number."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    blocks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    head = F.size(F.filter(F.array(*[F.lit(int(b[0])) for b in blocks]), lambda b: b <= column))
    rows = F.array(*[F.array(*[F.lit(int(x)) for x in b]) for b in blocks])
    within = F.size(F.filter(F.get(rows, head - 1), lambda b: b <= column))
    return F.when(head == 0, 0).otherwise((head - 1) * step + within)


def text_size(docs: DataFrame, text: str) -> int:
    """Bytes of text in the whole table."""
    return docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0


def with_part(docs: DataFrame, id_column: str, size: int, part_bytes: int = PART_BYTES,
              name: str = "part") -> tuple[DataFrame, int]:
    """Adds the number of the id range a row belongs to; later ranges hold larger ids.

    The number of ranges follows ``size`` (bytes of text) and is at least the
    session's number of shuffle partitions. All rows of one id share a range;
    rows without an id are in the last one."""
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(math.ceil(size / part_bytes), least)
    found = docs.approxQuantile(id_column, [i / n for i in range(1, n)], 1 / (4 * n))
    bounds = sorted({int(x) for x in found or []})
    last = F.lit(len(bounds))
    return docs.withColumn(name, F.when(F.col(id_column).isNull(), last)
                           .otherwise(range_number(F.col(id_column), bounds)).cast("int")), len(bounds) + 1
