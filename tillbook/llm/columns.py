"""Column expressions that several corpus operators share."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does the same for plain ASCII text, many times faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def wide_hash(value: Column) -> list[Column]:
    """128 bits in two columns, ``hash_a`` and ``hash_b``: equal for equal texts only, in a corpus of any size."""
    return [F.xxhash64(value).alias("hash_a"), F.xxhash64(F.lit(1), value).alias("hash_b")]
