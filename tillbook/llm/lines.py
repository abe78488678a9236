"""Lines that many documents share, such as menus and licence notices, kept once.

Lines are compared by a hash of their text without white space around it and
without regard to A-Z or a-z. For each hash the documents that hold it are
counted; where there are enough of them, the line stays in the one with the
smallest id and goes from all others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import WHITE_SPACE, lower_ascii, wide_hash
from tillbook.llm.tables import written
from tillbook.operators.lookup import look_up

LEAST_CHARACTERS = 10
LEAST_DOCUMENTS = 2
_KEY = ["hash_a", "hash_b"]


def _hashed_lines(docs: DataFrame, id_column: str, text: str, characters: int) -> DataFrame:
    """Every line of at least ``characters``: its document, place and hash."""
    lines = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("row"),
                        F.posexplode(F.split(text, "\n")).alias("place", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.length("line") >= characters)
    return trimmed.select("id", "row", "place", *wide_hash(lower_ascii(F.col("line"))))


def drop_repeated_lines(docs: DataFrame, characters: int = LEAST_CHARACTERS, documents: int = LEAST_DOCUMENTS,
                        id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without lines that an earlier document has; adds ``n_lines`` and ``n_dropped``.

    A line counts if it has ``characters`` code points or more between its white
    space, and is dropped if ``documents`` or more hold it. ``n_lines`` is the
    number before dropping. Null texts stay null and, like empty ones, have one
    line. A line that is repeated within the document that keeps it stays each
    time. Rows that share an id are one document; those without an id are the last one."""
    docs = docs.drop("n_lines", "n_dropped")
    lines = written(_hashed_lines(docs, id_column, text, characters), "hashed-lines")
    shared = written(lines.groupBy(*_KEY).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"),
                                              F.count_distinct(F.struct("id")).alias("documents"))
                     .where(F.col("documents") >= documents).drop("documents"), "shared-lines")
    dropped = (look_up(lines, shared, _KEY, "n").where(~F.col("id").eqNullSafe(F.col("first")))
               .groupBy("id", "row").agg(F.collect_set("place").alias("places")))
    # The documents' own columns travel in a struct, so that their names cannot clash.
    whole = docs.select(F.struct("*").alias("doc"))
    own = F.col("doc")[text]
    joined = whole.join(dropped, F.col("doc")[id_column].eqNullSafe(F.col("id")) & (F.xxhash64(own) == F.col("row")), "left")

    def kept(lines):
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    # The text is split once, as the only element of an array, and its lines are then taken by place.
    left = F.transform(F.array(F.split(own, "\n")), kept)[0]
    return joined.select(
        *[F.when(F.col("places").isNull(), own).otherwise(left).alias(text) if c == text else F.col("doc")[c].alias(c)
          for c in docs.columns],
        F.coalesce(F.size(F.split(own, "\n")), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
