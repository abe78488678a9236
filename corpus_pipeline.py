"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again for the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs, mixing, passages, pieces, quality, similarity
from tillbook.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs, jobs.table(spark, folder, "labels"))
    return quality.score_quality(docs, model, name="_score").where(F.col("_score") >= jobs.GOOD).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return similarity.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents of which no word is left."""
    cut = passages.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents to the target weights of their sources and shuffles them."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's SentencePiece token ids."""
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("source mix", mix_sources),
    ("SentencePiece tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
