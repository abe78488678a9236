"""Corpus jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(text) and ``embeddings`` (vec_id, embedding) as Parquet, and returns the job's
result for every row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import audit, hmm, importance, language, lines, mixing, passages, pieces, quality, similarity, vectors

MODEL_FILE = "piece_bpe_32k.model"
GOOD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's fold, from 0 to ``parts`` - 1, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that the corpus had before."""
    return passages.passage_digests(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from labels outside fold 0 of 5."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = quality.train_quality_model(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from documents outside fold 2 of 4."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    return (language.identify_languages(docs.drop("lang"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each text under a model of the documents outside fold 1 of 5."""
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return hmm.score_texts(docs).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                                        "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similarity.near_copy_groups(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vector_groups(table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece tokens of each document, and whether they give its text back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, piece_model(), restored="restored").select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that each source weighs the square root of its size, shuffled."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that an earlier one has."""
    return lines.drop_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order: short, repetitive,
    shouting and code-like texts (A to D) and repeats of earlier texts (E)."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    checked = docs.select("*", *[c.alias(name) for name, c in audit.plain_filters(F.col("text")).items()])
    marks = table(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = audit.with_repeats(checked, "doc_id", "text", "E")
    return audit.audit_filters(rows.join(marks, F.col("doc_id") == F.col("labelled"), "left"), list("ABCDE"), "source")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents whose words are most like the benchmark's, ranked."""
    return importance.draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
