"""Intermediate results written to the cluster's shared folder."""

from pyspark.sql import DataFrame

from tillbook.sources.workspace import new_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table that no lost executor can take away.

    Reading it needs none of the work behind ``df``, whose shuffle files are
    released as soon as the table is complete."""
    spark = df.sparkSession
    folder = new_folder(spark, label)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
