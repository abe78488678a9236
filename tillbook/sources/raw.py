"""The four raw files as staged string tables, and the change feeds."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas


@dataclass
class RawTables:
    """Staged raw files: every field a nullable string, bound by position."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    orderlines: DataFrame


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Reads ``raw_customers``, ``raw_products``, ``raw_orders`` and
    ``raw_orderlines`` (Parquet copies of the staged files) from ``folder``."""
    def read(name):
        cols = schemas.RAW_COLUMNS[name]
        df = spark.read.parquet(table_path(folder, name))
        return df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return RawTables(read("raw_customers"), read("raw_products"),
                     read("raw_orders"), read("raw_orderlines"))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A change feed as a batch DataFrame."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEEDS[name].fields])


def read_orderline_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "orderline_changes")


def read_price_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "price_updates")


def input_signature(spark: SparkSession, paths) -> tuple:
    """(path, length, modification time) of every file under ``paths``, read
    through the Hadoop file system of the session, so a changed input is
    noticed on any storage Spark reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    return tuple(sorted(out))


def _is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def stream_feed(spark: SparkSession, folder: str, name: str | None, schema) -> DataFrame:
    """A change feed read as a stream of micro-batches.

    ``folder`` holds the feed's Parquet files; when ``name`` is given only the
    table ``<name>.parquet`` in it is read, a single file or a folder of part
    files, otherwise every Parquet file. The files present together form one
    batch: part files of one table are in no order, and changes older than
    those already applied would be ignored.
    """
    reader = spark.readStream.schema(schema)
    if name and _is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    if name:  # a stream reads folders only
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    return reader.parquet(folder)
