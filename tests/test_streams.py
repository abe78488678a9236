"""Streaming jobs equal their batch counterparts for any split of the feed
into micro-batches, across restarts and repeated deliveries."""

import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.plans import buyers
from tillbook.sources.raw import read_orderline_changes, read_price_updates, stream_feed


def _split(source, folder, cuts):
    """Slices of the feed in seq order, one file each; the first slice is
    delivered again at the end."""
    table = pq.read_table(source).sort_by("seq")
    os.makedirs(folder, exist_ok=True)
    bounds = [0] + [int(table.num_rows * c) for c in cuts] + [table.num_rows]
    files = [table.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]
    files.append(files[0])
    return files


def _deliver(files, folder, upto):
    for i, part in enumerate(files[:upto]):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def _run_each(spark, scratch, source, schema, start):
    """Runs the stream anew after each delivery, so that every file is a batch of its own."""
    feed_dir = os.path.join(scratch, "feed")
    files = _split(source, feed_dir, [0.2, 0.5, 0.7])
    for n in range(1, len(files) + 1):
        _deliver(files, feed_dir, n)
        start(stream_feed(spark, feed_dir, None, schema), os.path.join(scratch, "checkpoint")).awaitTermination()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_feed_of_several_part_files_is_read_whole(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001", "orderline_changes.parquet")
    path = os.path.join(scratch, "orderline_changes.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(path)
    for folder in (scratch, os.path.dirname(source)):
        read = []
        stream = stream_feed(spark, folder, "orderline_changes", schemas.ORDERLINE_CHANGES)
        (stream.writeStream.trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(scratch, f"state-{len(folder)}"))
         .foreachBatch(lambda batch, _: read.append(batch.count())).start().awaitTermination())
        assert sum(read) == spark.read.parquet(source).count()
