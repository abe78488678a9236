"""Laws that hold whatever the data or the partitioning."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tillbook import runs
from tillbook.functions import clean, to_id
from tillbook.plans import buyers, load
from tillbook.sources.raw import read_raw_tables


def test_quantities_sum_to_kept_raw_rows(spark, data_root):
    raw = read_raw_tables(spark, os.path.join(data_root, "odd"))
    lines = load.load_orderline(raw.orderlines)
    kept = raw.orderlines.where(to_id(clean("OID")).isNotNull() & to_id(clean("PID")).isNotNull())
    assert lines.agg(F.sum("quantity")).first()[0] == kept.count()


def test_results_do_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_raw_tables(spark, folder)
    outputs = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        tables, quarantine = load.publish_plan(spark, raw)
        outputs.append((Counter(tuple(r) for r in buyers.product_buyers(tables).collect()),
                        Counter(tuple(r) for r in quarantine.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outputs[0] == outputs[1]


def test_republishing_gives_identical_tables(spark, data_root, scratch):
    from tillbook.sources.snapshots import SnapshotStore
    raw = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    store = SnapshotStore(spark, os.path.join(scratch, "snap"))
    load.publish(spark, raw, store)
    load.publish(spark, raw, store)
    assert [v for v, _ in store.commits()] == [0, 1]
    for table in ("city", "customer", "product", "order", "orderline", "quarantine"):
        first = Counter(tuple(r) for r in store.read(table, 0).collect())
        assert first == Counter(tuple(r) for r in store.read(table, 1).collect()), table


def test_lookup_reads_each_stored_row_once(spark, data_root, scratch):
    from tillbook.sources.snapshots import SnapshotStore
    t = runs._tables(spark, os.path.join(data_root, "sf0.001"))
    store = SnapshotStore(spark, os.path.join(scratch, "buyers"))
    stored = buyers.materialize(store, buyers.product_buyers(t), 0)
    ids = spark.createDataFrame([(1,), (1,), (2,), (10**12,)], "product_id long")
    got = sorted(r.productID for r in store.lookup("product_buyers", 0, ids).collect())
    assert got == sorted(r.productID for r in stored.where("productID IN (1, 2)").collect())
