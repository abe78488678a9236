"""Staging reads, document export and the snapshot store."""

import os

import pytest
from pyspark.sql import functions as F

from tillbook import runs
from tillbook.plans import load
from tillbook.sources.snapshots import SnapshotStore


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_uncommitted_versions_are_invisible(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    df = spark.range(3).withColumn("v", F.lit(1))
    store.write(df, "t", 0)
    assert store.latest() == (None, None)
    store.commit(0, {"note": "first"})
    store.write(df, "t", 1)
    assert store.latest() == (0, {"note": "first"})
    os.makedirs(os.path.join(scratch, "store", "_commits", "v=7"))
    assert store.versions() == [0]


def test_a_second_materialize_replaces_the_stored_buyers(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = runs.run_materialize_product_buyers(spark, folder)
    second = runs.run_materialize_product_buyers(spark, folder)
    assert sorted(first.collect()) == sorted(second.collect())
    looked_up = runs.run_product_buyers_lookup(spark, folder)
    assert set(looked_up.inputFiles()) - set(second.inputFiles()) == {
        f for f in looked_up.inputFiles() if "orderline_changes" in f}


def test_lookup_reads_only_the_buckets_of_its_keys(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    store.write_buckets(spark.range(1000), "t", 0, "id")
    store.commit(0)
    found = store.lookup("t", 0, spark.createDataFrame([(0,), (0,), (999,), (2000,)], "k bigint"))
    assert sorted(r.id for r in found.collect()) == [0, 999]
    assert len({os.path.dirname(f) for f in found.inputFiles()}) <= 3 < len(store.tables(0)["t"]["parts"])
    assert store.lookup("t", 0, spark.createDataFrame([], "k bigint")).count() == 0


def test_a_reload_parses_its_files_once(spark, scratch, monkeypatch):
    # Made-up files of one row each.
    paths = {}
    for name, text in (("customers", "ID,FN,LN,CT,ST,ZP,S1,S2,EM,BD\n" + ",".join(["1"] * 10)), ("products", "ID,Name,Price,QOH\n1,a,2,3"),
                       ("orders", "OID,CID,Ordered,Shipped\n1,1,,"), ("orderlines", "OID,PID\n1,1")):
        paths[name] = f"{scratch}/{name}.csv"
        with open(paths[name], "w") as f:
            f.write(text + "\n")
    seen, publish = [], load.publish

    def watched(spark, raw, store):
        seen.extend(df.inputFiles()[0] for df in vars(raw).values())
        return publish(spark, raw, store)
    monkeypatch.setattr(load, "publish", watched)
    counts = dict(load.full_reload(spark, paths, f"{scratch}/tables").collect())
    assert counts["product"] == counts["order"] == counts["orderline"] == 1
    assert len(seen) == 4 and all(f.endswith(".parquet") for f in seen)
    assert not any(os.path.exists(f.removeprefix("file://")) for f in seen)
