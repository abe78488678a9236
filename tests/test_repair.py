"""Repaired zips, reorder likelihoods and the sales table by month."""

import datetime
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook import runs, schemas
from tillbook.plans import load, repair, reorders, sales
from tillbook.sources.raw import read_raw_tables
from tillbook.sources.snapshots import SnapshotStore


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_zips_take_the_most_common_city(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    raw, store = read_raw_tables(spark, folder), SnapshotStore(spark, os.path.join(scratch, "repaired"))
    got = {r.zip: tuple(r)[1:] for r in repair.repair_zip_cities(raw, store).collect()}
    spellings = {}
    for r in load.cleaned_customers(raw.customers).where("zip is not null").collect():
        spellings.setdefault(r.zip, Counter())[r._city, r._state] += 1
    want = {}
    for zip_, found in spellings.items():
        found = Counter({s: n for s, n in found.items() if len(s[0] or "") <= 32 and len(s[1] or "") <= 4})
        top = found.most_common(2)
        if len(top) == 2 and top[0][1] > top[1][1]:
            want[zip_] = top[0][0]
    assert {z: v[:2] for z, v in got.items()} == want and want
    plain, now = runs._tables(spark, folder), load.snapshot_tables(store, 0)
    for name, df in plain.as_dict().items():
        assert not rows(df) - rows(getattr(now, name)), name
    zips = {r.id: r.zip for r in now.customer.collect()}
    assert Counter(z for z in zips.values() if z in got) == Counter({z: v[2] for z, v in got.items()})
    assert Counter(zips[r.customer_id] for r in now.order.where("customer_id is not null").collect()
                   if zips[r.customer_id] in got) == Counter({z: v[3] for z, v in got.items()})


def test_reorder_likelihood_ranks_and_calibrates(spark, data_root):
    order = runs._tables(spark, os.path.join(data_root, "sf0.01")).order
    last = order.where("customer_id is not null").agg(F.max("datePlaced")).first()[0]
    split = last - datetime.timedelta(days=90)
    since = {r[0] for r in order.where(F.col("datePlaced") > F.lit(split)).select("customer_id").collect()}
    before = order.where(F.col("datePlaced") <= F.lit(split))
    counts = dict(before.where("customer_id is not null").groupBy("customer_id").count().collect())
    found = dict(reorders.reorder_likelihood(before).collect())
    assert found.keys() == counts.keys() and all(0 <= p <= 1 for p in found.values())

    def ranking(score):
        good, bad = (np.array([score[i] for i in score if (i in since) == side]) for side in (True, False))
        return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)

    assert ranking(found) >= ranking(counts) - 0.02
    assert abs(np.mean(list(found.values())) - np.mean([i in since for i in found])) <= 0.1


def test_reorder_likelihood_without_history(spark):
    order = spark.createDataFrame([(1, datetime.date(2024, 1, 1), None, 7), (2, None, None, 8), (3, None, None, None)], schemas.ORDER)
    assert [tuple(r) for r in reorders.reorder_likelihood(order).collect()] == [(7, 0.5)]
    assert reorders.reorder_likelihood(order.where("id > 1")).count() == 0


def test_a_month_of_sales_reads_one_folder(spark, data_root, scratch):
    facts = sales.sales_facts(runs._tables(spark, os.path.join(data_root, "sf0.001")))
    stored = sales.write_by_month(facts, os.path.join(scratch, "facts"))
    assert rows(stored.drop("month")) == rows(facts)
    assert stored.where("month is null").count() == facts.where("datePlaced is null").count() > 0
    plan = stored.where("month = '2024-03'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
