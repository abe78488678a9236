"""Operators checked against brute-force versions on small, awkward inputs."""

import random

from pyspark.sql import functions as F

from tillbook.functions import ordered_distinct_concat
from tillbook.operators.graph import connected_components, split_large_keys
from tillbook.operators.lookup import look_up
from tillbook.operators.numbering import (max_before, number_by_order, number_in_scan_order,
                                          previous_in_group)
from tillbook.operators.sketches import heavy_hitters


def test_number_in_scan_order_is_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x")
    got = sorted(r.n for r in number_in_scan_order(df, "n", 41).collect())
    assert got == list(range(42, 1042))


def test_number_by_order_follows_order(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "seq long")
    got = {r.seq: r.n for r in number_by_order(df, "seq", "n", 100, width=64).collect()}
    want = {k: i + 101 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_max_before_matches_scan(spark):
    rnd = random.Random(5)
    rows = [(s, rnd.randint(0, 1000)) for s in rnd.sample(range(5000), 300)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.m for r in max_before(df, "seq", "v", "m", width=50).collect()}
    best, want = None, {}
    for s, v in sorted(rows):
        want[s] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_previous_in_group_across_ranges(spark):
    rnd = random.Random(9)
    rows = []
    for seq in range(400):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        val = None if rnd.random() < 0.2 else rnd.randint(0, 5)
        rows.append((key, seq, val))
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    got = {r.seq: (r.p, r.h) for r in previous_in_group(df, "k", "seq", "v", "p", "h", width=16).collect()}
    last, want = {}, {}
    for k, s, v in rows:
        want[s] = (last[k], True) if k in last else (None, False)
        last[k] = v
    assert got == want


def test_ordered_distinct_concat(spark):
    rows = [(1, 10, "10 Bo"), (1, 2, "2 Ada"), (1, 2, "2 Ada"), (1, 100000, "100000 Zed"),
            (1, 70000, "70000 Yul"), (2, 5, None), (3, 7, "7 Cy")]
    df = spark.createDataFrame(rows, "g long, o long, label string")
    got = {r.g: r.s for r in ordered_distinct_concat(df, "g", "o", "label", "s",
                                                      bucket_width=1000).collect()}
    assert got == {1: "2 Ada, 10 Bo, 70000 Yul, 100000 Zed", 3: "7 Cy"}


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(1)
    rows = [(1, 50)] * 200 + [(k, rnd.randint(1, 3)) for k in rnd.choices(range(2, 3000), k=20000)]
    rows += [(7, 4)] * 300 + [(None, 5)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(5)
    exact = {}
    for k, w in rows:
        if k is not None:
            exact[k] = exact.get(k, 0) + w
    total = sum(w for _, w in rows)
    got = {r.key: r.weight_estimate for r in heavy_hitters(df, "k", "w", 0.01, 0.001).collect()}
    for k, v in exact.items():
        if v >= 0.01 * total:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= (0.01 - 0.001) * total
        assert exact[k] - 0.001 * total <= est <= exact[k]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(4)
    edges = [(rnd.randint(1, 300), f"k{rnd.randint(1, 150)}") for _ in range(400)]
    edges += [(n, "hot") for n in range(301, 340)] + [(5, "hot")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for n, k in edges:
        a, b = find(("n", n)), find(("k", k))
        if a != b:
            parent[a] = b
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(("n", n)), set()).add(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "n long, k string")
    got = {r.n: (r.component, r.size) for r in connected_components(df, "n", "k").collect()}
    assert got == want


def test_connected_components_long_chain(spark):
    # A chain of 200 records, each linked to the next through its own key.
    edges = [(i, f"k{i}") for i in range(200)] + [(i + 1, f"k{i}") for i in range(199)]
    df = spark.createDataFrame(edges, "n long, k string")
    got = {r.n: (r.component, r.size) for r in connected_components(df, "n", "k").collect()}
    assert got == {i: (0, 200) for i in range(200)}


def test_frequent_keys_meet_all_their_rows(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"))
    table = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    got = look_up(rows, table, ["k"], "n")
    assert got.count() == 5000 and got.where("k = 0 and least = 0").count() == 1667


def test_a_key_with_most_records_is_split(spark):
    edges = [(n, "hot") for n in range(10, 4010)] + [(n, f"k{n // 2}") for n in range(4000, 6000)] + [(1, "hot"), (7, None)]
    df = spark.createDataFrame(edges, "n long, k string")
    parts = split_large_keys(df.dropna()).groupBy("k", "part").count()
    assert 50 <= parts.agg({"count": "max"}).first()[0] <= 150
    got = {r.n: (r.component, r.size) for r in connected_components(df, "n", "k").collect()}
    want = {n: (1, 4001) for n in [1, *range(10, 4010)]}
    want |= {n: (n - n % 2, 2) for n in range(4010, 6000)}
    assert got == want
    assert connected_components(df.limit(0), "n", "k").count() == 0


def test_copies_that_differ_by_microseconds_are_not_identical(spark):
    from tillbook.plans.quality import duplicate_deliveries
    rows = spark.sql("""SELECT * FROM VALUES (1L, timestamp'2025-01-01 00:00:00.000100'), (1L, timestamp'2025-01-01 00:00:00.000400'),
                        (2L, timestamp'2025-01-01 00:00:00'), (2L, timestamp'2025-01-01 00:00:00') AS t(seq, ts)""")
    got = {r.seq: r.identical for r in duplicate_deliveries(rows, rows.where("false")).collect()}
    assert got == {1: False, 2: True}


def test_price_changes_are_counted_in_utc_months(spark):
    from tillbook.plans.changes import price_changes_by_month
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        history = spark.sql("SELECT 1L AS id, 1L AS product_id, 1.00BD AS oldPrice, 2.00BD AS newPrice, "
                            "timestamp'2025-02-01 00:30:00Z' AS ts")
        assert str(price_changes_by_month(history).first().month) == "2025-02-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
