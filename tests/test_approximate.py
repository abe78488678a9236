"""Approximate and model-based reports against exact brute-force answers."""

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from tillbook import runs
from tillbook.plans import approximate, customers, forecast, sales


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return runs._tables(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_buyers_within_bounds(tables):
    exact = {r.product_id: r.buyers for r in sales.product_sales_summary(tables).collect()
             if r.buyers > 0}
    est = {r.product_id: r.buyers_estimate
           for r in approximate.approx_distinct_buyers(tables).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= (2 if v < 40 else 0.05 * v)


def test_monthly_active_within_bounds(tables):
    o = tables.order.where("datePlaced IS NOT NULL AND customer_id IS NOT NULL")
    exact = {r.m: r.n for r in o.groupBy(F.trunc("datePlaced", "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.month: r.customers_estimate
           for r in approximate.approx_monthly_active_customers(tables).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= (2 if v < 60 else 0.03 * v)


def test_heavy_hitters(tables):
    units = {r.product_id: r.units for r in sales.product_sales_summary(tables).collect()}
    total = sum(units.values())
    got = {r.product_id: r.units_estimate
           for r in approximate.heavy_hitter_products(tables).collect()}
    for k, v in units.items():
        if v >= 0.01 * total:
            assert k in got
    for k, v in got.items():
        assert units[k] >= 0.009 * total
        assert abs(v - units[k]) <= 0.001 * total


def test_sample_by_state(tables):
    pop = sales.orders_by_state(tables).select("order_id", "state")
    per_state = {r.state: r.n for r in pop.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    a = approximate.sample_orders_by_state(tables, seed=11).collect()
    b = approximate.sample_orders_by_state(tables, seed=12).collect()
    assert {r.order_id for r in a} != {r.order_id for r in b}
    assert len({r.order_id for r in a}) == len(a)
    pairs = {(r.order_id, r.state) for r in pop.collect()}
    assert all((r.order_id, r.state) in pairs for r in a)
    kept = {}
    for r in a:
        kept[r.state] = kept.get(r.state, 0) + 1
    for s, n in per_state.items():
        assert abs(kept.get(s, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_households_match_union_find(tables):
    rows = tables.customer.select("id", "email", "address1", "zip").collect()
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first = {}
    for r in rows:
        keys = []
        if r.email is not None:
            keys.append(("e", r.email.strip(" ").lower()))
        if r.address1 is not None and r.zip is not None:
            keys.append(("a", r.zip, " ".join(p for p in r.address1.strip(" ").lower().split(" ") if p)))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(r.id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = r.id
    groups = {}
    for r in rows:
        groups.setdefault(find(r.id), []).append(r.id)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = {r.customer_id: (r.household_id, r.size)
           for r in customers.household_clusters(tables).collect()}
    assert got == want


def test_segments_cover_every_customer(tables):
    seg = customers.customer_segments(tables)
    assert seg.count() == tables.customer.count()
    assert seg.select("customer_id").distinct().count() == tables.customer.count()
    names = {r.segment for r in seg.select("segment").distinct().collect()}
    assert names <= {n for n, _ in customers.SEGMENTS} | {"no orders"}


def test_forecast_covers_every_product_with_complete_weeks(spark, tables):
    f = forecast.demand_forecast(tables).collect()
    assert all(r.forecast_units >= 0 for r in f)
    assert {r.horizon for r in f} == {1, 2, 3, 4}
    assert {r.product_id for r in f} == {r.id for r in tables.product.select("id").collect()}

    # Made-up orders: two complete weeks with 4 and 10 units, and an unfinished one with 1.
    days = {1: datetime.date(2024, 1, 1), 2: datetime.date(2024, 1, 14), 3: datetime.date(2024, 1, 15)}
    order = spark.createDataFrame([(i, d) for i, d in days.items()], "id bigint, datePlaced date")
    lines = spark.createDataFrame([(1, 7, 4), (2, 7, 10), (3, 7, 1)], "order_id bigint, product_id bigint, quantity int")
    product = spark.createDataFrame([(7,), (8,)], "id bigint")
    t = tables.__class__(tables.city, tables.customer, product, order, lines)
    got = {(r.product_id, r.horizon): r for r in forecast.demand_forecast(t, horizon=1).collect()}
    assert got[7, 1].forecast_units == pytest.approx((0.3 * 10 + 0.21 * 4) / 0.51)
    assert got[7, 1].week_start == datetime.date(2024, 1, 15)
    assert got[8, 1].forecast_units == 0


def test_fuzzy_match_finds_planted_variants(spark, tables):
    # Made-up customers for the test: two spellings of one person and a stranger.
    extra = spark.createDataFrame(
        [(9_000_001, "Mara", "Lindqvist", "Mara.Lindqvist@Example.com ", "12 Birch Rd", None, None, None, 11111),
         (9_000_002, "mara", "Lindquist", "mara.lindqvist@example.com", "12  Birch Rd", None, None, None, 11111),
         (9_000_003, "Otto", "Brandt", "otto@example.net", "9 Pine Ct", None, None, None, 22222)],
        tables.customer.schema)
    t = tables.__class__(tables.city, tables.customer.unionByName(extra), tables.product,
                         tables.order, tables.orderline)
    got = {(r.customer_id, r.match_id) for r in customers.fuzzy_customer_match(t).collect()}
    assert (9_000_002, 9_000_001) in got
    assert not any(9_000_003 in pair for pair in got)


def test_fuzzy_match_keeps_a_household_apart(spark, tables):
    # Made-up customers for the test: a couple, one of them twice, and a father and son of one name.
    day = datetime.date
    home = ("home@example.com", "4 Elm St", None, None)
    people = [(1, "Ines", "Moreau", *home, day(1980, 1, 2)), (2, "Paul", "Moreau", *home, day(1978, 5, 6)),
              (3, "paul", "Moreau", *home, day(1978, 5, 6)), (4, "Paul", "Moreau", *home, day(2004, 7, 8)),
              (5, "Paul", "Moreau", *home, day(2004, 7, 8))]
    rows = [dict(zip(("id", "firstName", "lastName", "email", "address1", "address2", "phone", "birthdate"), p), zip=11111)
            for p in people]
    names = tables.customer.columns
    customer = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], tables.customer.schema)
    t = tables.__class__(tables.city, customer, tables.product, tables.order, tables.orderline)
    assert {(r.customer_id, r.match_id) for r in customers.fuzzy_customer_match(t).collect()} == {(3, 2), (5, 4)}
