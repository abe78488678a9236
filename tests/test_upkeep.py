"""Reloads that publish all or nothing, and one run over all change feeds."""

import os
from collections import Counter
from types import SimpleNamespace

import pytest

from tillbook import schemas
from tillbook.operators.asof import value_in_force
from tillbook.plans import buyers, changes, customers, load
from tillbook.sources.raw import RawTables, read_feed


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _raw(spark, lines):
    """Made-up raw files without violations, but for what ``lines`` add."""
    def table(columns, *found):
        return spark.createDataFrame(list(found), ", ".join(f"{c} string" for c in columns))
    return RawTables(
        table(schemas.CUSTOMER_COLUMNS, ("1", "Ada", "Stone", "Austin", "TX", "73301", "1 Elm St", "", "a@x.org", "1990-01-02\r")),
        table(schemas.PRODUCT_COLUMNS, ("1", "Mug", "$4.50", "7"), (None, "Pen", "1", "2")),
        table(schemas.ORDER_COLUMNS, ("5", "1", "2024-01-02", None)),
        table(schemas.ORDERLINE_COLUMNS, ("5", "1"), ("5", "1"), *lines))


def test_value_in_force_matches_brute_force(spark):
    updates = [(k, t, s, (None if s % 5 == 0 else s)) for s, (k, t) in enumerate([(1, 10 * i % 97) for i in range(60)] + [(2, 50), (2, 50)])]
    asked = [(k, t, n) for n, (k, t) in enumerate([(1, i) for i in range(0, 110, 3)] + [(2, 49), (2, 50), (3, 5), (1, None)])]
    stamp = "timestamp_micros(t) AS ts"
    u = spark.createDataFrame(updates, "k long, t long, seq long, v long").selectExpr("k", stamp, "seq", "v")
    a = spark.createDataFrame(asked, "k long, t long, n long").selectExpr("k", stamp, "n")
    want = {}
    for k, t, n in asked:
        before = [(x[1], x[2], x[3]) for x in updates if t is not None and x[0] == k and x[1] <= t]
        want[n] = max(before, key=lambda x: x[:2])[2:] if before else None
    for width in (7, 1000):
        got = value_in_force(a, u, "k", "v", "found", width=width).collect()
        assert {r.n: None if r.found is None else tuple(r.found) for r in got} == want


@pytest.fixture
def people(spark):
    """Made-up customers: one entered twice with another first letter, and twins who share an email, one of them entered twice."""
    c = [(1, "Catherine", "Moss", "c.moss@x.org", "1 Elm St", None, None, "1980-05-06", 501),
         (2, "Katherine", "Moss", "C.Moss@x.org", "1 Elm St", None, None, "1980-05-06", 501),
         (3, "Al", "Ray", "ray@x.org", "2 Elm St", None, None, "2001-01-01", 501),
         (4, "Bernadette", "Ray", "ray@x.org", "2 Elm St", None, None, "2001-01-01", 501),
         (5, "Bernadete", "Ray", "ray@x.org", "2 Elm St", None, None, "2001-01-01", 501)]
    names = [f.name for f in schemas.CUSTOMER.fields]
    return spark.createDataFrame(c, names[0] + " long, " + ", ".join(f"{n} string" for n in names[1:-1]) + ", zip int").withColumn(
        "birthdate", changes.F.to_date("birthdate"))


def test_one_person_with_another_first_letter_matches_and_twins_do_not(people):
    found = customers.fuzzy_customer_match(SimpleNamespace(customer=people)).collect()
    assert [(r.customer_id, r.match_id) for r in sorted(found)] == [(2, 1), (5, 4)]


def test_segments_without_any_order_date(spark, people):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLE_SCHEMAS.items()}
    undated = spark.createDataFrame([(7, None, None, 1)], schemas.ORDER)
    t = load.Tables(**{**empty, "customer": people, "order": undated})
    assert {(r.customer_id, r.segment) for r in customers.customer_segments(t).collect()} == {(i, "no orders") for i in range(1, 6)}
