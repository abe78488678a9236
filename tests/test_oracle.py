"""Every query with a DuckDB statement of its result gives the same rows."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from tillbook import runs
from tillbook.oracle import oracle_queries

TABLES = ["raw_customers", "raw_products", "raw_orders", "raw_orderlines",
          "orderline_changes", "price_updates", "customer_updates", "order_updates"]
ORACLES = oracle_queries()
NAMES = sorted(n for n in ORACLES if hasattr(runs, f"run_{n}"))


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, folder, duck, name):
    got = getattr(runs, f"run_{name}")(spark, folder).collect()
    want = duck.execute(ORACLES[name]).fetchall()
    g, w = rows_of(got), rows_of(want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
