"""Document exports against documents assembled in plain Python from the
published tables as DuckDB states them."""

import json
import os
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from tillbook import runs, schemas
from tillbook.oracle import _read
from tillbook.plans import load

TABLES = ["raw_customers", "raw_products", "raw_orders", "raw_orderlines"]


def _num(text):
    return Decimal(text)


def parse(doc):
    return json.loads(doc, parse_float=_num)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    prelude = _read("published_tables")

    def fetch(sql):
        cur = con.execute(f"{prelude}\n{sql}")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]
    tables = {
        "city": fetch("SELECT * FROM city"),
        "customer": fetch("SELECT * FROM customer"),
        "product": fetch("SELECT * FROM product"),
        "order": fetch("SELECT * FROM p_order"),
        "orderline": fetch("SELECT * FROM orderline"),
    }
    return spark, folder, tables


def name(c):
    return None if c["firstName"] is None or c["lastName"] is None else f"{c['firstName']} {c['lastName']}"


def line1(c):
    a2 = c["address2"]
    if a2 is None or a2.strip(" ") == "":
        return c["address1"]
    return None if c["address1"] is None else f"{c['address1']} #{a2}"


def day(d):
    return None if d is None else d.isoformat()


def money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def indexes(t):
    cust = {c["id"]: c for c in t["customer"]}
    prod = {p["id"]: p for p in t["product"]}
    city = {c["zip"]: c for c in t["city"]}
    lines_by_order, lines_by_product = defaultdict(list), defaultdict(list)
    for l in t["orderline"]:
        lines_by_order[l["order_id"]].append(l)
        lines_by_product[l["product_id"]].append(l)
    orders = {o["id"]: o for o in t["order"]}
    orders_by_customer = defaultdict(list)
    for o in t["order"]:
        if o["customer_id"] is not None:
            orders_by_customer[o["customer_id"]].append(o)
    return cust, prod, city, orders, lines_by_order, lines_by_product, orders_by_customer


def got_docs(spark, folder, job, key):
    return {r[key]: parse(r["document"]) for r in getattr(runs, job)(spark, folder).collect()}


def test_product_documents(case):
    spark, folder, t = case
    cust, prod, city, orders, by_order, by_product, _ = indexes(t)
    want = {}
    for p in t["product"]:
        entries = []
        for l in by_product[p["id"]]:
            o = orders[l["order_id"]]
            c = cust.get(o["customer_id"])
            if c is not None:
                entries.append({"CustomerID": c["id"], "CustomerName": name(c)})
        entries.sort(key=lambda e: (e["CustomerID"], e["CustomerName"] or ""))
        want[p["id"]] = {"ProductID": p["id"], "currentPrice": money(p["currentPrice"]),
                         "productName": p["name"], "customers": entries}
    assert got_docs(spark, folder, "run_product_documents", "ProductID") == want


def test_customer_documents(case):
    spark, folder, t = case
    cust, prod, city, orders, by_order, _, by_customer = indexes(t)
    want = {}
    for c in t["customer"]:
        ci = city.get(c["zip"])
        if ci is None:
            continue
        docs = []
        for o in sorted(by_customer[c["id"]], key=lambda o: o["id"]):
            lines = sorted(by_order[o["id"]], key=lambda l: l["product_id"])
            priced = [prod[l["product_id"]]["currentPrice"] * l["quantity"] for l in lines
                      if prod[l["product_id"]]["currentPrice"] is not None]
            docs.append({"order_id": o["id"], "order_total": money(sum(priced)) if priced else None,
                         "order_date": day(o["datePlaced"]), "shipping_date": day(o["dateShipped"]),
                         "items": [{"ProductID": l["product_id"], "Quantity": l["quantity"],
                                    "ProductName": prod[l["product_id"]]["name"]} for l in lines]})
        addr2 = (None if ci["city"] is None or ci["state"] is None
                 else f"{ci['city']}, {ci['state']}   {c['zip']:05d}")
        want[c["id"]] = {"customer_id": c["id"], "customer_name": name(c), "printed_address_1": line1(c),
                         "printed_address_2": addr2, "email": c["email"],
                         "birthdate": day(c["birthdate"]), "orders": docs}
    got = got_docs(spark, folder, "run_customer_documents", "customer_id")
    assert got == want
    assert all(list(d.keys())[:3] == ["customer_id", "customer_name", "printed_address_1"]
               for d in got.values())


def test_regional_documents(case):
    spark, folder, t = case
    cust, prod, city, orders, by_order, _, by_customer = indexes(t)
    by_zip = defaultdict(list)
    for c in t["customer"]:
        if c["zip"] is not None:
            by_zip[c["zip"]].append(c)
    want = {}
    for ci in t["city"]:
        custs = []
        for c in sorted(by_zip[ci["zip"]], key=lambda c: c["id"]):
            os_ = []
            for o in sorted(by_customer[c["id"]], key=lambda o: o["id"]):
                items = [{"product_id": l["product_id"], "product_name": prod[l["product_id"]]["name"],
                          "quantity": l["quantity"]}
                         for l in sorted(by_order[o["id"]], key=lambda l: l["product_id"])]
                os_.append({"order_id": o["id"], "datePlaced": day(o["datePlaced"]),
                            "dateShipped": day(o["dateShipped"]), "items": items})
            custs.append({"customer_id": c["id"], "customer_name": name(c), "email": c["email"],
                          "printed_address_1": line1(c), "orders": os_})
        z = f"{ci['zip']:05d}"
        want[z] = {"zip": z, "city": ci["city"], "state": ci["state"], "customers": custs}
    assert got_docs(spark, folder, "run_regional_documents", "zip") == want


def test_product_order_documents(case):
    spark, folder, t = case
    cust, prod, city, orders, by_order, by_product, _ = indexes(t)
    want = {}
    for p in t["product"]:
        entries = []
        for l in sorted(by_product[p["id"]], key=lambda l: l["order_id"]):
            o = orders[l["order_id"]]
            c = cust.get(o["customer_id"])
            ci = city.get(c["zip"]) if c is not None else None
            if ci is None:
                continue
            entries.append({"order_id": o["id"], "datePlaced": day(o["datePlaced"]),
                            "dateShipped": day(o["dateShipped"]), "quantity": l["quantity"],
                            "customer": {"customer_id": c["id"], "customer_name": name(c),
                                         "email": c["email"], "city": ci["city"], "state": ci["state"]}})
        want[p["id"]] = {"product_id": p["id"], "product_name": p["name"],
                         "current_price": money(p["currentPrice"]),
                         "available_quantity": p["availableQuantity"], "orders": entries}
    assert got_docs(spark, folder, "run_product_order_documents", "product_id") == want


def test_export_all_counts(case):
    spark, folder, t = case
    got = {r.export: r.documents for r in runs.run_export_all_documents(spark, folder).collect()}
    with_city = sum(1 for c in t["customer"] if c["zip"] in {ci["zip"] for ci in t["city"]})
    assert got == {"prod": len(t["product"]), "cust": with_city, "custom1": len(t["city"]),
                   "custom2": len(t["product"])}


def few_tables(spark):
    """Made-up tables: two products, three customers of one zip, and orders of theirs with ids in several ranges."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    customers = [(i, f"N{i}", "B", None, "1 Road", None, None, None, 501) for i in (3, 70000, 140000)]
    orders = [(i, None, None, c) for i, c in ((200000, 3), (5, 3), (70001, 3), (9, 70000), (12, 140000))]
    return load.Tables(
        table([(501, "Here", "NY"), (502, "There", "MA")], schemas.CITY), table(customers, schemas.CUSTOMER),
        table([(1, "Tea }", Decimal("1.50"), 4), (2, "Cup", None, None)], schemas.PRODUCT),
        table(orders, schemas.ORDER), table([(o[0], 1, 2) for o in orders], schemas.ORDERLINE))
