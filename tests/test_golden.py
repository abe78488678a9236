"""A hand-written point-of-sale set with hand-derived results."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tillbook.plans import buyers, changes, load
from tillbook.sources.snapshots import SnapshotStore

# Made-up customers, products, orders and order lines for the test.
CUSTOMERS = """ID,FN,LN,CT,ST,ZP,S1,S2,EM,BD
2,Ada,Stone,Holtsville,NY,00501,1 Elm St,4B,ada@example.com,1990-3-7
10,Bo,Reed,Holtsville,NY,501,2 Oak St,,bo@example.com,3/7/1991
11,Cy,,Austin,TX,73301,3 Ash St," ",cy@example.com,03-07-1992
12,Di,Vale,,,,4 Fir St,,di@example.com,00/00/0000
13,Ed,Wolf,Austin,TX,73301,"5 Bay St, Rear",,ed@example.com,March 7 1993
"""
PRODUCTS = '''ID,Name,Price,"Quantity on Hand"
1,Lamp,"$1,234.50",5
2,"Cable 6""",$9.99,-2
3,Vase,,0
4,Rug,20,
'''
ORDERS = """OID,CID,Ordered,Shipped
100,2,2021-01-05,1/7/2021
101,2,2-1-2021,0000-00-00
102,10,2021-03-01,Cancelled
103,11,2021-04-01 10:00:00,
104,12,2021-05-01,2021-05-02
105,10,2021-06-01,
106,,2021-07-01,
"""
ORDERLINES = """OID,PID
100,1
100,01
100,2
101,1
102,1
102,3
103,3
104,2
106,2
,1
101,
"""

PROD_JSON = [
    {"ProductID": 1, "currentPrice": 1234.50, "productName": "Lamp", "customers": [
        {"CustomerID": 2, "CustomerName": "Ada Stone"}, {"CustomerID": 2, "CustomerName": "Ada Stone"},
        {"CustomerID": 10, "CustomerName": "Bo Reed"}]},
    {"ProductID": 2, "currentPrice": 9.99, "productName": 'Cable 6"', "customers": [
        {"CustomerID": 2, "CustomerName": "Ada Stone"}, {"CustomerID": 12, "CustomerName": "Di Vale"}]},
    {"ProductID": 3, "currentPrice": None, "productName": "Vase", "customers": [
        {"CustomerID": 10, "CustomerName": "Bo Reed"}, {"CustomerID": 11, "CustomerName": None}]},
    {"ProductID": 4, "currentPrice": 20.00, "productName": "Rug", "customers": []},
]

CUST_JSON = [
    {"customer_id": 2, "customer_name": "Ada Stone", "printed_address_1": "1 Elm St #4B",
     "printed_address_2": "Holtsville, NY   00501", "email": "ada@example.com",
     "birthdate": "1990-03-07", "orders": [
         {"order_id": 100, "order_total": 2478.99, "order_date": "2021-01-05",
          "shipping_date": "2021-01-07", "items": [
              {"ProductID": 1, "Quantity": 2, "ProductName": "Lamp"},
              {"ProductID": 2, "Quantity": 1, "ProductName": 'Cable 6"'}]},
         {"order_id": 101, "order_total": 1234.50, "order_date": "2021-02-01",
          "shipping_date": None, "items": [{"ProductID": 1, "Quantity": 1, "ProductName": "Lamp"}]}]},
    {"customer_id": 10, "customer_name": "Bo Reed", "printed_address_1": "2 Oak St",
     "printed_address_2": "Holtsville, NY   00501", "email": "bo@example.com",
     "birthdate": "1991-03-07", "orders": [
         {"order_id": 102, "order_total": 1234.50, "order_date": "2021-03-01",
          "shipping_date": None, "items": [
              {"ProductID": 1, "Quantity": 1, "ProductName": "Lamp"},
              {"ProductID": 3, "Quantity": 1, "ProductName": "Vase"}]},
         {"order_id": 105, "order_total": None, "order_date": "2021-06-01",
          "shipping_date": None, "items": []}]},
    {"customer_id": 11, "customer_name": None, "printed_address_1": "3 Ash St",
     "printed_address_2": "Austin, TX   73301", "email": "cy@example.com",
     "birthdate": "1992-03-07", "orders": [
         {"order_id": 103, "order_total": None, "order_date": None, "shipping_date": None,
          "items": [{"ProductID": 3, "Quantity": 1, "ProductName": "Vase"}]}]},
    {"customer_id": 13, "customer_name": "Ed Wolf", "printed_address_1": "5 Bay St, Rear",
     "printed_address_2": "Austin, TX   73301", "email": "ed@example.com", "birthdate": None,
     "orders": []},
]

AUSTIN_JSON = {"zip": "73301", "city": "Austin", "state": "TX", "customers": [
    {"customer_id": 11, "customer_name": None, "email": "cy@example.com",
     "printed_address_1": "3 Ash St", "orders": [
         {"order_id": 103, "datePlaced": None, "dateShipped": None,
          "items": [{"product_id": 3, "product_name": "Vase", "quantity": 1}]}]},
    {"customer_id": 13, "customer_name": "Ed Wolf", "email": "ed@example.com",
     "printed_address_1": "5 Bay St, Rear", "orders": []}]}

CABLE_JSON = {"product_id": 2, "product_name": 'Cable 6"', "current_price": 9.99,
              "available_quantity": -2, "orders": [
                  {"order_id": 100, "datePlaced": "2021-01-05", "dateShipped": "2021-01-07",
                   "quantity": 1, "customer": {"customer_id": 2, "customer_name": "Ada Stone",
                                               "email": "ada@example.com", "city": "Holtsville",
                                               "state": "NY"}}]}


def _money(text):
    return round(float(text), 2)


def _parse(doc):
    """A document parsed with numbers compared by value; key order is kept."""
    return json.loads(doc, parse_float=_money)


def _norm(obj):
    return json.loads(json.dumps(obj), parse_float=_money)


def _write(folder, name, text, newline):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


@pytest.fixture(scope="module", params=["\n", "\r\n"], ids=["lf", "crlf"])
def golden(request, spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("golden"))
    paths = {name: _write(scratch, f"{name}.csv", text, request.param)
             for name, text in (("customers", CUSTOMERS), ("products", PRODUCTS),
                                ("orders", ORDERS), ("orderlines", ORDERLINES))}
    store_root = os.path.join(scratch, "snapshots")
    counts = load.full_reload(spark, paths, store_root)
    store = SnapshotStore(spark, store_root)
    return counts, load.current_tables(store), store


def test_tables(golden):
    counts, t, _ = golden
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        "city": 2, "customer": 5, "product": 4, "order": 7, "orderline": 8, "price_history": 0}
    assert sorted(tuple(r) for r in t.city.collect()) == [(501, "Holtsville", "NY"),
                                                          (73301, "Austin", "TX")]
    births = {r.id: (str(r.birthdate) if r.birthdate else None) for r in t.customer.collect()}
    assert births == {2: "1990-03-07", 10: "1991-03-07", 11: "1992-03-07", 12: None, 13: None}
    orders = {r.id: r for r in t.order.collect()}
    assert str(orders[101].datePlaced) == "2021-02-01"
    assert orders[103].datePlaced is None
    assert {k for k, r in orders.items() if r.dateShipped is not None} == {100, 104}
    assert orders[106].customer_id is None
    lines = sorted(tuple(r) for r in t.orderline.collect())
    assert lines == [(100, 1, 2), (100, 2, 1), (101, 1, 1), (102, 1, 1), (102, 3, 1),
                     (103, 3, 1), (104, 2, 1), (106, 2, 1)]
    prices = {r.id: (str(r.currentPrice) if r.currentPrice is not None else None,
                     r.availableQuantity) for r in t.product.collect()}
    assert prices == {1: ("1234.50", 5), 2: ("9.99", -2), 3: (None, 0), 4: ("20.00", None)}


def test_product_buyers(golden):
    _, t, _ = golden
    rows = buyers.product_buyers(t).collect()
    assert [tuple(r) for r in rows] == [(1, "Lamp", "2 Ada Stone, 10 Bo Reed"),
                                        (2, 'Cable 6"', "2 Ada Stone, 12 Di Vale"),
                                        (3, "Vase", "10 Bo Reed"), (4, "Rug", "")]


def _changes(spark, rows):
    return spark.createDataFrame(
        [(i + 1, op, o, p, q, None) for i, (op, o, p, q) in enumerate(rows)],
        "seq bigint, op string, order_id bigint, product_id bigint, quantity int, ts timestamp")


def test_buyer_refresh_sequence(golden, spark):
    _, t, store = golden
    stored = buyers.materialize(store, buyers.product_buyers(t), 10)
    steps = [(("insert", 105, 4, 1),), (("delete", 100, 1, None),),
             (("delete", 101, 1, None),), (("delete", 105, 4, None),)]
    expected = [{4: "10 Bo Reed"}, {1: "2 Ada Stone, 10 Bo Reed"}, {1: "10 Bo Reed"}, {4: ""}]
    lines = t.orderline
    for version, (step, want) in enumerate(zip(steps, expected), start=11):
        tt = load.Tables(t.city, t.customer, t.product, t.order, lines)
        refreshed, lines = changes.buyers_refresh(stored, tt, _changes(spark, step))
        store.write(lines, "orderline", version)
        store.write(refreshed, "product_buyers", version)
        lines = store.read("orderline", version)
        stored = store.read("product_buyers", version)
        got = {r.productID: r.customers for r in stored.collect()}
        assert len(got) == 4
        for k, v in want.items():
            assert got[k] == v


def test_new_product_is_not_added_until_full_refresh(golden, spark):
    _, t, _ = golden
    stored = buyers.product_buyers(t)
    product = t.product.unionByName(spark.createDataFrame(
        [(5, "Mat", None, 1)], "id bigint, name string, currentPrice decimal(6,2), availableQuantity int"))
    tt = load.Tables(t.city, t.customer, product, t.order, t.orderline)
    refreshed, _ = changes.buyers_refresh(stored, tt, _changes(spark, [("insert", 100, 5, 1)]))
    assert sorted(r.productID for r in refreshed.collect()) == [1, 2, 3, 4]


def test_price_history(golden, spark):
    _, t, _ = golden
    updates = spark.createDataFrame(
        [(i + 1, 2, p, None) for i, p in enumerate(["9.99", "12.00", None, "15.00", "16.00"])],
        "seq bigint, product_id bigint, newPrice string, ts timestamp"
    ).withColumn("newPrice", F.col("newPrice").cast("decimal(6,2)"))
    log = changes.price_history(t.product, updates).orderBy("id").collect()
    assert [(r.id, str(r.oldPrice), str(r.newPrice), r.product_id) for r in log] == [
        (1, "9.99", "12.00", 2), (2, "15.00", "16.00", 2)]


FAULTS = [
    ("customers", "14,Al,Ng,Dallas,TX,73301,6 Elm St,,al@example.com,1990-1-1\n", "city", "duplicate_key"),
    ("products", "1,Lamp2,$5.00,1\n", "product", "duplicate_key"),
    ("orders", "107,99,2021-08-01,\n", "order", "missing_parent"),
    ("orderlines", "100,99\n", "orderline", "missing_parent"),
    ("customers", "15,Ty,Ox,Austin,Texas,73301,7 Elm St,,ty@example.com,\n", "city", "state_too_long"),
    ("products", "6,Sofa,\"$10,000.00\",1\n", "product", "price_invalid"),
    ("customers", "16,Al,Ng,Austin,TX,73301-1234,6 Elm St,,al@example.com,\n", "customer", "zip_invalid"),
    ("customers", "7x,Al,Ng,Austin,TX,73301,6 Elm St,,al@example.com,\n", "customer", "id_invalid"),
    ("customers", "-1,Al,Ng,Austin,TX,73301,6 Elm St,,al@example.com,\n", "customer", "id_invalid"),
]


@pytest.mark.parametrize("file,extra,table,rule", FAULTS)
def test_planted_faults_are_set_aside(spark, scratch, file, extra, table, rule):
    texts = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS,
             "orderlines": ORDERLINES}
    texts[file] = texts[file] + extra
    paths = {k: _write(scratch, f"{k}.csv", v, "\n") for k, v in texts.items()}
    store = SnapshotStore(spark, os.path.join(scratch, "snap"))
    load.publish(spark, load.read_staged_files(spark, paths), store)
    q = store.read("quarantine", 0)
    assert q.where((F.col("table_name") == table) & (F.col("rule") == rule)).count() >= 1


def test_blank_customer_id_gets_next_id(spark, scratch):
    texts = {"customers": CUSTOMERS + ",Al,Ng,Austin,TX,73301,6 Elm St,,al@example.com,\n",
             "products": PRODUCTS, "orders": ORDERS, "orderlines": ORDERLINES}
    paths = {k: _write(scratch, f"{k}.csv", v, "\n") for k, v in texts.items()}
    raw = load.read_staged_files(spark, paths)
    assert [tuple(r) for r in load.new_ids(raw).collect()] == [("customer", 14)]
    ids = sorted(r.id for r in load.load_customer(raw.customers).collect())
    assert ids == [2, 10, 11, 12, 13, 14]
