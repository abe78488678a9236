"""Staging and table schemas, keys and length rules of the point-of-sale model."""

from pyspark.sql import types as T

# Staging columns of the four raw files, bound by position.
CUSTOMER_COLUMNS = ["ID", "FN", "LN", "CT", "ST", "ZP", "S1", "S2", "EM", "BD"]
PRODUCT_COLUMNS = ["ID", "Name", "Price", "QOH"]
ORDER_COLUMNS = ["OID", "CID", "Ordered", "Shipped"]
ORDERLINE_COLUMNS = ["OID", "PID"]

RAW_COLUMNS = {
    "raw_customers": CUSTOMER_COLUMNS,
    "raw_products": PRODUCT_COLUMNS,
    "raw_orders": ORDER_COLUMNS,
    "raw_orderlines": ORDERLINE_COLUMNS,
}


def staging_schema(columns):
    """All-string, nullable schema for a staged file."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


MONEY = T.DecimalType(6, 2)

CITY = T.StructType([
    T.StructField("zip", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])
CUSTOMER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address1", T.StringType()),
    T.StructField("address2", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("zip", T.IntegerType()),
])
ORDER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("datePlaced", T.DateType()),
    T.StructField("dateShipped", T.DateType()),
    T.StructField("customer_id", T.LongType()),
])
PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("currentPrice", MONEY),
    T.StructField("availableQuantity", T.IntegerType()),
])
ORDERLINE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])
PRICE_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("oldPrice", MONEY),
    T.StructField("newPrice", MONEY),
    T.StructField("ts", T.TimestampType()),
    T.StructField("product_id", T.LongType()),
])
PRODUCT_BUYERS = T.StructType([
    T.StructField("productID", T.LongType()),
    T.StructField("productName", T.StringType()),
    T.StructField("customers", T.StringType()),
])

ORDERLINE_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
])
PRICE_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("newPrice", MONEY),
    T.StructField("ts", T.TimestampType()),
])
CUSTOMER_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])
ORDER_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])
FEEDS = {
    "orderline_changes": ORDERLINE_CHANGES,
    "price_updates": PRICE_UPDATES,
    "customer_updates": CUSTOMER_UPDATES,
    "order_updates": ORDER_UPDATES,
}

TABLE_SCHEMAS = {
    "city": CITY,
    "customer": CUSTOMER,
    "product": PRODUCT,
    "order": ORDER,
    "orderline": ORDERLINE,
    "price_history": PRICE_HISTORY,
}

# Published tables in parent-first order.
TABLE_ORDER = ["city", "customer", "product", "order", "orderline", "price_history"]

# Primary keys of the published tables.
KEYS = {
    "city": ["zip"],
    "customer": ["id"],
    "product": ["id"],
    "order": ["id"],
    "orderline": ["order_id", "product_id"],
    "price_history": ["id"],
}

# Column length limits of the target tables, in characters.
MAX_LENGTH = {
    "city": {"city": 32, "state": 4},
    "customer": {"firstName": 32, "lastName": 30, "email": 128, "address1": 100,
                 "address2": 50, "phone": 32},
    "product": {"name": 128},
}

# Largest value a DECIMAL(6,2) price can hold.
MAX_PRICE = "9999.99"
