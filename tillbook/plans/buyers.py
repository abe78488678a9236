"""Buyers per product: the view, its stored copy and keyed reads of it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import buyer_label, large_groups, ordered_distinct_concat
from tillbook.plans.load import Tables
from tillbook.sources.snapshots import SnapshotStore

VIEW_NAME = "product_buyers"


def purchases(orderline: DataFrame, order: DataFrame, customer: DataFrame) -> DataFrame:
    """Order lines with the customer who owns the order: Orderline -> Order
    -> Customer by inner joins, so a line whose order has no customer drops.
    Columns: order_id, product_id, quantity, customer_id, firstName, lastName
    and the customer's other columns as needed by callers."""
    o = order.select(F.col("id").alias("order_id"), "customer_id", "datePlaced", "dateShipped")
    c = customer.select(F.col("id").alias("customer_id"), "firstName", "lastName", "email", "zip")
    return (orderline.join(o, "order_id")
            .where(F.col("customer_id").isNotNull())
            .join(c, "customer_id"))


def buyer_lists(orderline: DataFrame, order: DataFrame, customer: DataFrame) -> DataFrame:
    """``(product_id, customers)``: distinct buyer labels per product joined
    by ``', '`` in numeric customer-id order, for products with a labelled
    buyer."""
    p = purchases(orderline.select("order_id", "product_id"), order, customer)
    labelled = p.select("product_id", "customer_id",
                        buyer_label("customer_id", "firstName", "lastName").alias("label"))
    return ordered_distinct_concat(labelled, "product_id", "customer_id", "label", "customers",
                                   large=large_groups(orderline, "product_id"))


def product_buyers(tables: Tables) -> DataFrame:
    """Every product with its distinct buyers as ``'2 Ada Stone, 10 Bo Reed'``,
    or the empty string when it has none, ordered by product id.

    Buyers are aggregated per product before the left join to Product; that is
    equal to joining first because Product ids are unique, and it keeps the
    collected rows narrow.
    """
    lists = buyer_lists(tables.orderline, tables.order, tables.customer)
    p = tables.product.select(F.col("id").alias("productID"), F.col("name").alias("productName"))
    return (p.join(lists, p["productID"] == lists["product_id"], "left")
            .select("productID", "productName",
                    F.coalesce(F.col("customers"), F.lit("")).alias("customers"))
            .orderBy("productID"))


def register_view(df: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Publishes ``df`` as a temporary view, replacing an earlier one."""
    df.createOrReplaceTempView(name)
    return df


def materialize(store: SnapshotStore, df: DataFrame, version: int,
                table: str = "product_buyers") -> DataFrame:
    """Stores ``df`` as a new version of ``table``, laid out in buckets of
    productID and sorted, and returns the stored rows read back."""
    store.write_buckets(df, table, version, "productID")
    store.commit(version, {"kind": "materialize", "table": table})
    return store.read(table, version)
