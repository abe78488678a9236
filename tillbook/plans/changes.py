"""Applying change feeds to the published tables, refreshing the stored
buyers table, and the price history.

A change feed carries a ``seq`` that rises with arrival; rows sharing a
``seq`` are repeated deliveries. Order lines are keyed by (order, product)
and the change with the largest ``seq`` decides. The stored buyers table is
refreshed only for products a change touches, and a price change is logged
when a product's price moves from one non-NULL value to another.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import large_groups
from tillbook.operators.asof import value_in_force
from tillbook.operators.changes import apply_upserts, dedupe_feed, last_change, restrict, update_by_key, update_columns
from tillbook.operators.numbering import DEFAULT_WIDTH, number_by_order, previous_in_group
from tillbook.plans.buyers import buyer_lists
from tillbook.plans.documents import product_documents
from tillbook.plans.load import Tables

LINE_KEYS = ["order_id", "product_id"]


def kept_line_changes(changes: DataFrame, order: DataFrame, product: DataFrame,
                      op: str = None) -> DataFrame:
    """Order-line changes that count: one row per ``seq``, optionally only one
    ``op``, naming a published order and a published product."""
    c = dedupe_feed(changes)
    if op is not None:
        c = c.where(F.col("op") == F.lit(op))
    c = c.join(order.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    return c.join(product.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def apply_line_changes(orderline: DataFrame, kept: DataFrame) -> DataFrame:
    """Orderline after the kept changes: per (order, product) the change with
    the largest ``seq`` decides; an insert sets the quantity, a delete
    removes the line (a no-op when it is missing)."""
    last = last_change(kept, LINE_KEYS, "seq", ["op", "quantity"])
    return apply_upserts(orderline, last, LINE_KEYS, "op", "insert", ["quantity"])


def apply_orderline_changes(t: Tables, changes: DataFrame, op: str = None) -> DataFrame:
    return apply_line_changes(t.orderline, kept_line_changes(changes, t.order, t.product, op))


def kept_price_updates(updates: DataFrame, product: DataFrame) -> DataFrame:
    """Price updates that count: one row per ``seq`` naming a published product."""
    return dedupe_feed(updates).join(
        product.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def apply_price_updates(product: DataFrame, updates: DataFrame) -> DataFrame:
    """Product with each price replaced by the ``newPrice`` (NULL included)
    of its update with the largest ``seq``; other columns unchanged."""
    last = last_change(kept_price_updates(updates, product), ["product_id"], "seq", ["newPrice"])
    return update_by_key(product, last, "id", "product_id", "currentPrice", "newPrice")


def rename_customers(customer: DataFrame, updates: DataFrame) -> DataFrame:
    """Customer with both names from each customer's update with the largest ``seq``, NULL included."""
    names = ["firstName", "lastName"]
    return update_columns(customer, last_change(dedupe_feed(updates), ["customer_id"], "seq", names), "id", "customer_id", names)


def reassign_orders(order: DataFrame, updates: DataFrame, customer: DataFrame) -> DataFrame:
    """Order with the owner from each order's update with the largest ``seq``: a published customer or nobody."""
    known = customer.select(F.col("id").alias("customer_id"))
    kept = dedupe_feed(updates)
    kept = restrict(kept, known, "customer_id").unionByName(kept.where(F.col("customer_id").isNull()))
    return update_columns(order, last_change(kept, ["order_id"], "seq", ["customer_id"]), "id", "order_id", ["customer_id"])


def price_history(product: DataFrame, updates: DataFrame, start_id: int = 0,
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """One log row per update that moves a product's price from one non-NULL
    value to a different one.

    Per product in ``seq`` order, the price before an update is the previous
    update's ``newPrice`` (NULL included) or, for the first update, the
    product's ``currentPrice``. Ids run from ``start_id + 1`` in ``seq`` order
    across all products. A product with many updates is split into ``seq``
    ranges, so it is not handled by one task.
    """
    kept = kept_price_updates(updates, product)
    prev = previous_in_group(kept, "product_id", "seq", "newPrice", "_prev", "_has_prev", width)
    seed = product.select(F.col("id").alias("product_id"), F.col("currentPrice").alias("_seed"))
    prev = prev.join(seed, "product_id", "left")
    old = F.when(F.col("_has_prev"), F.col("_prev")).otherwise(F.col("_seed"))
    logged = (prev.withColumn("oldPrice", old)
              .where(F.col("oldPrice").isNotNull() & F.col("newPrice").isNotNull()
                     & (F.col("oldPrice") != F.col("newPrice")))
              .select("seq", "oldPrice", "newPrice", "ts", "product_id"))
    numbered = number_by_order(logged, "seq", "id", start_id, width)
    # The log's time is never NULL: a change without one is stamped now.
    return numbered.select("id", "oldPrice", "newPrice",
                           F.coalesce(F.col("ts"), F.current_timestamp()).alias("ts"), "product_id")


def touched_products(kept: DataFrame) -> DataFrame:
    return kept.select("product_id").distinct()


def refresh_buyers(stored: DataFrame, t_after: Tables, touched: DataFrame) -> DataFrame:
    """The stored buyers table with ``customers`` recomputed for the touched
    products over the changed tables; no row is added or removed and names
    are not refreshed. Only the touched products' lines are read."""
    lines = t_after.orderline.join(touched, "product_id", "left_semi")
    lists = buyer_lists(lines, t_after.order, t_after.customer)
    updates = (touched.join(lists, "product_id", "left")
               .select("product_id", F.coalesce("customers", F.lit("")).alias("customers")))
    return update_by_key(stored, updates, "productID", "product_id", "customers", "customers")


def buyers_refresh(stored: DataFrame, t: Tables, changes: DataFrame, op: str = None):
    """Applies the kept changes (optionally of one ``op``) to Orderline and
    refreshes the stored buyers table: ``(refreshed, changed orderline)``."""
    kept = kept_line_changes(changes, t.order, t.product, op)
    lines = apply_line_changes(t.orderline, kept)
    after = Tables(t.city, t.customer, t.product, t.order, lines, t.price_history)
    return refresh_buyers(stored, after, touched_products(kept)), lines


def refreshed_product_documents(t: Tables, changes: DataFrame):
    """Product documents recomputed only for products named by a kept
    change, over the changed Orderline: ``(documents, changed orderline)``."""
    kept = kept_line_changes(changes, t.order, t.product)
    lines = apply_line_changes(t.orderline, kept)
    touched = touched_products(kept)
    after = Tables(t.city, t.customer, t.product, t.order,
                   lines.join(touched, "product_id", "left_semi"), t.price_history)
    products = t.product.join(touched.select(F.col("product_id").alias("id")), "id", "left_semi")
    return product_documents(after, products, large_groups(t.orderline, "product_id")), lines


def current_documents(exported: DataFrame, refreshed: DataFrame, id_col: str) -> DataFrame:
    """What readers of an export see after a refresh: the refreshed documents in place of the earlier ones."""
    return exported.join(refreshed.select(id_col), id_col, "left_anti").unionByName(refreshed)


def price_as_of(product: DataFrame, updates: DataFrame, instant: str) -> DataFrame:
    """Every product's price at ``instant`` (UTC): the ``newPrice`` of its
    update with the largest ``ts`` not after the instant (ties by larger
    ``seq``), else the loaded price."""
    at = datetime.datetime.fromisoformat(instant).replace(tzinfo=datetime.timezone.utc)
    micros = int(at.timestamp()) * 1_000_000 + at.microsecond
    kept = kept_price_updates(updates, product).where(F.col("ts") <= F.timestamp_micros(F.lit(micros)))
    last = (kept.groupBy("product_id")
            .agg(F.max_by(F.struct(F.col("newPrice").alias("p")),
                          F.struct("ts", "seq")).alias("_u")))
    j = product.join(last, product["id"] == last["product_id"], "left")
    return j.select(F.col("id").alias("product_id"),
                    F.when(F.col("_u").isNotNull(), F.col("_u")["p"])
                    .otherwise(F.col("currentPrice")).alias("price"),
                    F.when(F.col("_u").isNotNull(), F.lit("update"))
                    .otherwise(F.lit("load")).alias("source"))


def price_change_summary(history: DataFrame) -> DataFrame:
    """Per product in the price history: number of changes, first and last
    change time, lowest and highest price seen and the net change."""
    first = F.min_by(F.struct("ts", "oldPrice"), "id")
    last = F.max_by(F.struct("ts", "newPrice"), "id")
    return (history.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("changes"), first.alias("_f"), last.alias("_l"),
                 F.least(F.min("oldPrice"), F.min("newPrice")).alias("min_price"),
                 F.greatest(F.max("oldPrice"), F.max("newPrice")).alias("max_price"))
            .select("product_id", "changes", F.col("_f")["ts"].alias("first_ts"),
                    F.col("_l")["ts"].alias("last_ts"), "min_price", "max_price",
                    (F.col("_l")["newPrice"] - F.col("_f")["oldPrice"])
                    .cast("decimal(7,2)").alias("net_change")))


def large_price_moves(history: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Logged changes of at least ``ratio`` times the old price."""
    diff = F.col("newPrice") - F.col("oldPrice")
    return (history.where((F.col("oldPrice") > 0)
                          & (F.abs(diff) >= F.col("oldPrice") * F.lit(ratio).cast("decimal(3,2)")))
            .select("id", "product_id", "oldPrice", "newPrice", "ts",
                    (diff.cast("double") / F.col("oldPrice").cast("double")).alias("change_ratio")))


def price_changes_by_month(history: DataFrame) -> DataFrame:
    """Per product and calendar month (UTC) of the change: number of logged
    price changes, the first old price, the last new price and the net
    change, from the price history."""
    day = F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int")
    month = F.trunc(F.date_from_unix_date(day), "month")
    return (history.groupBy("product_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.min_by("oldPrice", "id").alias("first_price"),
                 F.max_by("newPrice", "id").alias("last_price"))
            .withColumn("net_change", (F.col("last_price") - F.col("first_price")).cast("decimal(7,2)")))


def revenue_at_sale_price(t: Tables, line_changes: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Per product, what the lines added since the load earned at the price in
    force when they were rung up, and what they would earn at today's price.

    A line counts if its last change is an insert. Lines without a price or a
    quantity add nothing to a revenue, which is NULL if no line is left."""
    kept = kept_line_changes(line_changes, t.order, t.product)
    lines = last_change(kept, LINE_KEYS, "seq", ["op", "quantity", "ts"]).where("op = 'insert'")
    sold = value_in_force(lines, kept_price_updates(price_updates, t.product), "product_id", "newPrice", "_set")
    today = apply_price_updates(t.product, price_updates).select("id", F.col("currentPrice").alias("_today"))
    loaded = t.product.select(F.col("id").alias("product_id"), F.col("currentPrice").alias("_loaded"))
    then = F.when(F.col("_set").isNotNull(), F.col("_set")["value"]).otherwise(F.col("_loaded"))
    priced = sold.join(loaded, "product_id").withColumn("_then", then)
    units = (priced.groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                  F.sum(F.col("_then") * F.col("quantity")).cast("decimal(38,2)").alias("revenue_then"),
                  F.sum("quantity").alias("_known")))
    # Today's price is one per product, so it multiplies the units instead of every line.
    return units.join(today, F.col("product_id") == F.col("id")).select(
        "product_id", "lines", "units", "revenue_then",
        (F.col("_known") * F.col("_today")).cast("decimal(38,2)").alias("revenue_now"))


def buyers_drift(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Products whose stored buyers differ from a full recomputation."""
    now = current.select(F.col("productID").alias("_id"), F.col("customers").alias("current_customers"))
    return (stored.join(now, F.col("productID") == F.col("_id"))
            .where(~F.col("customers").eqNullSafe(F.col("current_customers")))
            .select("productID", F.col("customers").alias("stored_customers"), "current_customers"))
