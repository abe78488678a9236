"""Sales, stock and customer reports over the published tables.

Revenue is always valued at the current product price; lines without a
price are skipped, and a sum over no priced line is NULL. Per-order figures
are aggregated once (``order_figures``) and reused, so every report reads
Orderline through one partial aggregation by order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.plans.load import Tables

REVENUE = "decimal(38,2)"


def line_values(t: Tables) -> DataFrame:
    """Order lines with the product's current price and the line value."""
    price = t.product.select(F.col("id").alias("product_id"), "currentPrice")
    return (t.orderline.join(price, "product_id", "left")
            .withColumn("value", F.col("currentPrice") * F.col("quantity")))


def order_figures(t: Tables) -> DataFrame:
    """Per order with lines: ``lines``, ``units`` and ``revenue``."""
    return (line_values(t).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("value").alias("revenue")))


def orders_with_figures(t: Tables) -> DataFrame:
    """Every order with its figures; orders without lines get 0 lines and
    units and a NULL revenue."""
    f = order_figures(t)
    o = t.order.join(f, t.order["id"] == f["order_id"], "left")
    return o.select(F.col("id").alias("order_id"), "customer_id", "datePlaced", "dateShipped",
                    F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.col("revenue"))


def customer_order_summary(t: Tables) -> DataFrame:
    """Per customer: orders, first and last order date, units and spend."""
    o = orders_with_figures(t).where(F.col("customer_id").isNotNull())
    per = (o.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.min("datePlaced").alias("first_order"), F.max("datePlaced").alias("last_order"),
                F.sum("units").alias("units"), F.sum("revenue").alias("total")))
    c = t.customer.select(F.col("id").alias("customer_id"))
    return (c.join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "first_order", "last_order",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.col("total").cast(REVENUE).alias("total")))


def product_sales_summary(t: Tables) -> DataFrame:
    """Per product: units, order lines, distinct buyers and revenue."""
    o = t.order.select(F.col("id").alias("order_id"), "customer_id")
    per = (t.orderline.join(o, "order_id", "left")
           .groupBy("product_id")
           .agg(F.sum("quantity").cast("bigint").alias("units"),
                F.count(F.lit(1)).alias("orders"),
                F.count_distinct("customer_id").alias("buyers")))
    p = t.product.select(F.col("id").alias("product_id"), "currentPrice")
    j = p.join(per, "product_id", "left")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return j.select("product_id", units.alias("units"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
                    (F.col("currentPrice") * units.cast("decimal(20,0)")).cast(REVENUE)
                    .alias("revenue"))


def daily_sales(t: Tables) -> DataFrame:
    """Orders, units and revenue per day of placement."""
    return (orders_with_figures(t).where(F.col("datePlaced").isNotNull())
            .groupBy(F.col("datePlaced").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def orders_by_state(t: Tables) -> DataFrame:
    """Orders whose customer exists and has a zip naming a City, with the
    City's state."""
    c = t.customer.select(F.col("id").alias("customer_id"), "zip").join(
        t.city.select("zip", "state"), "zip")
    return orders_with_figures(t).join(c.select("customer_id", "state"), "customer_id")


def monthly_sales_by_state(t: Tables) -> DataFrame:
    """Orders, units and revenue per calendar month and customer state."""
    o = orders_by_state(t).where(F.col("datePlaced").isNotNull())
    return (o.groupBy(F.trunc("datePlaced", "month").alias("month"), "state")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def _smallest_at_share(counts: DataFrame, group: str, value: str, share: float, name: str):
    """Per group, the smallest ``value`` whose cumulative count reaches
    ``share`` of the group's total (``counts`` holds value counts ``n``)."""
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = (counts.withColumn("_cum", F.sum("n").over(w))
           .withColumn("_tot", F.sum("n").over(Window.partitionBy(group))))
    return (cum.where(F.col("_cum") >= F.col("_tot") * F.lit(share))
            .groupBy(group).agg(F.min(value).alias(name)))


def shipping_lag_by_month(t: Tables) -> DataFrame:
    """Days from placement to shipping per month of placement: count, mean,
    median and 90th percentile of the non-negative lags."""
    o = (t.order.where(F.col("datePlaced").isNotNull() & F.col("dateShipped").isNotNull())
         .select(F.trunc("datePlaced", "month").alias("month"),
                 F.datediff("dateShipped", "datePlaced").alias("lag")))
    stats = (o.groupBy("month")
             .agg(F.count(F.when(F.col("lag") >= 0, 1)).alias("shipped_orders"),
                  F.count(F.when(F.col("lag") < 0, 1)).alias("negative_lag"),
                  F.avg(F.when(F.col("lag") >= 0, F.col("lag"))).alias("mean_days")))
    counts = o.where(F.col("lag") >= 0).groupBy("month", "lag").agg(F.count(F.lit(1)).alias("n"))
    p50 = _smallest_at_share(counts, "month", "lag", 0.5, "p50_days")
    p90 = _smallest_at_share(counts, "month", "lag", 0.9, "p90_days")
    return (stats.join(p50, "month", "left").join(p90, "month", "left")
            .select("month", "shipped_orders", "negative_lag", "mean_days",
                    F.col("p50_days").cast("int"), F.col("p90_days").cast("int")))


def open_orders(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Orders placed but not shipped, with age at ``as_of``, units and value."""
    o = orders_with_figures(t).where(F.col("datePlaced").isNotNull() & F.col("dateShipped").isNull())
    return o.select("order_id", "customer_id", "datePlaced",
                    F.datediff(F.to_date(F.lit(as_of)), "datePlaced").alias("age_days"),
                    "units", F.col("revenue").cast("decimal(28,2)").alias("order_total"))


def top_products_by_state(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by units in each state.

    The rank filter lets Spark keep only each task's local top ``k`` per
    state before the shuffle.
    """
    c = (t.customer.select(F.col("id").alias("customer_id"), "zip")
         .join(t.city.select("zip", "state"), "zip"))
    o = t.order.select(F.col("id").alias("order_id"), "customer_id").join(c, "customer_id")
    units = (t.orderline.join(o, "order_id").groupBy("state", "product_id")
             .agg(F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("state").orderBy(F.col("units").desc(), F.col("product_id"))
    return (units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("state", F.col("rank").cast("int"), "product_id", "units"))


def top_customers_by_spend(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest spend, ranked from 1."""
    s = customer_order_summary(t).where(F.col("total").isNotNull())
    top = s.orderBy(F.col("total").desc(), F.col("customer_id")).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total",
                      "orders")


def products_bought_together(t: Tables, min_orders: int = 5) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` orders.

    A product on fewer than ``min_orders`` orders cannot be in such a pair,
    so those lines are dropped before the self-join on order, which then
    pairs lines of one order only (each order's pairs grow with the square of
    its distinct products).
    """
    lines = t.orderline.select("order_id", "product_id")
    frequent = (lines.groupBy("product_id").count()
                .where(F.col("count") >= min_orders).select("product_id"))
    kept = lines.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


# Age bands by whole years at the reference date, youngest first.
AGE_BANDS = [(None, 25, "under 25"), (25, 35, "25-34"), (35, 45, "35-44"), (45, 55, "45-54"),
             (55, 65, "55-64"), (65, None, "65+")]


def age_band(birthdate: str, as_of: str = "2025-01-01"):
    ref = F.to_date(F.lit(as_of))
    b = F.col(birthdate)
    before_birthday = ((F.month(b) > F.month(ref))
                       | ((F.month(b) == F.month(ref)) & (F.dayofmonth(b) > F.dayofmonth(ref))))
    age = F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = F.when(b.isNull() | (b > ref), F.lit("unknown"))
    for low, high, name in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age < high)
        band = band.when(cond, F.lit(name))
    return band


def customer_age_bands(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Customers, orders and revenue per age band at ``as_of``."""
    c = t.customer.select(F.col("id").alias("customer_id"), age_band("birthdate", as_of).alias("band"))
    o = (orders_with_figures(t).where(F.col("customer_id").isNotNull())
         .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                     F.sum("revenue").alias("revenue")))
    return (c.join(o, "customer_id", "left").groupBy("band")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def repeat_purchase_rate(t: Tables) -> DataFrame:
    """Per product, buyers and the share who bought it in two or more orders."""
    o = t.order.select(F.col("id").alias("order_id"), "customer_id")
    per = (t.orderline.join(o, "order_id").where(F.col("customer_id").isNotNull())
           .groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    return (per.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers")))


def basket_size_distribution(t: Tables) -> DataFrame:
    """Orders, units and revenue by number of distinct products per order."""
    return (orders_with_figures(t).groupBy("lines")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def stock_position(t: Tables) -> DataFrame:
    """Stock on hand against units waiting in unshipped orders."""
    unshipped = t.order.where(F.col("dateShipped").isNull()).select(F.col("id").alias("order_id"))
    waiting = (t.orderline.join(unshipped, "order_id", "left_semi")
               .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("open_units")))
    p = t.product.select(F.col("id").alias("product_id"),
                         F.col("availableQuantity").alias("available"))
    j = p.join(waiting, "product_id", "left")
    open_units = F.coalesce("open_units", F.lit(0)).cast("bigint")
    short = (F.when(F.col("available").isNull(), F.lit(None))
             .when(F.col("available") < open_units, open_units - F.col("available"))
             .otherwise(F.lit(0))).cast("bigint")
    return j.select("product_id", "available", open_units.alias("open_units"),
                    short.alias("shortfall"))


def unsold_products(t: Tables) -> DataFrame:
    """Products on no order line."""
    return (t.product.join(t.orderline.select(F.col("product_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("product_id"), "name", "currentPrice", "availableQuantity"))


def inactive_customers(t: Tables) -> DataFrame:
    """Customers who never placed an order."""
    return (t.customer.join(t.order.select(F.col("customer_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("customer_id"), "email", "zip"))


def monthly_cohort_retention(t: Tables) -> DataFrame:
    """Customers by month of first order, and how many order in each later
    month (whole calendar months since the first)."""
    c = t.customer.select(F.col("id").alias("customer_id"))
    active = (t.order.where(F.col("datePlaced").isNotNull() & F.col("customer_id").isNotNull())
              .join(c, "customer_id", "left_semi")
              .select("customer_id", F.trunc("datePlaced", "month").alias("month"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return (active.join(first, "customer_id")
            .groupBy("cohort", since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort"))


def sales_facts(t: Tables) -> DataFrame:
    """One row per order line with its order, customer, place and product.

    No line is lost: without a customer or a zip, the columns that depend on it
    are NULL. ``amount`` is the quantity at the current price."""
    orders = t.order.select(F.col("id").alias("order_id"), "datePlaced", "dateShipped", "customer_id")
    places = t.customer.select(F.col("id").alias("customer_id"), "zip").join(t.city, "zip", "left")
    products = t.product.select(F.col("id").alias("product_id"), F.col("name").alias("productName"), "currentPrice")
    return (t.orderline.join(orders, "order_id", "left").join(places, "customer_id", "left").join(products, "product_id", "left")
            .select("order_id", "product_id", "quantity", "datePlaced", "dateShipped", "customer_id", "zip", "city", "state",
                    "productName", "currentPrice", (F.col("currentPrice") * F.col("quantity")).cast("decimal(17,2)").alias("amount")))


def write_by_month(facts: DataFrame, path: str) -> DataFrame:
    """Stores ``facts`` in a folder per month of datePlaced and reads them back with the column ``month``.

    Lines without a date have a folder of their own. A month with very many rows,
    dated or not, is split over several files."""
    (facts.withColumn("month", F.date_format("datePlaced", "yyyy-MM")).hint("rebalance", "month")
     .write.partitionBy("month").parquet(path))
    return facts.sparkSession.read.schema(facts.withColumn("month", F.lit("")).schema).parquet(path)
