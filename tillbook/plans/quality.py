"""Data-quality reports over the raw files, the loaded rows and the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import strip_cr, to_date_any
from tillbook.operators.changes import dedupe_feed
from tillbook.operators.checks import duplicate_keys, orphans
from tillbook.operators.numbering import max_before
from tillbook.plans import load
from tillbook.sources.raw import RawTables


def check_primary_key(raw: RawTables) -> DataFrame:
    """Key values found on two or more loaded rows, before anything is set
    aside: City by zip (so one zip with two spellings), Customer, Product and
    Order by id, Orderline by (order_id, product_id)."""
    parts = []
    for table, df, key in (("city", load.load_city(raw.customers), "zip"),
                           ("customer", load.load_customer(raw.customers), "id"),
                           ("product", load.load_product(raw.products), "id"),
                           ("order", load.load_order(raw.orders), "id")):
        parts.append(duplicate_keys(df, [key])
                     .select(F.lit(table).alias("table_name"),
                             F.col(key).cast("string").alias("key_text"), "rows"))
    lines = duplicate_keys(load.load_orderline(raw.orderlines), ["order_id", "product_id"])
    parts.append(lines.select(F.lit("orderline").alias("table_name"),
                              F.concat_ws("/", F.col("order_id").cast("string"),
                                          F.col("product_id").cast("string")).alias("key_text"),
                              "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(raw: RawTables) -> DataFrame:
    """Foreign-key values of the loaded rows that name no parent row."""
    city = load.load_city(raw.customers)
    customer = load.load_customer(raw.customers)
    product = load.load_product(raw.products)
    order = load.load_order(raw.orders)
    line = load.load_orderline(raw.orderlines)
    rels = [("customer.zip", customer, "zip", city, "zip"),
            ("order.customer_id", order, "customer_id", customer, "id"),
            ("orderline.order_id", line, "order_id", order, "id"),
            ("orderline.product_id", line, "product_id", product, "id")]
    out = None
    for name, child, fk, parent, pk in rels:
        part = orphans(child, fk, parent, pk).select(
            F.lit(name).alias("relation"), F.col(fk).cast("bigint").alias("missing_key"),
            "child_rows")
        out = part if out is None else out.unionByName(part)
    return out


def zip_city_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Every (city, state) spelling under zips that have more than one, with
    the number of raw customer rows using it."""
    c = load.cleaned_customers(load.spread(raw_customers)).where(F.col("zip").isNotNull())
    spellings = (c.groupBy("zip", F.col("_city").alias("city"), F.col("_state").alias("state"))
                 .agg(F.count(F.lit(1)).alias("customers")))
    conflicted = (spellings.groupBy("zip").count().where(F.col("count") > 1).select("zip"))
    return spellings.join(conflicted, "zip", "left_semi")


def unparsed_dates(raw: RawTables) -> DataFrame:
    """Date texts that are present but cannot be read as a date."""
    def part(df, col, source):
        value = strip_cr(col)
        return (df.select(value.alias("value"))
                .where(F.col("value").isNotNull() & (F.col("value") != "")
                       & ~F.col("value").isin("0000-00-00", "00/00/0000")
                       & to_date_any("value").isNull())
                .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), "value", "rows"))
    return (part(raw.customers, "BD", "customers.BD")
            .unionByName(part(raw.orders, "Ordered", "orders.Ordered"))
            .unionByName(part(raw.orders, "Shipped", "orders.Shipped")))


def data_quality_summary(raw: RawTables) -> DataFrame:
    """All load violations in one table: rows and distinct keys per rule."""
    dom = (load.check_domains(raw)
           .groupBy("table_name", "rule")
           .agg(F.sum("rows").alias("violations"), F.count(F.lit(1)).alias("distinct_keys"))
           .select(F.lit("domain").alias("check"), "table_name", "rule", "violations",
                   "distinct_keys"))
    pk = (check_primary_key(raw).groupBy("table_name")
          .agg(F.sum("rows").alias("violations"), F.count(F.lit(1)).alias("distinct_keys"))
          .select(F.lit("primary_key").alias("check"), "table_name",
                  F.lit("duplicate_key").alias("rule"), "violations", "distinct_keys"))
    fk = (check_foreign_key(raw).groupBy("relation")
          .agg(F.sum("child_rows").alias("violations"), F.count(F.lit(1)).alias("distinct_keys"))
          .select(F.lit("foreign_key").alias("check"),
                  F.substring_index("relation", ".", 1).alias("table_name"),
                  F.col("relation").alias("rule"), "violations", "distinct_keys"))
    return dom.unionByName(pk).unionByName(fk).where(F.col("violations") > 0)


def duplicate_deliveries(orderline_changes: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Feed positions delivered more than once, and whether the copies agree
    in every column (NULLs equal)."""
    def part(feed, name):
        cols = [c for c in feed.columns]
        return (feed.groupBy("seq")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.count_distinct(F.struct(*cols)).alias("_variants"))
                .where(F.col("copies") > 1)
                .select(F.lit(name).alias("feed"), "seq", "copies",
                        (F.col("_variants") == 1).alias("identical")))
    return part(orderline_changes, "orderline_changes").unionByName(
        part(price_updates, "price_updates"))


def late_changes(orderline_changes: DataFrame, price_updates: DataFrame,
                 threshold_seconds: int = 3600) -> DataFrame:
    """Feed rows whose till time lags more than ``threshold_seconds`` behind
    the latest till time of rows that arrived before them."""
    def part(feed, name):
        rows = dedupe_feed(feed).select("seq", "ts")
        lagged = max_before(rows, "seq", "ts", "_max_before")
        exact = (F.unix_micros(F.col("_max_before")) - F.unix_micros(F.col("ts")))
        return (lagged.where(exact > F.lit(threshold_seconds * 1_000_000))
                .select(F.lit(name).alias("feed"), "seq", "ts",
                        F.floor(exact / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")))
    return part(orderline_changes, "orderline_changes").unionByName(
        part(price_updates, "price_updates"))


def duplicate_customer_emails(customer: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more customers."""
    key = F.lower(F.trim(F.col("email")))
    return (customer.where(F.col("email").isNotNull())
            .select(key.alias("email"), "id")
            .groupBy("email")
            .agg(F.array_sort(F.collect_set("id")).alias("customer_ids"))
            .withColumn("customers", F.size("customer_ids").cast("bigint"))
            .where(F.col("customers") > 1))


def load_with_quarantine(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Every loaded row the full reload sets aside, with the rule that removed it."""
    return load.publish_plan(spark, raw)[1]


def load_reconciliation(raw: RawTables, tables, quarantine: DataFrame) -> DataFrame:
    """Per table, rows in the raw file, rows the load builds, rows published
    and distinct rows set aside, so a reload can be reconciled end to end.

    City has no raw file of its own (its raw rows are the customer rows with
    a valid zip); an order line's raw rows are its unit rows.
    """
    counts = {
        "city": (load.cleaned_customers(raw.customers).where(F.col("zip").isNotNull()),
                 load.load_city(raw.customers), tables.city),
        "customer": (raw.customers, raw.customers, tables.customer),
        "product": (raw.products, raw.products, tables.product),
        "order": (raw.orders, raw.orders, tables.order),
        "orderline": (raw.orderlines, load.load_orderline(raw.orderlines), tables.orderline),
    }
    aside = (quarantine.groupBy("table_name").agg(F.sum("rows").alias("set_aside_rows")))
    parts = []
    for name, (raw_df, loaded, published) in counts.items():
        parts.append(raw_df.agg(F.count(F.lit(1)).alias("raw_rows"))
                     .select(F.lit(name).alias("table_name"), "raw_rows")
                     .join(loaded.agg(F.count(F.lit(1)).alias("loaded_rows"))
                           .withColumn("table_name", F.lit(name)), "table_name")
                     .join(published.agg(F.count(F.lit(1)).alias("published_rows"))
                           .withColumn("table_name", F.lit(name)), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.join(aside, "table_name", "left")
            .select("table_name", "raw_rows", "loaded_rows", "published_rows",
                    F.coalesce("set_aside_rows", F.lit(0)).cast("bigint").alias("set_aside_rows")))
