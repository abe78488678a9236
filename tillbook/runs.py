"""Ready-to-run jobs over a folder of point-of-sale tables.

Each ``run_*`` function takes a ``SparkSession`` and the folder holding the
raw files (``raw_customers``, ``raw_products``, ``raw_orders``,
``raw_orderlines``) and the feeds (``orderline_changes``, ``price_updates``)
as Parquet, and returns the job's result as a DataFrame. Jobs that publish,
export or keep state write to a new folder under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.plans import approximate, buyers, changes, customers, documents, forecast, load
from tillbook.plans import quality, recommend, reorders, repair, sales, upkeep
from tillbook.sources import raw as rawsrc
from tillbook.sources.documents import read_documents, write_documents
from tillbook.sources.snapshots import SnapshotStore
from tillbook.sources.workspace import new_folder, widen_shuffles
from tillbook.streaming import feeds

# The instant at which ``run_price_as_of`` reads prices.
PRICE_INSTANT = "2025-04-01 00:00:00"


def _raw(spark, data_dir):
    raw = rawsrc.read_raw_tables(spark, data_dir)
    widen_shuffles(spark, load.row_count(raw.orderlines))
    return raw


_PUBLISHED = {}
_PUBLISHING = threading.Lock()


def published_store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """The snapshot the full reload publishes from ``data_dir``.

    Reports read the published tables, not the raw files. The snapshot is
    published once per session and set of input files, and again whenever a
    raw file changes (path, length or modification time).
    """
    with _PUBLISHING:
        return _published(spark, data_dir)


def _published(spark, data_dir) -> SnapshotStore:
    paths = [rawsrc.table_path(data_dir, name) for name in schemas.RAW_COLUMNS]
    key = (spark.sparkContext.applicationId, data_dir, rawsrc.input_signature(spark, paths))
    if key not in _PUBLISHED:
        store = SnapshotStore(spark, new_folder(spark, "published"))
        load.publish(spark, _raw(spark, data_dir), store, version=0)
        _PUBLISHED[key] = store
    return _PUBLISHED[key]


def _tables(spark, data_dir) -> load.Tables:
    """The published tables of ``data_dir``, read from their snapshot."""
    return load.snapshot_tables(published_store(spark, data_dir), 0)


def _new_store(spark, label) -> SnapshotStore:
    return SnapshotStore(spark, new_folder(spark, label))


# ---------------------------------------------------------------- loads

def run_load_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_city(_raw(spark, data_dir).customers)


def run_load_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_customer(_raw(spark, data_dir).customers)


def run_load_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_product(_raw(spark, data_dir).products)


def run_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_order(_raw(spark, data_dir).orders)


def run_load_orderline(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_orderline(_raw(spark, data_dir).orderlines)


def run_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.new_ids(_raw(spark, data_dir))


def run_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set-aside rows written beside the published snapshot."""
    return published_store(spark, data_dir).read("quarantine", 0)


# ---------------------------------------------------------------- checks

def run_check_domains(spark, data_dir):
    return load.check_domains(_raw(spark, data_dir))


def run_check_primary_key(spark, data_dir):
    return quality.check_primary_key(_raw(spark, data_dir))


def run_check_foreign_key(spark, data_dir):
    return quality.check_foreign_key(_raw(spark, data_dir))


def run_zip_city_conflicts(spark, data_dir):
    return quality.zip_city_conflicts(_raw(spark, data_dir).customers)


def run_unparsed_dates(spark, data_dir):
    return quality.unparsed_dates(_raw(spark, data_dir))


def run_data_quality_summary(spark, data_dir):
    return quality.data_quality_summary(_raw(spark, data_dir))


def run_duplicate_deliveries(spark, data_dir):
    return quality.duplicate_deliveries(rawsrc.read_orderline_changes(spark, data_dir),
                                        rawsrc.read_price_updates(spark, data_dir))


def run_late_changes(spark, data_dir):
    return quality.late_changes(rawsrc.read_orderline_changes(spark, data_dir),
                                rawsrc.read_price_updates(spark, data_dir))


def run_load_reconciliation(spark, data_dir):
    """Raw, loaded, published and set-aside row counts per table."""
    store = published_store(spark, data_dir)
    return quality.load_reconciliation(_raw(spark, data_dir), load.snapshot_tables(store, 0),
                                       store.read("quarantine", 0))


def run_duplicate_customer_emails(spark, data_dir):
    return quality.duplicate_customer_emails(_tables(spark, data_dir).customer)


# ---------------------------------------------------------------- buyers view

def run_product_buyers(spark, data_dir):
    """The buyers-per-product view, also registered as a temporary view."""
    return buyers.register_view(buyers.product_buyers(_tables(spark, data_dir)))


def _buyers_store(spark, data_dir) -> SnapshotStore:
    """Where the stored buyers table lives, beside the tables it is built from."""
    return SnapshotStore(spark, f"{published_store(spark, data_dir).root}/buyers")


def run_materialize_product_buyers(spark, data_dir):
    """Stores the buyers table anew; from then on readers get this copy."""
    store = _buyers_store(spark, data_dir)
    version = max(store.versions(), default=-1) + 1
    return buyers.materialize(store, buyers.product_buyers(_tables(spark, data_dir)), version)


def _stored_buyers(spark, data_dir):
    """The store and version of the newest buyers table, stored first if it never was."""
    store = _buyers_store(spark, data_dir)
    if not store.versions():
        run_materialize_product_buyers(spark, data_dir)
    return store, store.versions()[-1]


def run_product_buyers_lookup(spark, data_dir):
    """Rows of the stored buyers table for the products the order-line feed names."""
    ids = rawsrc.read_orderline_changes(spark, data_dir).select("product_id")
    store, version = _stored_buyers(spark, data_dir)
    return store.lookup("product_buyers", version, ids)


def _working_copy(spark, data_dir, label, names=None, with_buyers=False) -> SnapshotStore:
    """A new store whose version 0 is the published tables, and the stored buyers,
    named without copying them. Jobs that change tables change it there, so that
    every job starts from what the full reload published."""
    store = _new_store(spark, label)
    if with_buyers:
        store.adopt(*_stored_buyers(spark, data_dir), ["product_buyers"])
    feeds.start(store, published_store(spark, data_dir), 0, names or schemas.TABLE_ORDER)
    return store


def _refreshed_buyers(spark, data_dir, op) -> SnapshotStore:
    t = _tables(spark, data_dir)
    store = _working_copy(spark, data_dir, "buyers-refresh", with_buyers=True)
    kept = changes.kept_line_changes(rawsrc.read_orderline_changes(spark, data_dir), t.order, t.product, op)
    feeds.refresh_stored_buyers(store, 0, 1, kept, t)
    store.commit(1, {"kind": f"buyers_refresh:{op or 'all'}"}, since=0)
    return store


def run_buyers_refresh_batch(spark, data_dir):
    return _refreshed_buyers(spark, data_dir, None).read("product_buyers", 1)


def run_buyers_refresh_insert(spark, data_dir):
    return _refreshed_buyers(spark, data_dir, "insert").read("product_buyers", 1)


def run_buyers_refresh_delete(spark, data_dir):
    return _refreshed_buyers(spark, data_dir, "delete").read("product_buyers", 1)


# ---------------------------------------------------------------- documents

def _export(spark, df, id_key, id_type, label):
    path = new_folder(spark, label)
    write_documents(df, "document", path)
    return read_documents(spark, path, id_key, id_type)


def run_product_documents(spark, data_dir):
    return _export(spark, documents.product_documents(_tables(spark, data_dir)),
                   "ProductID", "bigint", "prod")


def run_customer_documents(spark, data_dir):
    return _export(spark, documents.customer_documents(_tables(spark, data_dir)),
                   "customer_id", "bigint", "cust")


def run_regional_documents(spark, data_dir):
    return _export(spark, documents.regional_documents(_tables(spark, data_dir)),
                   "zip", "string", "custom1")


def run_product_order_documents(spark, data_dir):
    return _export(spark, documents.product_order_documents(_tables(spark, data_dir)),
                   "product_id", "bigint", "custom2")


def run_export_all_documents(spark, data_dir):
    """Writes the four exports from one published snapshot and counts lines."""
    t = _tables(spark, data_dir)
    root = new_folder(spark, "documents")

    def export(item):
        name, build, _, _ = item
        path = f"{root}/{name}"
        write_documents(build(t), "document", path)
        return name, spark.read.text(path).count()
    # The four exports are independent Spark jobs and run concurrently.
    with ThreadPoolExecutor(max_workers=len(documents.EXPORTS)) as pool:
        counts = list(pool.map(export, documents.EXPORTS))
    return spark.createDataFrame(counts, "export string, documents bigint")


def run_product_documents_refresh(spark, data_dir):
    """Writes new documents for the products that the order-line feed touches, as a
    folder of their own; ``changes.current_documents`` reads them over an earlier export."""
    refreshed, _ = changes.refreshed_product_documents(
        _tables(spark, data_dir), rawsrc.read_orderline_changes(spark, data_dir))
    return _export(spark, refreshed, "ProductID", "bigint", "prod-refresh")


def run_order_totals(spark, data_dir):
    return documents.order_totals(_tables(spark, data_dir))


def run_printed_addresses(spark, data_dir):
    return documents.printed_addresses(_tables(spark, data_dir))


# ---------------------------------------------------------------- changes

def run_apply_orderline_changes(spark, data_dir):
    """Writes the buckets of Orderline that the feed changes and reads the table back."""
    t = _tables(spark, data_dir)
    store = _working_copy(spark, data_dir, "lines")
    kept = changes.kept_line_changes(rawsrc.read_orderline_changes(spark, data_dir), t.order, t.product)
    feeds.apply_to_lines(store, 0, 1, kept)
    store.commit(1, {"kind": "orderline_changes"}, since=0)
    return store.read("orderline", 1)


def run_apply_price_updates(spark, data_dir):
    """Writes the buckets of Product that the feed changes and reads the table back."""
    store = _working_copy(spark, data_dir, "prices")
    feeds.apply_to_prices(store, 0, 1, rawsrc.read_price_updates(spark, data_dir))
    store.commit(1, {"kind": "price_updates"}, since=0)
    return store.read("product", 1)


def _history(spark, data_dir):
    t = _tables(spark, data_dir)
    return changes.price_history(t.product, rawsrc.read_price_updates(spark, data_dir))


def run_price_history(spark, data_dir):
    """Logs price changes and appends them to the published PriceHistory.

    The commit records the last update logged, so that a second run on the same
    feed appends nothing."""
    store = published_store(spark, data_dir)
    with _PUBLISHING:
        prev, meta = store.latest()
        updates = rawsrc.read_price_updates(spark, data_dir).where(F.col("seq") > meta.get("logged_seq", feeds.NO_SEQ))
        last = updates.agg(F.max("seq")).first()[0]
        if last is not None:
            last_id = feeds.append_history(store, prev, prev + 1, updates)
            store.commit(prev + 1, {**meta, "kind": "price_history", "logged_seq": last, "last_id": last_id}, since=prev)
        return store.read("price_history", store.latest()[0])


def run_price_as_of(spark, data_dir):
    t = _tables(spark, data_dir)
    return changes.price_as_of(t.product, rawsrc.read_price_updates(spark, data_dir),
                               PRICE_INSTANT)


def run_price_change_summary(spark, data_dir):
    return changes.price_change_summary(_history(spark, data_dir))


def run_price_changes_by_month(spark, data_dir):
    return changes.price_changes_by_month(_history(spark, data_dir))


def run_large_price_moves(spark, data_dir):
    return changes.large_price_moves(_history(spark, data_dir))


# ---------------------------------------------------------------- streams

def _stream(spark, data_dir, name, schema):
    return rawsrc.stream_feed(spark, data_dir, name, schema)


def run_orderline_upsert_stream(spark, data_dir):
    t = _tables(spark, data_dir)
    store = _working_copy(spark, data_dir, "upsert-stream", ["orderline"])
    q = feeds.maintain_orderline(_stream(spark, data_dir, "orderline_changes", schemas.ORDERLINE_CHANGES),
                                 store, new_folder(spark, "checkpoint"), t.order, t.product)
    q.awaitTermination()
    return store.read("orderline", store.latest()[0])


def run_buyers_refresh_stream(spark, data_dir):
    store = _working_copy(spark, data_dir, "buyers-stream", ["orderline"], with_buyers=True)
    q = feeds.maintain_buyers(_stream(spark, data_dir, "orderline_changes", schemas.ORDERLINE_CHANGES),
                              store, new_folder(spark, "checkpoint"), _tables(spark, data_dir))
    q.awaitTermination()
    return store.read("product_buyers", store.latest()[0])


def run_current_price_stream(spark, data_dir):
    store = _working_copy(spark, data_dir, "price-stream", ["product"])
    q = feeds.maintain_prices(_stream(spark, data_dir, "price_updates", schemas.PRICE_UPDATES),
                              store, new_folder(spark, "checkpoint"))
    q.awaitTermination()
    return store.read("product", store.latest()[0])


def run_price_history_stream(spark, data_dir):
    store = _working_copy(spark, data_dir, "history-stream", ["product", "price_history"])
    q = feeds.audit_prices(_stream(spark, data_dir, "price_updates", schemas.PRICE_UPDATES),
                           store, new_folder(spark, "checkpoint"))
    q.awaitTermination()
    return store.read("price_history", store.latest()[0])


def run_units_per_hour_stream(spark, data_dir):
    store = SnapshotStore(spark, new_folder(spark, "hours-stream"))
    feeds.seed_units_per_hour(spark, store)
    q = feeds.units_per_hour(_stream(spark, data_dir, "orderline_changes",
                                     schemas.ORDERLINE_CHANGES),
                             store, new_folder(spark, "checkpoint"))
    q.awaitTermination()
    return feeds.hours_so_far(store)


# ---------------------------------------------------------------- all tables

def run_strict_reload(spark, data_dir):
    """Publishes a new version beside the current one, or nothing on any violation."""
    with _PUBLISHING:
        return upkeep.strict_reload(_raw(spark, data_dir), _published(spark, data_dir))


def run_apply_all_changes(spark, data_dir):
    """Applies the four feeds to the published tables and compares them before and after."""
    store = _working_copy(spark, data_dir, "all-changes", with_buyers=True)
    feed = {name: rawsrc.read_feed(spark, data_dir, name) for name in schemas.FEEDS}
    return upkeep.compare_versions(store, *upkeep.apply_all_changes(store, feed))


def run_revenue_at_sale_price(spark, data_dir):
    return changes.revenue_at_sale_price(_tables(spark, data_dir), rawsrc.read_orderline_changes(spark, data_dir),
                                         rawsrc.read_price_updates(spark, data_dir))


def run_buyers_refresh_drift(spark, data_dir):
    """Stored buyers that renamed customers and reassigned orders have made stale."""
    t = _tables(spark, data_dir)
    store = _refreshed_buyers(spark, data_dir, None)
    customer = changes.rename_customers(t.customer, rawsrc.read_feed(spark, data_dir, "customer_updates"))
    order = changes.reassign_orders(t.order, rawsrc.read_feed(spark, data_dir, "order_updates"), t.customer)
    now = load.Tables(t.city, customer, t.product, order, store.read("orderline", 1))
    return changes.buyers_drift(store.read("product_buyers", 1), buyers.product_buyers(now))


def run_repair_zip_cities(spark, data_dir):
    """Publishes the repaired tables in a store of their own."""
    return repair.repair_zip_cities(_raw(spark, data_dir), _new_store(spark, "repaired"))


# ---------------------------------------------------------------- reports

def run_reorder_likelihood(spark, data_dir):
    return reorders.reorder_likelihood(_tables(spark, data_dir).order)


def run_sales_facts(spark, data_dir):
    """Writes the flat sales table by month and reads it back."""
    return sales.write_by_month(sales.sales_facts(_tables(spark, data_dir)), new_folder(spark, "sales-facts")).drop("month")


def _report(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_tables(spark, data_dir))
    run.__doc__ = fn.__doc__
    run.__name__ = f"run_{fn.__name__}"
    return run


run_customer_order_summary = _report(sales.customer_order_summary)
run_product_sales_summary = _report(sales.product_sales_summary)
run_daily_sales = _report(sales.daily_sales)
run_monthly_sales_by_state = _report(sales.monthly_sales_by_state)
run_shipping_lag_by_month = _report(sales.shipping_lag_by_month)
run_open_orders = _report(sales.open_orders)
run_top_products_by_state = _report(sales.top_products_by_state)
run_top_customers_by_spend = _report(sales.top_customers_by_spend)
run_products_bought_together = _report(sales.products_bought_together)
run_customer_age_bands = _report(sales.customer_age_bands)
run_repeat_purchase_rate = _report(sales.repeat_purchase_rate)
run_basket_size_distribution = _report(sales.basket_size_distribution)
run_stock_position = _report(sales.stock_position)
run_unsold_products = _report(sales.unsold_products)
run_inactive_customers = _report(sales.inactive_customers)
run_monthly_cohort_retention = _report(sales.monthly_cohort_retention)
run_approx_distinct_buyers = _report(approximate.approx_distinct_buyers)
run_approx_monthly_active_customers = _report(approximate.approx_monthly_active_customers)
run_approx_order_total_quantiles = _report(approximate.approx_order_total_quantiles)
run_heavy_hitter_products = _report(approximate.heavy_hitter_products)
run_sample_orders_by_state = _report(approximate.sample_orders_by_state)
run_household_clusters = _report(customers.household_clusters)
run_fuzzy_customer_match = _report(customers.fuzzy_customer_match)
run_customer_segments = _report(customers.customer_segments)
run_demand_forecast = _report(forecast.demand_forecast)
run_product_recommendations = _report(recommend.product_recommendations)
