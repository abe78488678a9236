"""Cleaning the four raw files into the six published point-of-sale tables.

Loading follows the source files' own cleaning rules (see ``tillbook.functions``):
trailing carriage returns are stripped, empty text becomes NULL, ids, zips,
prices, counts and dates are parsed strictly, and rows without an id get new
ids above the largest one used. Publishing then sets rows aside in three
steps before anything is written:

1. rows whose raw text breaks a type or length rule (``check_domains``);
   an over-long city or state removes only the City row;
2. identical rows count once, then every row whose key still repeats, and
   rows with a NULL key;
3. parents first: customers whose zip names no kept City, orders whose
   customer is not kept, order lines whose order or product is not kept.

``published_tables`` returns the kept tables as a lazy plan; ``full_reload``
writes them, parents first, into a new snapshot that becomes visible only
once complete.
"""

import weakref
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import clean, to_date_any, to_id, to_int, to_money, to_zip
from tillbook.operators.checks import failed_rules
from tillbook.operators.numbering import number_in_scan_order
from tillbook.sources.csv import read_staging
from tillbook.sources.raw import RawTables
from tillbook.sources.snapshots import SnapshotStore, conform
from tillbook.sources.workspace import new_folder, partitions_for, widen_shuffles

# Tables stored in buckets of a key, so that a change rewrites only those it names.
BUCKET_KEYS = {"customer": "id", "order": "id", "product": "id", "orderline": "product_id"}


@dataclass
class Tables:
    """The point-of-sale tables."""

    city: DataFrame
    customer: DataFrame
    product: DataFrame
    order: DataFrame
    orderline: DataFrame
    price_history: DataFrame = None

    def as_dict(self) -> dict:
        return {"city": self.city, "customer": self.customer, "product": self.product,
                "order": self.order, "orderline": self.orderline,
                "price_history": self.price_history}


# ---------------------------------------------------------------- cleaning

def _carry_new_id(raw: DataFrame):
    return [F.col("_new_id")] if "_new_id" in raw.columns else []


def _id(key: str, raw: DataFrame):
    """The parsed id, or the new id handed out to a row without one."""
    if "_new_id" in raw.columns:
        return F.when(F.col(key).isNull(), F.col("_new_id")).otherwise(to_id(key))
    return to_id(key)


def cleaned_customers(raw: DataFrame) -> DataFrame:
    """Raw customer rows with every field cleaned once, then typed."""
    c = raw.select(*[clean(col).alias(col) for col in schemas.CUSTOMER_COLUMNS],
                   *_carry_new_id(raw))
    return c.select(
        F.col("ID").alias("_raw_key"),
        _id("ID", raw).alias("id"),
        F.col("FN").alias("firstName"),
        F.col("LN").alias("lastName"),
        F.col("EM").alias("email"),
        F.col("S1").alias("address1"),
        F.col("S2").alias("address2"),
        F.lit(None).cast("string").alias("phone"),
        to_date_any("BD").alias("birthdate"),
        to_zip("ZP").alias("zip"),
        F.col("ZP").alias("_zip_text"),
        F.col("CT").alias("_city"),
        F.col("ST").alias("_state"),
    )


def customer_rules(df: DataFrame, with_city: bool = True) -> dict:
    """Type and length rules of a cleaned customer row, by rule name."""
    L = schemas.MAX_LENGTH
    rules = {
        "id_invalid": F.col("_raw_key").isNotNull() & F.col("id").isNull(),
        "first_name_too_long": F.length("firstName") > L["customer"]["firstName"],
        "last_name_too_long": F.length("lastName") > L["customer"]["lastName"],
        "email_too_long": F.length("email") > L["customer"]["email"],
        "address1_too_long": F.length("address1") > L["customer"]["address1"],
        "address2_too_long": F.length("address2") > L["customer"]["address2"],
        "zip_invalid": F.col("_zip_text").isNotNull() & F.col("zip").isNull(),
    }
    if with_city:
        rules["city_too_long"] = F.col("zip").isNotNull() & (F.length("_city") > L["city"]["city"])
        rules["state_too_long"] = F.col("zip").isNotNull() & (F.length("_state") > L["city"]["state"])
    return rules


def cleaned_products(raw: DataFrame) -> DataFrame:
    c = raw.select(*[clean(col).alias(col) for col in schemas.PRODUCT_COLUMNS],
                   *_carry_new_id(raw))
    return c.select(
        F.col("ID").alias("_raw_key"),
        _id("ID", raw).alias("id"),
        F.col("Name").alias("name"),
        to_money("Price").alias("currentPrice"),
        to_int("QOH").alias("availableQuantity"),
        F.col("Price").alias("_price_text"),
        F.col("QOH").alias("_qoh_text"),
    )


def product_rules(df: DataFrame) -> dict:
    return {
        "id_invalid": F.col("_raw_key").isNotNull() & F.col("id").isNull(),
        "name_too_long": F.length("name") > schemas.MAX_LENGTH["product"]["name"],
        "price_invalid": F.col("_price_text").isNotNull() & F.col("currentPrice").isNull(),
        "quantity_invalid": F.col("_qoh_text").isNotNull() & F.col("availableQuantity").isNull(),
    }


def cleaned_orders(raw: DataFrame) -> DataFrame:
    c = raw.select(*[clean(col).alias(col) for col in schemas.ORDER_COLUMNS],
                   *_carry_new_id(raw))
    return c.select(
        F.col("OID").alias("_raw_key"),
        _id("OID", raw).alias("id"),
        to_date_any("Ordered").alias("datePlaced"),
        to_date_any("Shipped").alias("dateShipped"),
        to_id("CID").alias("customer_id"),
        F.col("CID").alias("_cid_text"),
    )


def order_rules(df: DataFrame) -> dict:
    return {
        "id_invalid": F.col("_raw_key").isNotNull() & F.col("id").isNull(),
        "customer_id_invalid": F.col("_cid_text").isNotNull() & F.col("customer_id").isNull(),
    }


def cleaned_orderlines(raw: DataFrame) -> DataFrame:
    c = raw.select(*[clean(col).alias(col) for col in schemas.ORDERLINE_COLUMNS])
    return c.select(
        F.col("OID").alias("_raw_key"),
        F.col("PID").alias("_pid_text"),
        to_id("OID").alias("order_id"),
        to_id("PID").alias("product_id"),
    )


def orderline_rules(df: DataFrame) -> dict:
    return {
        "order_id_invalid": F.col("_raw_key").isNotNull() & F.col("order_id").isNull(),
        "product_id_invalid": F.col("_pid_text").isNotNull() & F.col("product_id").isNull(),
    }


# ---------------------------------------------------------------- ids

_MAX_IDS = weakref.WeakKeyDictionary()
_ROW_COUNTS = weakref.WeakKeyDictionary()


def row_count(raw: DataFrame) -> int:
    """Rows of a raw table, remembered per DataFrame object. Parquet files tell it without being read."""
    if raw not in _ROW_COUNTS:
        _ROW_COUNTS[raw] = raw.count()
    return _ROW_COUNTS[raw]


def max_valid_id(raw: DataFrame, id_col: str) -> int:
    """Largest valid id among a raw table's rows, 0 when there is none.

    Remembered per DataFrame object, so jobs that load one raw table several
    times (the key and foreign-key checks) scan its id column once.
    """
    known = _MAX_IDS.setdefault(raw, {})
    if id_col not in known:
        top = raw.agg(F.max(to_id(clean(id_col)))).first()[0]
        known[id_col] = int(top) if top is not None else 0
    return known[id_col]


def with_raw_ids(raw: DataFrame, id_col: str) -> DataFrame:
    """Adds ``_new_id``: rows whose raw id is NULL or empty get start+1 ..
    start+k, start being the largest valid id already used (0 is an ordinary
    id); other rows get NULL.

    Numbering runs on the scan itself, before any shuffle, so a recomputed
    task hands out the same numbers.
    """
    start = max_valid_id(raw, id_col)
    blank = clean(id_col).isNull()
    have = raw.where(~blank).withColumn("_new_id", F.lit(None).cast("bigint"))
    missing = number_in_scan_order(raw.where(blank), "_new_id", start)
    return have.unionByName(missing)


def spread(df: DataFrame) -> DataFrame:
    """Spreads a small input over the session's parallelism before per-row
    work. An input with fewer splits than the parallelism is small (each
    split is at most ``spark.sql.files.maxPartitionBytes``), so the shuffle
    is cheap; a large input is left as it is. Rows are hashed on their scan
    position, which spreads even identical rows evenly and, on a scan, is
    the same when a task is retried."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return (df.withColumn("_spread", F.monotonically_increasing_id())
            .repartition(parallelism, "_spread").drop("_spread"))


def new_ids(raw: RawTables) -> DataFrame:
    """``(table_name, id)`` for every id handed out to a row that had none."""
    parts = []
    for name, df, col in (("customer", raw.customers, "ID"), ("product", raw.products, "ID"),
                          ("order", raw.orders, "OID")):
        ided = with_raw_ids(df.select(col), col)
        parts.append(ided.where(F.col("_new_id").isNotNull())
                     .select(F.lit(name).alias("table_name"), F.col("_new_id").alias("id")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- loads

def load_city(raw_customers: DataFrame) -> DataFrame:
    """Distinct (zip, city, state) of customer rows carrying a valid zip;
    a zip written with two cities gives two rows."""
    c = cleaned_customers(spread(raw_customers))
    return (c.where(F.col("zip").isNotNull())
            .select("zip", F.col("_city").alias("city"), F.col("_state").alias("state"))
            .distinct())


def _typed(df: DataFrame, schema) -> DataFrame:
    return conform(df, schema)


def ided_customers(raw_customers: DataFrame) -> DataFrame:
    return cleaned_customers(spread(with_raw_ids(raw_customers, "ID")))


def ided_products(raw_products: DataFrame) -> DataFrame:
    return cleaned_products(spread(with_raw_ids(raw_products, "ID")))


def ided_orders(raw_orders: DataFrame) -> DataFrame:
    return cleaned_orders(spread(with_raw_ids(raw_orders, "OID")))


def load_customer(raw_customers: DataFrame) -> DataFrame:
    """One typed Customer row per raw row, repeats kept."""
    return _typed(ided_customers(raw_customers), schemas.CUSTOMER)


def load_product(raw_products: DataFrame) -> DataFrame:
    """One typed Product row per raw row, repeats kept."""
    return _typed(ided_products(raw_products), schemas.PRODUCT)


def load_order(raw_orders: DataFrame) -> DataFrame:
    """One typed Order row per raw row, repeats kept."""
    return _typed(ided_orders(raw_orders), schemas.ORDER)


def load_orderline(raw_orderlines: DataFrame) -> DataFrame:
    """One row per (order, product) with quantity = number of raw rows.

    Rows with a blank or invalid order or product id are dropped. Grouping is
    on the parsed ids, so ``01`` and ``1`` are one product. Nearly every raw row
    is a group of its own, so rows are dealt by order before they are counted:
    counting within a file's split first would keep all its rows in memory and
    save little. Joins to Order and counts by key need no further shuffle.
    """
    c = cleaned_orderlines(spread(raw_orderlines)).select("order_id", "product_id")
    return (_together(c.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()), "order_id", raw_orderlines)
            .groupBy("order_id", "product_id")
            .agg(F.count(F.lit(1)).cast("int").alias("quantity")))


# ---------------------------------------------------------------- checks

def domain_violations(raw: RawTables) -> DataFrame:
    """``(table_name, rule, raw_key)`` for every raw row and rule it breaks."""
    def explode(table, cleaned, rules):
        return (cleaned.select(F.col("_raw_key").alias("raw_key"),
                               failed_rules(rules).alias("_rules"))
                .where(F.size("_rules") > 0)
                .select(F.lit(table).alias("table_name"),
                        F.explode("_rules").alias("rule"), "raw_key"))
    # The same cleaned rows the loads build, so one plan that also loads
    # (data_quality_summary) reads and shuffles each raw file once.
    cust = ided_customers(raw.customers)
    prod = ided_products(raw.products)
    order = ided_orders(raw.orders)
    line = cleaned_orderlines(spread(raw.orderlines))
    return (explode("customer", cust, customer_rules(cust))
            .unionByName(explode("product", prod, product_rules(prod)))
            .unionByName(explode("order", order, order_rules(order)))
            .unionByName(explode("orderline", line, orderline_rules(line))))


def check_domains(raw: RawTables) -> DataFrame:
    """Raw values breaking a type or length rule, counted per raw key."""
    return (domain_violations(raw)
            .groupBy("table_name", "rule", "raw_key")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- publishing

@dataclass
class Loaded:
    """Rows the load jobs build, each with the domain rules it breaks."""

    city: DataFrame
    customer: DataFrame
    product: DataFrame
    order: DataFrame
    orderline: DataFrame


def _together(df: DataFrame, key: str, raw: DataFrame) -> DataFrame:
    """``df`` dealt by ``key``, so that steps which compare the rows of a key need no shuffle of their own.

    The partitions grow in number with the rows of ``raw``, not in size."""
    return df.repartition(partitions_for(df.sparkSession, row_count(raw)), key)


def loaded_rows(raw: RawTables) -> Loaded:
    cust = _together(ided_customers(raw.customers), "id", raw.customers)
    cust = cust.withColumn("_rules", failed_rules(customer_rules(cust, with_city=False)))
    city = (cust.where(F.col("zip").isNotNull())
            .select("zip", F.col("_city").alias("city"), F.col("_state").alias("state"))
            .distinct())
    L = schemas.MAX_LENGTH["city"]
    city = (city.withColumn("_raw_key", F.col("zip").cast("string"))
            .withColumn("_rules", failed_rules({
                "city_too_long": F.length("city") > L["city"],
                "state_too_long": F.length("state") > L["state"]})))
    prod = _together(ided_products(raw.products), "id", raw.products)
    prod = prod.withColumn("_rules", failed_rules(product_rules(prod)))
    order = _together(ided_orders(raw.orders), "id", raw.orders)
    order = order.withColumn("_rules", failed_rules(order_rules(order)))
    return Loaded(city, cust, prod, order, load_orderline(raw.orderlines))


def _set_aside(df: DataFrame, table: str, key_text, rule, schema) -> DataFrame:
    """Set-aside rows as ``(table_name, key_text, rule, row)``, ``row`` being
    the loaded row as JSON text so rows of all tables share one schema."""
    cols = [f.name for f in schema.fields]
    return df.select(F.lit(table).alias("table_name"), key_text.alias("key_text"),
                     rule.alias("rule"), F.to_json(F.struct(*cols)).alias("row"))


def summarize_set_aside(parts) -> DataFrame:
    """One row per (table_name, key_text, rule) with the number of distinct
    loaded rows set aside under it; all tables in one aggregation."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.distinct().groupBy("table_name", "key_text", "rule")
            .agg(F.count(F.lit(1)).alias("rows")))


def _as_is(df: DataFrame) -> DataFrame:
    return df


def keep_unique(df: DataFrame, table: str, key: str, schema, hold=_as_is):
    """Steps 1 and 2 for a keyed table: returns (kept rows, set-aside rows).

    Both results read the same marked rows, which ``hold`` may persist."""
    cols = [f.name for f in schema.fields]
    fine = F.size("_rules") == 0
    # Only rows that break a rule are reported by their raw key; others that differ in nothing else are identical.
    rows = df.select(F.when(~fine, F.col("_raw_key")).alias("_raw_key"), "_rules", *cols).distinct()
    rows = hold(rows.withColumn("_alike", F.count_if(fine).over(Window.partitionBy(key))))
    reasons = (F.when(~fine, F.col("_rules")).when(F.col(key).isNull(), F.array(F.lit("null_key")))
               .when(F.col("_alike") > 1, F.array(F.lit("duplicate_key"))))
    key_text = F.when(fine, F.col(key).cast("string")).otherwise(F.col("_raw_key"))
    out = _set_aside(rows.select("*", F.explode(reasons).alias("_rule")), table, key_text, F.col("_rule"), schema)
    return rows.where(reasons.isNull()).select(*cols), out


def keep_with_parent(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str,
                     key_text, schema, broadcast_parent: bool = False, hold=_as_is):
    """Step 3: rows whose non-NULL ``fk`` names no kept parent are set aside.

    Both results read the joined rows, which ``hold`` may persist."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct().withColumn("_has_parent", F.lit(True))
    if broadcast_parent:
        keys = F.broadcast(keys)
    cols = [f.name for f in schema.fields]
    joined = hold(child.join(keys, child[fk] == keys["_pk"], "left")
                  .select(*cols, (F.col(fk).isNull() | F.col("_has_parent").isNotNull()).alias("_ok")))
    kept = joined.where("_ok").select(*cols)
    lost = joined.where("not _ok").select(*cols)
    return kept, _set_aside(lost, table, key_text, F.lit("missing_parent"), schema)


def settled_cities(city: DataFrame, choices: DataFrame) -> DataFrame:
    """City rows without the spellings that were not chosen for their zip; rows that
    break a length rule stay, to be set aside by it."""
    chosen = choices.select(F.col("zip").alias("_zip"), F.struct("city", "state").alias("_chosen"))
    joined = city.join(chosen, city["zip"] == chosen["_zip"], "left")
    keep = F.col("_zip").isNull() | (F.size("_rules") > 0) | F.struct("city", "state").eqNullSafe(F.col("_chosen"))
    return joined.where(keep).select(*city.columns)


def keep_city(loaded: Loaded, hold=_as_is):
    return keep_unique(loaded.city, "city", "zip", schemas.CITY, hold)


def keep_customers(loaded: Loaded, city: DataFrame, hold=_as_is):
    s2, q12 = keep_unique(loaded.customer, "customer", "id", schemas.CUSTOMER, hold)
    # At most 100,000 zips exist, so the kept City keys are broadcast safely.
    kept, q3 = keep_with_parent(s2, "customer", "zip", city, "zip",
                                F.col("id").cast("string"), schemas.CUSTOMER,
                                broadcast_parent=True, hold=hold)
    return kept, q12.unionByName(q3)


def keep_products(loaded: Loaded, hold=_as_is):
    return keep_unique(loaded.product, "product", "id", schemas.PRODUCT, hold)


def keep_orders(loaded: Loaded, customer: DataFrame, hold=_as_is):
    s2, q12 = keep_unique(loaded.order, "order", "id", schemas.ORDER, hold)
    kept, q3 = keep_with_parent(s2, "order", "customer_id", customer, "id",
                                F.col("id").cast("string"), schemas.ORDER, hold=hold)
    return kept, q12.unionByName(q3)


def keep_orderlines(loaded: Loaded, order: DataFrame, product: DataFrame, hold=_as_is):
    lines = loaded.orderline
    orders = order.select(F.col("id").alias("_oid")).withColumn("_o", F.lit(True))
    products = product.select(F.col("id").alias("_pid")).withColumn("_p", F.lit(True))
    cols = [f.name for f in schemas.ORDERLINE.fields]
    joined = hold(lines.join(orders, lines["order_id"] == orders["_oid"], "left")
                  .join(products, lines["product_id"] == products["_pid"], "left")
                  .select(*cols, (F.col("_o").isNotNull() & F.col("_p").isNotNull()).alias("_ok")))
    kept = joined.where("_ok").select(*cols)
    key_text = F.concat_ws("/", F.col("order_id").cast("string"), F.col("product_id").cast("string"))
    lost = _set_aside(joined.where("not _ok").select(*cols), "orderline", key_text,
                      F.lit("missing_parent"), schemas.ORDERLINE)
    return kept, lost


def empty_price_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.PRICE_HISTORY)


def publish_plan(spark: SparkSession, raw: RawTables):
    """Kept tables and set-aside rows as one lazy plan: ``(Tables, quarantine)``."""
    loaded = loaded_rows(raw)
    city, qc = keep_city(loaded)
    customer, qcu = keep_customers(loaded, city)
    product, qp = keep_products(loaded)
    order, qo = keep_orders(loaded, customer)
    orderline, ql = keep_orderlines(loaded, order, product)
    quarantine = summarize_set_aside([qc, qcu, qp, qo, ql])
    tables = Tables(city, customer, product, order, orderline, empty_price_history(spark))
    return tables, quarantine


def published_tables(spark: SparkSession, raw: RawTables) -> Tables:
    """The tables a full reload publishes, as a lazy plan over the raw files."""
    return publish_plan(spark, raw)[0]


# ---------------------------------------------------------------- full reload

def read_staged_files(spark: SparkSession, paths: dict) -> RawTables:
    """Stages the four comma-separated files by position, header skipped.

    ``paths`` maps ``customers``, ``products``, ``orders`` and ``orderlines``
    to a file or folder of files.
    """
    return RawTables(
        read_staging(spark, paths["customers"], schemas.CUSTOMER_COLUMNS),
        read_staging(spark, paths["products"], schemas.PRODUCT_COLUMNS),
        read_staging(spark, paths["orders"], schemas.ORDER_COLUMNS),
        read_staging(spark, paths["orderlines"], schemas.ORDERLINE_COLUMNS),
    )


def publish(spark: SparkSession, raw: RawTables, store: SnapshotStore, version: int = None,
            choices: DataFrame = None) -> dict:
    """Writes the six tables and the set-aside rows as snapshot ``version``.

    Parents are written first and read back for their children's checks, so
    every step starts from stored rows instead of recomputing the cleaning,
    and a lost executor only repeats the current step. The version is
    committed last, so readers never see a partial snapshot. ``choices`` (zip,
    city, state) settles zips written with several cities; it is stored with the
    tables as ``zip_choices``. Returns the published row count of each table.
    """
    if version is None:
        last, _ = store.latest()
        version = 0 if last is None else last + 1
    widen_shuffles(spark, row_count(raw.orderlines))
    loaded = loaded_rows(raw)
    if choices is not None:
        store.write(choices, "zip_choices", version)
        loaded.city = settled_cities(loaded.city, store.read("zip_choices", version))
    # The marked rows, and those joined to their parents, feed the tables and the
    # set-aside report, and customers also give the cities; keep them (memory, then disk) instead of cleaning and
    # joining again. A lost block is recomputed from the raw files.
    cached = []

    def hold(df):
        cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    hold(loaded.customer)

    def save(df, table):
        if table in BUCKET_KEYS:
            store.write_buckets(df, table, version, BUCKET_KEYS[table])
        else:
            store.write(df, table, version)
        return store.read(table, version)

    try:
        # Independent writes run as concurrent Spark jobs; children start once
        # their parents are stored.
        with ThreadPoolExecutor(max_workers=4) as pool:
            city, q_city = keep_city(loaded, hold)
            product, q_product = keep_products(loaded, hold)
            city_job = pool.submit(save, city, "city")
            product_job = pool.submit(save, product, "product")
            history_job = pool.submit(save, empty_price_history(spark), "price_history")
            customer, q_customer = keep_customers(loaded, city_job.result(), hold)
            customer = save(customer, "customer")
            order, q_order = keep_orders(loaded, customer, hold)
            order = save(order, "order")
            product = product_job.result()
            orderline, q_line = keep_orderlines(loaded, order, product, hold)
            orderline = save(orderline, "orderline")
            set_aside = summarize_set_aside([q_city, q_customer, q_product, q_order, q_line])
            quarantine_job = pool.submit(store.write, set_aside, "quarantine", version)
            stored = {"city": city_job.result(), "customer": customer, "product": product, "order": order,
                      "orderline": orderline, "price_history": history_job.result()}
            quarantine_job.result()
            names = list(stored)
            counts = dict(zip(names, pool.map(lambda n: stored[n].count(), names)))
        store.commit(version, {"kind": "full_reload", "row_counts": counts})
    finally:
        for df in cached:
            df.unpersist()
    return counts


def snapshot_tables(store: SnapshotStore, version: int) -> Tables:
    """The six tables of one snapshot version."""
    return Tables(*[store.read(t, version) for t in ("city", "customer", "product", "order", "orderline", "price_history")])


def current_tables(store: SnapshotStore) -> Tables:
    """The tables of the newest committed snapshot."""
    version, _ = store.latest()
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {store.root}")
    return snapshot_tables(store, version)


def full_reload(spark: SparkSession, paths: dict, snapshot_root: str) -> DataFrame:
    """Rebuilds all six tables from the four comma-separated files and
    publishes them as one new snapshot under ``snapshot_root``.

    The files are parsed once, into staging tables that are removed afterwards,
    since loading reads each of them several times. Returns ``(table_name,
    row_count)`` per published table.
    """
    store = SnapshotStore(spark, snapshot_root)
    staging = SnapshotStore(spark, new_folder(spark, "staging"))
    try:
        for name, df in vars(read_staged_files(spark, paths)).items():
            staging.write(df, name, 0)
        staged = RawTables(*[staging.read(f.name, 0) for f in fields(RawTables)])
        counts = publish(spark, staged, store)
    finally:
        staging.discard()
    return spark.createDataFrame([(t, int(counts[t])) for t in schemas.TABLE_ORDER],
                                 "table_name string, row_count bigint")
