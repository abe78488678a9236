"""Repairs that let a reload keep rows which it would set aside."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.plans import load, quality
from tillbook.sources.raw import RawTables
from tillbook.sources.snapshots import SnapshotStore


def zip_choices(raw_customers: DataFrame) -> DataFrame:
    """For each zip written with several cities, the spelling on most raw customer
    rows, and the ``replaced`` ones with their rows.

    A zip whose most common spellings tie gets no row. Spellings too long for the
    City table are not among those to choose from."""
    limits = schemas.MAX_LENGTH["city"]
    fits = (F.coalesce(F.length("city"), F.lit(0)) <= limits["city"]) & (F.coalesce(F.length("state"), F.lit(0)) <= limits["state"])
    spelling = F.struct("customers", "city", "state")
    # A zip has few spellings, and at most 100,000 zips exist.
    by_zip = (quality.zip_city_conflicts(raw_customers).where(fits).groupBy("zip")
              .agg(F.sort_array(F.collect_list(spelling), asc=False).alias("all")).where(F.size("all") > 1))
    first = F.col("all")[0]
    return (by_zip.where(first["customers"] > F.col("all")[1]["customers"])
            .select("zip", first["city"].alias("city"), first["state"].alias("state"),
                    F.slice("all", 2, F.size("all") - 1).alias("replaced")))


def repair_zip_cities(raw: RawTables, store: SnapshotStore) -> DataFrame:
    """Reloads with every zip settled that has a most common city, as a new version of ``store``.

    Returns per settled zip its city and state and the customers and orders now
    published for it. Everything that a plain reload publishes is published
    unchanged, since only rows of conflicting zips are added."""
    load.publish(store.spark, raw, store, choices=zip_choices(raw.customers))
    version = store.latest()[0]
    t = load.snapshot_tables(store, version)
    orders = t.order.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("orders"))
    found = (t.customer.select("id", "zip").join(orders, "id", "left").groupBy("zip")
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders")))
    return (store.read("zip_choices", version).join(found, "zip", "left")
            .select("zip", "city", "state", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "orders")]))
