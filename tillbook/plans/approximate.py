"""Approximate reports for very large order histories: distinct counts from
HyperLogLog sketches, quantiles from Greenwald-Khanna summaries, heavy
hitters from Misra-Gries summaries and a hash-seeded Bernoulli sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sketches import heavy_hitters
from tillbook.plans.documents import order_totals
from tillbook.plans.load import Tables
from tillbook.plans.sales import orders_by_state


def approx_distinct_buyers(t: Tables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per product with at least one buyer.

    Each task keeps a sketch per product, merged after the shuffle. A sketch
    grows with its buyers up to ``2 ** lg_k`` registers, so rare products cost
    little; its relative standard error is about ``1.04 / 2 ** (lg_k / 2)``.
    """
    o = t.order.select(F.col("id").alias("order_id"), "customer_id")
    return (t.orderline.join(o, "order_id").where(F.col("customer_id").isNotNull())
            .groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("buyers_estimate")))


def approx_monthly_active_customers(t: Tables, lg_k: int = 16) -> DataFrame:
    """Estimated distinct customers ordering in each month."""
    return (t.order.where(F.col("datePlaced").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy(F.trunc("datePlaced", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
                 .alias("customers_estimate")))


def approx_order_total_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per month;
    each answer is an actual order total within ``1/accuracy`` of the rank."""
    totals = order_totals(t)
    o = (t.order.select(F.col("id").alias("order_id"), "datePlaced")
         .join(totals, "order_id")
         .where(F.col("order_total").isNotNull() & F.col("datePlaced").isNotNull()))
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy(F.trunc("datePlaced", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders",
                    F.col("_q")[0].cast("decimal(28,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(28,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(28,2)").alias("p99")))


def heavy_hitter_products(t: Tables, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Products holding at least ``share`` of all units sold, found in one
    pass with per-task memory bounded by ``1/error`` counters."""
    hits = heavy_hitters(t.orderline, "product_id", "quantity", share, error)
    return hits.select(F.col("key").alias("product_id"),
                       F.col("weight_estimate").cast("bigint").alias("units_estimate"))


def sample_orders_by_state(t: Tables, fraction: float = 0.01, seed: int = None) -> DataFrame:
    """An independent Bernoulli sample of orders within each customer state.

    Whether an order is kept depends only on its id and ``seed`` (a 64-bit
    hash mapped to [0, 1)), so a recomputed task keeps the same orders and
    the sample does not depend on partitioning; another seed draws another
    sample. Every state is sampled at the same rate.
    """
    import random
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    o = orders_by_state(t).select("order_id", "state")
    u = (F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    return o.where(u < F.lit(fraction))
