"""Weekly demand per product and a short-term forecast of it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.load import Tables


def weekly_units(t: Tables) -> DataFrame:
    """Units per product per week of placement (weeks start on Monday)."""
    o = (t.order.where(F.col("datePlaced").isNotNull())
         .select(F.col("id").alias("order_id"), F.date_trunc("week", "datePlaced").cast("date")
                 .alias("week_start")))
    return (t.orderline.join(o, "order_id").groupBy("product_id", "week_start")
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def demand_forecast(t: Tables, horizon: int = 4, recent_weeks: int = 26,
                    alpha: float = 0.3) -> DataFrame:
    """Forecast of weekly units of every product for the ``horizon`` weeks after
    the last complete week with orders.

    The level is an exponentially weighted mean of all complete weeks (weight
    ``alpha * (1 - alpha) ** age``, normalized; weeks without sales count as
    zero), i.e. simple exponential smoothing, computed as one weighted
    aggregation. A week is complete once an order was placed on its last day or
    later. Also returned, for context: the mean of the last ``recent_weeks``
    weeks and the number of weeks with sales. Columns: ``product_id, week_start,
    horizon, forecast_units, recent_mean, active_weeks``.
    """
    ends = F.date_sub(F.trunc(F.date_add(F.max("datePlaced").cast("date"), 1), "week"), 7)
    first, last = t.order.agg(F.trunc(F.min("datePlaced").cast("date"), "week"), ends).first()
    if last is None or last < first:
        return t.product.sparkSession.createDataFrame(
            [], "product_id bigint, week_start date, horizon int, forecast_units double, "
                "recent_mean double, active_weeks bigint")
    weeks = (last - first).days // 7 + 1
    w = weekly_units(t).where(F.col("week_start") <= F.lit(last))
    age = (F.datediff(F.lit(last), "week_start") / 7).cast("int")
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), age) / F.lit(1 - (1 - alpha) ** weeks)
    level = (w.groupBy("product_id")
             .agg(F.sum(weight * F.col("units")).alias("forecast_units"),
                  (F.sum(F.when(age < recent_weeks, F.col("units"))) / F.lit(min(weeks, recent_weeks)))
                  .alias("recent_mean"),
                  F.count(F.lit(1)).alias("active_weeks")))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return (t.product.select(F.col("id").alias("product_id")).join(level, "product_id", "left")
            .select("*", steps)
            .select("product_id",
                    F.date_add(F.lit(last), F.col("horizon") * 7).alias("week_start"),
                    F.col("horizon").cast("int"),
                    F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"),
                    F.coalesce("recent_mean", F.lit(0.0)).alias("recent_mean"),
                    F.coalesce("active_weeks", F.lit(0)).alias("active_weeks")))
