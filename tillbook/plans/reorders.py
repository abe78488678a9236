"""How likely customers are to order again soon."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["often", "recent", "pace", "lately"]


def _habits(orders: DataFrame, day: datetime.date, days: int) -> DataFrame:
    """Per customer, their orders up to ``day`` in numbers of like size: how many,
    how long ago the last was, how many a year, and how many within ``days``."""
    ago = F.datediff(F.lit(day), "datePlaced")
    return (orders.where(F.col("datePlaced") <= F.lit(day)).groupBy("customer_id")
            .agg(F.log1p(F.count(F.lit(1))).alias("often"), F.log1p(F.min(ago)).alias("recent"),
                 F.log1p(365 * F.count(F.lit(1)) / (F.max(ago) + days)).alias("pace"),
                 F.log1p(F.count_if(ago < days)).alias("lately")))


def reorder_likelihood(order: DataFrame, days: int = 90) -> DataFrame:
    """The likelihood that each customer with a dated order orders again within
    ``days`` after the latest order date.

    A logistic regression learns from the customers known ``days`` before that
    date which habits led to an order since. If none or all of them ordered, or
    there were none, that share, or one half, is the likelihood of everybody."""
    orders = order.where(F.col("datePlaced").isNotNull() & F.col("customer_id").isNotNull())
    last = orders.agg(F.max("datePlaced")).first()[0]
    if last is None:
        return orders.select("customer_id", F.lit(0.5).alias("likelihood"))
    split = last - datetime.timedelta(days=days)
    since = orders.where(F.col("datePlaced") > F.lit(split)).select("customer_id").distinct().withColumn("again", F.lit(1.0))
    known = _habits(orders, split, days).join(since, "customer_id", "left").fillna(0.0, ["again"])
    share = known.agg(F.avg("again")).first()[0]
    now = _habits(orders, last, days)
    if share in (None, 0.0, 1.0):
        return now.select("customer_id", F.lit(0.5 if share is None else share).alias("likelihood"))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="again", regParam=1e-4).fit(gather.transform(known))
    return model.transform(gather.transform(now)).select("customer_id", vector_to_array("probability")[1].alias("likelihood"))
