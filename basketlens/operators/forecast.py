"""Each customer's chance of buying again within the next thirty days.

The model learns from the past of the same lines: it looks at every customer as of 30, 60
and more days before the last line, and at whether they bought in the thirty days after.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 30
PERIODS = 6
SIGNALS = ["idle", "known", "orders", "orders_90", "orders_30"]


def customer_signals(clean: DataFrame, latest, periods: int = PERIODS) -> DataFrame:
    """Per customer and ``period`` (how many times thirty days before ``latest``): time since
    the last and the first order, orders so far and lately, and whether they ``bought`` next."""
    orders = clean.groupBy("customer_id", "invoice_date").agg(
        F.date_diff(F.lit(latest.date()), F.to_date("invoice_date")).alias("ago"))
    seen = orders.select("customer_id", "ago", F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("period"))
    age = F.col("ago") - F.col("period") * DAYS
    past = seen.withColumn("age", age).filter(F.col("age") >= -DAYS)
    return past.groupBy("customer_id", "period").agg(
        F.min(F.when(F.col("age") >= 0, F.col("age"))).alias("idle"),
        F.max("age").alias("known"),
        F.count_if(F.col("age") >= 0).alias("orders"),
        F.count_if(F.col("age").between(0, 89)).alias("orders_90"),
        F.count_if(F.col("age").between(0, 29)).alias("orders_30"),
        F.max((F.col("age") < 0).cast("double")).alias("bought"),
    ).filter(F.col("idle").isNotNull()).select(
        "customer_id", "period", "bought", *[F.log1p(F.col(c).cast("double")).alias(c) for c in SIGNALS])


def repurchase_forecast(clean: DataFrame, latest, periods: int = PERIODS) -> DataFrame:
    """``customer_id`` and ``buy_probability`` as of ``latest``, the time of the last clean line.
    With less than thirty days of history there is nothing to learn from, and all get 0.5."""
    signals = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(
        customer_signals(clean, latest, periods)).persist()
    now, past = signals.filter("period = 0"), signals.filter("period > 0")
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("buy_probability"))
    model = LogisticRegression(labelCol="bought", regParam=0.001, family="binomial").fit(past)
    # scored by its weights alone: the fitted object also holds the session, which tasks can't be sent
    odds = F.lit(float(model.intercept))
    for name, weight in zip(SIGNALS, model.coefficients):
        odds = odds + F.col(name) * F.lit(float(weight))
    return now.select("customer_id", (1 / (1 + F.exp(-odds))).alias("buy_probability"))
