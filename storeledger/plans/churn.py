"""Churn prediction: which customers are likely to stop buying.

A customer has *churned* at a cut-off day if they buy nothing in the
``horizon_days`` after it.  Purchases are orders that weren't cancelled, of
customers in the customer table.  Features describe each customer by what was
known on a day, so that a later refund can't give the answer away:

- recency (days since the last order), tenure (days since the first order),
- frequency (orders), orders in the last 90 days, spend and average order value,
- return history: share of orders refunded by that day, and the amount.

Training uses features as of ``as_of - horizon_days`` and labels from the
following ``horizon_days``; the model (standardised logistic regression, trained
by Spark ML on the cluster) then scores every purchasing customer with
features as of ``as_of``.  Orders without a date, or dated after ``as_of``, are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.checkpoints import checkpointed

FEATURES = [
    "recency_days",
    "tenure_days",
    "orders",
    "recent_orders",
    "spend",
    "average_order_value",
    "refunded_share",
    "refunded_amount",
]


def purchases(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated orders of known customers, without the cancelled ones."""
    bought = fact_orders.where("order_date is not null and order_status is distinct from 'cancelled'")
    return bought.select("order_id", "customer_id", "order_date", "net_revenue").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )


def customer_features(bought: DataFrame, fact_refunds: DataFrame, day: dt.date) -> DataFrame:
    """One row per customer with a purchase on or before ``day``, described by what was known then."""
    until = F.lit(day)
    paid_back = fact_refunds.where((F.col("refund_status") == "processed") & (F.col("refund_date") <= until))
    paid_back = paid_back.groupBy("order_id").agg(F.sum("refund_amount").alias("refunded"))
    known = bought.where(F.col("order_date") <= until).join(paid_back, "order_id", "left")
    per_customer = known.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.min("order_date").alias("first_order"),
        F.count("*").cast("double").alias("orders"),
        F.count_if(F.col("order_date") > F.date_sub(until, 90)).cast("double").alias("recent_orders"),
        F.sum("net_revenue").cast("double").alias("spend"),
        F.count_if(F.col("refunded") > 0).alias("refunded_orders"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("double").alias("refunded_amount"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(until, "last_order").cast("double").alias("recency_days"),
        F.datediff(until, "first_order").cast("double").alias("tenure_days"),
        "orders",
        "recent_orders",
        "spend",
        (F.col("spend") / F.col("orders")).alias("average_order_value"),
        (F.col("refunded_orders") / F.col("orders")).alias("refunded_share"),
        "refunded_amount",
    )


def churn_examples(bought: DataFrame, fact_refunds: DataFrame, cutoff: dt.date, horizon_days: int = 90) -> DataFrame:
    """Features of each customer at ``cutoff``, and ``label``: 1 if they bought nothing in the horizon after it."""
    end = cutoff + dt.timedelta(days=horizon_days)
    stayed = bought.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(end)))
    stayed = stayed.select("customer_id").distinct().withColumn("stayed", F.lit(True))
    examples = customer_features(bought, fact_refunds, cutoff).join(stayed, "customer_id", "left")
    return examples.withColumn("label", F.col("stayed").isNull().cast("double")).drop("stayed")


def fit_churn_model(examples: DataFrame) -> PipelineModel:
    """Standardised logistic regression on churn examples; there must be at least one."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(examples)


def held_out_auc(examples: DataFrame, share: float = 0.25, seed: int = 17) -> float:
    """Area under the ROC curve on a ``share`` of the customers, for a model trained on the others."""
    held_out = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(1000)) < int(share * 1000)
    scored = fit_churn_model(examples.where(~held_out)).transform(examples.where(held_out))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def customer_churn_prediction(
    fact_orders: DataFrame,
    fact_refunds: DataFrame,
    customers: DataFrame,
    as_of: dt.date,
    horizon_days: int = 90,
    threshold: float = 0.5,
) -> DataFrame:
    """Churn probability for every purchasing customer as of ``as_of``.

    Columns: customer_id, the features, churn_probability and predicted_churn
    (probability >= ``threshold``). Both are NULL if no customer bought
    anything before the horizon, as there is nothing to learn from.
    """
    bought = checkpointed(purchases(fact_orders, customers))
    examples = checkpointed(churn_examples(bought, fact_refunds, as_of - dt.timedelta(days=horizon_days), horizon_days))
    current = customer_features(bought, fact_refunds, as_of)
    if examples.isEmpty():
        scored, probability = current, F.lit(None).cast("double")
    else:
        scored, probability = fit_churn_model(examples).transform(current), vector_to_array("probability")[1]
    return scored.select(
        "customer_id",
        *FEATURES,
        probability.alias("churn_probability"),
        (probability >= threshold).alias("predicted_churn"),
    )
