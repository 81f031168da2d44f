"""Churn propensity: customer features from order history and a logistic
regression trained with Spark ML."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency", "log_recency", "frequency", "log_frequency", "log_monetary", "tenure",
            "orders_90", "orders_180", "orders_365", "avg_gap"]


def history_features(orders: DataFrame, cut: dt.date) -> DataFrame:
    """Per customer, features of completed orders dated before ``cut``."""
    before = orders.filter(F.col("order_date") < F.lit(cut))
    days = F.datediff(F.lit(cut), F.col("order_date"))
    agg = before.groupBy("customer_id").agg(
        F.min(days).alias("recency"), F.max(days).alias("tenure"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("line_total").cast("decimal(18,2)")).cast("double").alias("monetary"),
        F.count_if(days <= 90).alias("orders_90"), F.count_if(days <= 180).alias("orders_180"),
        F.count_if(days <= 365).alias("orders_365"))
    return agg.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in ("recency", "tenure", "frequency", "orders_90",
                                                    "orders_180", "orders_365")],
        F.log1p("recency").alias("log_recency"), F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("log_monetary"),
        (F.col("tenure") / F.col("frequency")).alias("avg_gap"))


def churn_labels(features: DataFrame, orders: DataFrame, cut: dt.date, end: dt.date) -> DataFrame:
    """Label 1 when the customer has no completed order from cut to end."""
    active = (orders.filter((F.col("order_date") >= F.lit(cut)) & (F.col("order_date") <= F.lit(end)))
              .select("customer_id").distinct().withColumn("_active", F.lit(True)))
    return (features.join(active, "customer_id", "left")
            .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active"))


def fit_churn_model(train: DataFrame) -> tuple[float, dict[str, float]]:
    """Intercept and weight per feature of the log-odds of churn."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=1e-4)
    _, scale, fitted = Pipeline(stages=[assembler, scaler, lr]).fit(train).stages
    weights = [float(c / s) if s else 0.0 for c, s in zip(fitted.coefficients, scale.std)]
    return float(fitted.intercept - sum(w * m for w, m in zip(weights, scale.mean))), dict(zip(FEATURES, weights))


def churn_probability(model: tuple[float, dict[str, float]], features: DataFrame) -> DataFrame:
    """Score with column expressions, so no fitted model travels to the executors."""
    odds, weights = F.lit(model[0]), model[1]
    for name, weight in weights.items():
        odds = odds + F.col(name) * weight
    return features.select("customer_id", (1 / (1 + F.exp(-odds))).alias("churn_probability"))
