"""Payment risk: the chance that a customer's month ends unpaid or late.

A logistic regression is fitted with Spark ML on the joined usage rows whose
recorded status is known (PAID versus UNPAID or LATE, compared after trimming and
upper-casing).  Features are the logarithms of the shares of each allowance used, the
flags for going over an allowance, whether a service is included at all, and the
plan fee.  Training and scoring are distributed; every joined row is scored and
the scores are averaged per customer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.operators.common import joined_usage

FEATURES = ["data_share", "minute_share", "sms_share", "data_over", "minute_over", "sms_over",
            "has_data", "has_minutes", "fee"]


def _share(use: str, lim: str) -> Column:
    ratio = F.when(F.col(lim) > 0, F.col(use).cast("double") / F.col(lim).cast("double"))
    return F.log1p(F.greatest(F.coalesce(ratio, F.lit(0.0)), F.lit(0.0)))


def risk_features(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Joined usage rows with the model's features and ``label`` (null when status unknown)."""
    status = F.upper(F.trim(F.col("payment_status")))
    label = (F.when(status == "PAID", 0.0)
             .when(status.isin("UNPAID", "LATE"), 1.0))
    return joined_usage(usage, subscribers, plans).select(
        "stat_id", "customer_id", "tariff_id",
        _share("data_usage", "data_limit").alias("data_share"),
        _share("minute_usage", "minute_limit").alias("minute_share"),
        _share("sms_usage", "sms_limit").alias("sms_share"),
        *[F.coalesce((F.col(u) > F.col(lim)) & (F.col(lim) > 0), F.lit(False))
          .cast("double").alias(name)
          for u, lim, name in [("data_usage", "data_limit", "data_over"),
                               ("minute_usage", "minute_limit", "minute_over"),
                               ("sms_usage", "sms_limit", "sms_over")]],
        (F.col("data_limit") > 0).cast("double").alias("has_data"),
        (F.col("minute_limit") > 0).cast("double").alias("has_minutes"),
        F.col("monthly_fee").cast("double").alias("fee"),
        label.alias("label"))


def fit_risk_model(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the scaler and logistic regression on rows with a known status."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipeline.fit(features.where(F.col("label").isNotNull()))


def score_rows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each row with ``risk`` = modelled probability of an unpaid or late month."""
    return model.transform(features).withColumn("risk", vector_to_array("probability")[1])


def payment_risk_scores(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Per customer: usage records scored and the mean modelled risk, highest first."""
    features = risk_features(usage, subscribers, plans)
    model = fit_risk_model(features)
    scored = score_rows(model, features)
    return (scored.groupBy("customer_id")
            .agg(F.count("*").alias("records"), F.avg("risk").alias("risk_score"))
            .orderBy(F.desc("risk_score"), "customer_id"))
