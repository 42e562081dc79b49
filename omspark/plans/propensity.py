"""Cancellation propensity of in-progress orders, learned with Spark ML.

Training rows are current orders whose status is Completed (``'02'``) or
Cancelled (``'03'``, the positive class); in-progress orders (``'01'``) are
scored. Features per order come from the fact (lines, revenue, cost, margin),
the calendar, and the smoothed cancellation rates of the order's customer and
store. For training rows those rates leave the row's own label out, so the
model cannot read its answer from them. The evaluation tests on the latest
orders and takes all rates from the orders before them. Logistic regression is trained with
Spark's distributed optimiser; features are assembled with built-in
expressions, and no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omspark.sources.storage import checkpoint_root, cut_lineage

COMPLETED, CANCELLED, IN_PROGRESS = "02", "03", "01"
PRIOR_WEIGHT = 10.0
"""Pseudo-orders at the overall rate added to each customer's and store's rate."""

NUMERIC_FEATURES: tuple[str, ...] = (
    "lines",
    "log_revenue",
    "log_cost",
    "margin_ratio",
    "avg_line_value",
    "order_month",
    "order_weekday",
    "customer_rate",
    "customer_history",
    "store_rate",
)


def order_features(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per current order: status label, fact measures and calendar features.

    ``orders`` are current orders; ``fact`` the order fact. Orders without
    priced lines get zero measures.
    """
    measures = fact.select("orderid", "ordercount", "revenue", "cost")
    joined = orders.select("orderid", "orderdate", "customerid", "storeid", "status").join(
        measures, "orderid", "left"
    )
    revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    cost = F.coalesce(F.col("cost").cast("double"), F.lit(0.0))
    lines = F.coalesce(F.col("ordercount"), F.lit(0)).cast("double")
    return joined.select(
        "orderid",
        "orderdate",
        "customerid",
        "storeid",
        "status",
        F.when(F.col("status") == CANCELLED, 1.0)
        .when(F.col("status") == COMPLETED, 0.0)
        .alias("label"),
        lines.alias("lines"),
        F.log1p(F.greatest(revenue, F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.greatest(cost, F.lit(0.0))).alias("log_cost"),
        F.when(revenue != 0, (revenue - cost) / F.abs(revenue)).otherwise(0.0).alias("margin_ratio"),
        F.when(lines > 0, revenue / lines).otherwise(0.0).alias("avg_line_value"),
        F.coalesce(F.month("orderdate"), F.lit(0)).cast("double").alias("order_month"),
        F.coalesce(F.dayofweek("orderdate"), F.lit(0)).cast("double").alias("order_weekday"),
    )


def _rate(features: DataFrame, key: str, prefix: str, overall: float) -> DataFrame:
    """Smoothed rate of ``known_label`` per ``key``; rows that have one leave it out of their own rate."""
    stats = (
        features.where(F.col("known_label").isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(f"{prefix}_n"), F.sum("known_label").alias(f"{prefix}_pos"))
    )
    joined = features.join(stats, key, "left")
    n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0)).cast("double")
    pos = F.coalesce(F.col(f"{prefix}_pos"), F.lit(0.0))
    own = F.coalesce(F.col("known_label"), F.lit(0.0))
    own_n = F.when(F.col("known_label").isNotNull(), 1.0).otherwise(0.0)
    rate = (pos - own + PRIOR_WEIGHT * overall) / (n - own_n + PRIOR_WEIGHT)
    return joined.withColumn(f"{prefix}_rate", rate).withColumn(f"{prefix}_history", n - own_n).drop(
        f"{prefix}_n", f"{prefix}_pos"
    )


def with_target_rates(features: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Add customer and store cancellation rates (and customer history size).

    With ``until``, only orders dated up to that day count in the rates.
    """
    known = F.col("label") if until is None else F.when(F.col("orderdate") <= F.lit(until), F.col("label"))
    features = features.withColumn("known_label", known)
    overall = features.agg(F.avg("known_label")).first()[0]
    overall = float(overall) if overall is not None else 0.0
    rated = _rate(features, "customerid", "customer", overall)
    rated = _rate(rated, "storeid", "store", overall)
    return rated.drop("store_history", "known_label")


@dataclass
class PropensityModel:
    model: PipelineModel
    auc: float | None = None


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0
    )
    return Pipeline(stages=[assembler, scaler, lr])


def _for_scoring(spark: SparkSession, fitted: PipelineModel) -> PipelineModel:
    """The fitted model without its training summary.

    The summary holds on to the Spark session, which can't be sent to tasks once the
    session has observed a write. A model that is stored and read again has none.
    """
    *prepare, regression = fitted.stages
    path = f"{checkpoint_root(spark)}/cancellation-model-{uuid.uuid4().hex[:12]}"
    regression.save(path)
    return PipelineModel([*prepare, LogisticRegressionModel.load(path)])


def train(labelled: DataFrame, test_rows: DataFrame | None = None) -> PropensityModel:
    """Fit the model on labelled rows; with test rows, report its area under ROC on them."""
    model = _for_scoring(labelled.sparkSession, _pipeline().fit(labelled))
    if test_rows is None or test_rows.isEmpty():
        return PropensityModel(model)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test_rows))
    return PropensityModel(model, auc)


def score(model: PropensityModel, rows: DataFrame) -> DataFrame:
    """Probability of cancellation for each row."""
    scored = model.model.transform(rows)
    return scored.withColumn(
        "cancel_probability", vector_to_array(F.col("probability"))[1]
    )


def model_evaluation(orders: DataFrame, fact: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """One row: labelled orders, their cancellation rate and the held-out AUC.

    The latest ``holdout_fraction`` of the dated labelled orders (whole days) is
    the test set; neither the model nor the rates among its features see their labels.
    """
    features = cut_lineage(order_features(orders, fact))
    labelled = features.where(F.col("label").isNotNull())
    until = labelled.agg(F.percentile_approx("orderdate", 1 - holdout_fraction)).first()[0]
    rated = cut_lineage(with_target_rates(features, until).where(F.col("label").isNotNull()))
    model = train(rated.where(F.col("orderdate") <= F.lit(until)), rated.where(F.col("orderdate") > F.lit(until)))
    stats = labelled.agg(
        F.count(F.lit(1)).alias("labelled_orders"), F.avg("label").alias("cancel_rate")
    )
    return stats.select(
        "labelled_orders",
        "cancel_rate",
        F.lit(holdout_fraction).alias("holdout_fraction"),
        F.lit(model.auc).cast("double").alias("holdout_auc"),
    )


def cancellation_propensity(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Score in-progress orders: ``orderid, orderdate, customerid, storeid, cancel_probability``."""
    # One row per order; materialised once so the rate lookups, the scaler, every
    # optimiser pass and the scoring read it instead of rebuilding the fact.
    features = cut_lineage(with_target_rates(order_features(orders, fact)))
    model = train(features.where(F.col("label").isNotNull()))
    in_progress = features.where(F.col("status") == IN_PROGRESS)
    return score(model, in_progress).select(
        "orderid", "orderdate", "customerid", "storeid", "cancel_probability"
    )
