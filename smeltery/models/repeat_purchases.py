"""Prediction of each customer's near-term repeat purchase probability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.models.classification import (
    assemble_features,
    fit_classifier,
    evaluate_probabilities,
    segment_flags,
    with_probability,
)
from smeltery.models.store import ModelRun
from smeltery.plans.gold import COMPLETED
from smeltery.runtime.scratch import materialize


def _build_purchase_histories(
    customers: DataFrame, orders: DataFrame, today: date, horizon_days: int
) -> DataFrame:
    """Build feature snapshots per buyer as of `today` and `horizon_days` earlier.

    `days_back` identifies the snapshot, and `label` is 1 if a sale followed within `horizon_days`.
    """
    return (
        orders.filter(COMPLETED)
        .withColumn("days_back", F.explode(F.lit([0, horizon_days])))
        .withColumn("age", F.datediff(F.lit(today), "order_date") - F.col("days_back"))
        .groupBy("customer_id", "days_back")
        .agg(
            F.expr("count_if(age > 0) AS past_sales"),
            F.expr(f"count_if(age BETWEEN 1 AND {2 * horizon_days}) AS recent_sales"),
            F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr(f"int(bool_or(age BETWEEN {1 - horizon_days} AND 0)) AS label"),
        )
        .filter("past_sales > 0")
        .join(customers.select("customer_id", "segment"), "customer_id")
    )


def score_repeat_purchases(
    customers: DataFrame,
    orders: DataFrame,
    today: date,
    run: ModelRun,
    horizon_days: int = 14,
) -> DataFrame:
    """Score customers with a sale before `today` by the probability of another within the horizon.

    The model is trained on the snapshot from one horizon earlier, whose labels are known by
    `today`. Sales on or after `today` are used only for evaluation.
    """
    features = assemble_features(
        "ln(recency_days)",
        "recency_days / tenure_days",
        "ln(tenure_days)",
        "ln(past_sales)",
        "log1p(recent_sales)",
        *segment_flags(),
    )
    snapshots = materialize(
        _build_purchase_histories(customers, orders, today, horizon_days)
    ).select("*", features)
    model = fit_classifier(snapshots.filter("days_back > 0"))
    scored = with_probability(
        model and run.store(model), snapshots.filter("days_back = 0")
    )
    run.report(evaluate_probabilities(scored))
    return scored.selectExpr(
        "customer_id", "past_sales", "recency_days", "probability AS buy_probability"
    )
