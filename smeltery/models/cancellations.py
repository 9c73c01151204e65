"""Prediction of order cancellation probability, which can be used to discount revenue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.models.classification import (
    assemble_features,
    fit_classifier,
    evaluate_probabilities,
    segment_flags,
    with_probability,
)
from smeltery.models.store import ModelRun
from smeltery.operators.joins import lookup_join
from smeltery.plans.silver import clean_orders_with_arrival
from smeltery.runtime.scratch import materialize, materialize_with_metrics

# Each customer's cancellation rate is smoothed with this many pseudo-orders at the overall rate.
_PRIOR_ORDERS = 5
# Ingestion lag is capped here, since longer delays carry no additional signal.
_MAX_LAG_DAYS = 30


def _build_examples(
    customers: DataFrame, raw_orders: DataFrame, holdout_from: date
) -> DataFrame:
    """Return the settled and pending orders with their dataset split (`role`) and feature inputs."""
    is_settled = F.col("status").isin("completed", "cancelled")
    role = (
        F.when(is_settled & (F.col("order_date") < holdout_from), "training")
        .when(is_settled, "holdout")
        .when(F.col("status") == "pending", "pending")
    )
    orders, metrics = materialize_with_metrics(
        clean_orders_with_arrival(raw_orders)
        .dropna(subset=["order_id", "order_date"])
        .select(
            "order_id",
            "customer_id",
            "amount",
            F.datediff(to_utc_date("first_ingested_at"), "order_date").alias(
                "lag_days"
            ),
            role.alias("role"),
            F.expr("int(status = 'cancelled') AS label"),
        )
        .dropna(subset="role"),
        rate=F.expr("coalesce(avg(if(role = 'training', label, NULL)), 0)"),
    )
    customer_stats = (
        orders.filter("role = 'training'")
        .groupBy("customer_id")
        .agg(F.count("*").alias("settled"), F.sum("label").alias("cancelled"))
        .join(customers.select("customer_id", "segment"), "customer_id", "full")
    )
    # Leave-one-out encoding: exclude a training order from its customer's rate to avoid label leakage.
    cancel_rate_sql = f"""(coalesce(cancelled - if(role = 'training', label, 0), 0)
                 + {_PRIOR_ORDERS * metrics["rate"]}D)
                / (coalesce(settled - int(role = 'training'), 0) + {_PRIOR_ORDERS}) AS habit"""
    return materialize(
        lookup_join(orders, customer_stats, ["customer_id"], "left").selectExpr(
            "order_id",
            "role",
            "label",
            "amount",
            "lag_days",
            "segment",
            cancel_rate_sql,
        )
    )


def score_cancellations(
    customers: DataFrame, raw_orders: DataFrame, holdout_from: date, run: ModelRun
) -> DataFrame:
    """Train on settled orders dated before `holdout_from`, then score holdout and pending orders.

    The features are the order's amount and ingestion lag, and its customer's segment and
    cancellation rate in the training set.
    """
    features = assemble_features(
        "ln(amount)",
        f"least(greatest(lag_days, 0), {_MAX_LAG_DAYS})",
        f"lag_days > {_MAX_LAG_DAYS}",
        "habit",
        *segment_flags(),
    )
    examples = _build_examples(customers, raw_orders, holdout_from).select(
        "*", features
    )
    model = fit_classifier(examples.filter("role = 'training'"))
    scored = with_probability(
        model and run.store(model), examples.filter("role != 'training'")
    )
    run.report(evaluate_probabilities(scored.filter("role = 'holdout'")))
    return scored.selectExpr("order_id", "role", "probability AS cancel_probability")
