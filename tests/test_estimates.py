"""Tests that evaluate models on holdout data and compare approximate queries to exact results."""

from datetime import date, timedelta
from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from smeltery.catalog import get_all_queries
from smeltery.models import queries as models
from smeltery.models.cancellations import score_cancellations
from smeltery.models.repeat_purchases import score_repeat_purchases
from smeltery.models.segments import impute_segments
from smeltery.models.store import ModelRun
from smeltery.models.usage_forecast import forecast_usage
from smeltery.plans.inputs import read_clean_feeds
from smeltery.portable_sql import has_statement, get_statement
from smeltery.runtime.literals import create_literal_df
from smeltery.sales import queries as sales
from smeltery.sources.tables import Table
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    run_sql,
    get_sample_dir,
    write_datasets,
)

QUERIES_WITHOUT_SQL = {
    name: query for name, query in get_all_queries().items() if not has_statement(name)
}


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def lonely_dir(spark, tmp_path_factory):
    """Write a synthetic single-customer dataset with constant features and labels."""
    lineage = ("file", parse_timestamp("03-01"))
    order_date = date(2025, 2, 1)
    orders = [("o1", "completed"), ("o2", "completed"), ("o3", "pending")]
    datasets = {
        "raw_customers": [("c", None, " ", "SMB", *lineage)],
        "raw_orders": [
            (order_id, "c", 5.0, status, order_date, *lineage)
            for order_id, status in orders
        ],
    }
    return write_datasets(tmp_path_factory.mktemp("lonely"), datasets)


def compute_exact_result(data_dir, query_name):
    columns, rows = run_sql(data_dir, get_statement(query_name))
    return pd.DataFrame(rows, columns=columns)


def roc_area(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def read_quality_report(spark, folder):
    return Table(spark, f"{folder}/quality").read().first()


@pytest.mark.parametrize("datasets", ["awkward_dir", "empty_dir", "lonely_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_predictions_are_non_null_and_in_range_on_edge_case_input(
    spark, request, name, datasets
):
    result = QUERIES_WITHOUT_SQL[name](
        spark, request.getfixturevalue(datasets)
    ).toPandas()
    upper_bounds = {"probability": 1, "cluster_id": 4, "forecast_usage": 1e30}
    for column_pattern, upper_bound in upper_bounds.items():
        for column in result.filter(like=column_pattern):
            assert result[column].between(0, upper_bound).all()


def test_cancellation_model_generalizes_to_out_of_time_holdout(spark, sample, tmp_path):
    orders = compute_exact_result(sample, "silver_orders").dropna(
        subset=["order_id", "order_date"]
    )
    is_labelled = orders.status.isin(["completed", "cancelled"])
    in_holdout_period = orders.order_date >= date(2025, 3, 1)
    expected = orders[(is_labelled & in_holdout_period) | (orders.status == "pending")]
    scored = models.order_cancellation_model(spark, sample, str(tmp_path)).toPandas()
    assert sorted(scored.order_id) == sorted(expected.order_id)

    holdout = scored[scored.role == "holdout"].merge(orders)
    is_cancelled = holdout.status == "cancelled"
    auc = roc_area(holdout.cancel_probability, is_cancelled)
    assert auc >= 0.64
    assert holdout.cancel_probability.mean() == pytest.approx(
        is_cancelled.mean(), abs=0.08
    )
    assert read_quality_report(spark, tmp_path).roc_area == pytest.approx(
        auc, abs=0.001
    )


def test_repeat_purchase_model_beats_recency_baseline(spark, sample, tmp_path):
    dated_sales = compute_exact_result(sample, "sales").dropna(subset="order_date")
    past_sales = dated_sales[dated_sales.order_date < date(2025, 3, 18)]
    scored = models.repeat_purchase_model(spark, sample, str(tmp_path)).toPandas()
    assert_same_rows(
        scored.drop(columns="buy_probability").itertuples(index=False),
        [
            (customer_id, len(order_dates), (date(2025, 3, 18) - max(order_dates)).days)
            for customer_id, order_dates in past_sales.groupby("customer_id").order_date
        ],
    )
    holdout = dated_sales[
        dated_sales.order_date.between(date(2025, 3, 18), date(2025, 3, 31))
    ]
    repurchased = scored.customer_id.isin(holdout.customer_id)
    assert roc_area(scored.buy_probability, repurchased) > roc_area(
        -scored.recency_days, repurchased
    )
    assert scored.buy_probability.mean() == pytest.approx(repurchased.mean(), abs=0.08)
    assert read_quality_report(spark, tmp_path).actual_share == pytest.approx(
        repurchased.mean()
    )


def test_segment_imputation_beats_majority_class_baseline(spark, sample, tmp_path):
    scored = models.segment_imputation_model(spark, sample, str(tmp_path)).toPandas()
    scored = scored.merge(compute_exact_result(sample, "silver_customers"))
    assert set(scored.predicted_segment) == {"Enterprise", "Smb", "Startup"}
    assert (
        not scored[scored.role == "unlabelled"]
        .segment.isin(scored.predicted_segment)
        .any()
    )
    holdout = scored[scored.role == "holdout"]
    accuracy = (holdout.predicted_segment == holdout.segment).mean()
    assert accuracy >= holdout.segment.value_counts(normalize=True).max() + 0.12
    assert read_quality_report(spark, tmp_path).accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("only_segment", ["Enterprise", "Startup", None])
def test_segment_imputation_handles_single_label_and_no_labels(
    spark, tmp_path, only_segment
):
    # Two synthetic customers; only the first can have a segment label.
    rows = [("a", "a@x.example", only_segment), ("b", "n/a", None)]
    customers_df = create_literal_df(
        spark, rows, "customer_id string, email string, segment string"
    )
    orders_df = customers_df.selectExpr(
        "customer_id", "5.00 AS amount", "string(NULL) AS status"
    )
    imputed_df = impute_segments(
        customers_df, orders_df, F.lit(False), ModelRun(spark, str(tmp_path))
    )
    assert {row.predicted_segment for row in imputed_df.collect()} == {only_segment}


def test_holdout_labels_do_not_leak_into_models(spark, tmp_path):
    customers_df, orders_df = read_clean_feeds(spark, get_sample_dir("sf0.001"))
    cutoff_date = date(2025, 3, 1)
    is_holdout = F.col("customer_id") < "4"
    in_holdout_period = F.col("order_date") >= cutoff_date
    status = F.col("status")
    altered_status = F.when(
        in_holdout_period & (status == "completed"), "cancelled"
    ).otherwise(status)
    altered_segment = F.when(
        is_holdout & (F.col("segment") == "Smb"), "Startup"
    ).otherwise(F.col("segment"))
    cases = [
        (
            score_cancellations,
            cutoff_date,
            customers_df,
            orders_df.withColumn("status", altered_status),
        ),
        (
            score_repeat_purchases,
            cutoff_date,
            customers_df,
            orders_df.where(~in_holdout_period),
        ),
        (
            impute_segments,
            is_holdout,
            customers_df.withColumn("segment", altered_segment),
            orders_df,
        ),
    ]
    for score_fn, split, *altered_inputs in cases:
        results = [
            score_fn(*inputs, split, ModelRun(spark, str(tmp_path))).toPandas()
            for inputs in ((customers_df, orders_df), altered_inputs)
        ]
        original, altered = (
            pdf.sort_values(pdf.columns[0], ignore_index=True) for pdf in results
        )
        pd.testing.assert_frame_equal(original, altered, atol=1e-6)


def test_value_clusters_are_compact_and_converged(spark, sample, tmp_path):
    clustered = models.customer_value_clusters(spark, sample, str(tmp_path)).toPandas()
    buyers = compute_exact_result(sample, "customer_sales_summary").dropna(
        subset="last_order_date"
    )
    assert sorted(clustered.customer_id) == sorted(buyers.customer_id)
    points = clustered[["log_amount", "log_orders", "recency_days"]].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clustered.cluster_id == k].mean(axis=0) for k in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    assert ((points - centroids[clustered.cluster_id]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()
    (model_path,) = (tmp_path / "models").iterdir()
    assert len(PipelineModel.load(str(model_path)).stages[-1].clusterCenters()) == 5


def test_usage_forecast_beats_baseline(spark, tmp_path):
    data_dir = get_sample_dir("sf0.1")
    forecasts = models.usage_forecast(spark, data_dir, str(tmp_path)).toPandas()
    usage_sql = """SELECT usage_metadata.job_id, usage_date, coalesce(sum(usage_quantity), 0)::DOUBLE
                FROM billing_usage GROUP BY ALL"""
    actual = pd.DataFrame(
        run_sql(data_dir, usage_sql)[1], columns=["job_id", "forecast_date", "used"]
    )
    joined = (
        forecasts.merge(actual, how="left")
        .fillna({"used": 0})
        .set_index("forecast_date")
    )
    errors = joined[["forecast_usage", "baseline_usage"]].sub(joined.used, axis=0)
    row_sse = (errors**2).sum()
    daily_sse = (errors.groupby(level=0).sum() ** 2).sum()
    assert row_sse.forecast_usage < row_sse.baseline_usage
    assert daily_sse.forecast_usage < daily_sse.baseline_usage
    assert read_quality_report(spark, tmp_path).forecast_error == pytest.approx(
        row_sse.forecast_usage
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    start_date = date(2025, 3, 18)
    rows = [("steady", start_date - timedelta(lag), 2.0) for lag in range(1, 70)]
    rows += [("weekly", start_date - timedelta(lag), 7.0) for lag in range(6, 70, 7)]
    rows += [
        ("retired", start_date - timedelta(200), 5.0),
        ("steady", start_date, 1e9),
        ("new", start_date, 1.0),
    ]
    weekly = [7.0 if days_ahead % 7 == 1 else 0.0 for days_ahead in range(14)]
    expected = {
        "steady": (2.0, [2.0] * 14),
        "weekly": (1.0, weekly),
        "retired": (0.0, [0.0] * 14),
    }
    usage_df = create_literal_df(
        spark, rows, "job_id string, usage_date date, used double"
    )
    assert_same_rows(
        forecast_usage(usage_df, start_date),
        [
            (job_id, start_date + timedelta(days_ahead), baseline, usage)
            for job_id, (baseline, daily_usage) in expected.items()
            for days_ahead, usage in enumerate(daily_usage)
        ],
    )


def test_forecast_gives_small_weight_to_ten_week_old_usage(spark):
    start_date = date(2025, 3, 18)

    def forecast_total(zero_usage_lag):
        rows = [
            ("job", start_date - timedelta(lag), 2.0 * (lag != zero_usage_lag))
            for lag in range(1, 78)
        ]
        usage_df = create_literal_df(
            spark, rows, "job_id string, usage_date date, used double"
        )
        return sum(
            row.forecast_usage for row in forecast_usage(usage_df, start_date).collect()
        )

    assert forecast_total(zero_usage_lag=None) == pytest.approx(28)
    assert 28.01 < forecast_total(zero_usage_lag=70) < 29.5


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, sample):
    exact_sales = compute_exact_result(sample, "sales")
    for row in sales.approx_amount_quantiles(spark, sample).collect():
        amounts = [
            a
            for segment, a in zip(exact_sales.segment, exact_sales.amount)
            if segment == row.segment
        ]
        assert row.sale_count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert estimate in amounts
            assert (
                sum(a < estimate for a in amounts)
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                sum(a <= estimate for a in amounts)
                >= (quantile - 0.002) * len(amounts) - 1
            )


def test_approx_active_customers_are_close_to_exact_counts(spark, sample):
    orders = compute_exact_result(sample, "silver_orders").dropna(
        subset=["customer_id", "order_date"]
    )
    estimates = sales.approx_active_customers(spark, sample).collect()
    assert len(estimates) == orders.order_date.nunique()
    for day, order_count, daily_active, trailing_active in estimates:
        window_orders = orders[orders.order_date.between(day - timedelta(29), day)]
        daily_orders = window_orders[window_orders.order_date == day]
        assert order_count == len(daily_orders)
        assert daily_active == pytest.approx(
            daily_orders.customer_id.nunique(), rel=0.05, abs=2
        )
        assert trailing_active == pytest.approx(
            window_orders.customer_id.nunique(), rel=0.05, abs=2
        )


def test_audit_samples_one_percent_of_each_source_file(spark, sample):
    orders = compute_exact_result(sample, "silver_orders")
    sampled = sales.delivery_audit_sample(spark, sample).toPandas()
    assert len(sampled.merge(orders).drop_duplicates("order_id")) == len(sampled)
    orders_per_file = orders["_source_file"].value_counts()
    assert sampled.groupby(["_source_file", "file_orders"]).size().to_dict() == {
        (file, count): ceil(count / 100) for file, count in orders_per_file.items()
    }
