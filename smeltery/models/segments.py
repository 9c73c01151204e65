"""Imputation of missing customer segments, and value-based customer clustering."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.models.classification import SEGMENTS, assemble_features, fit_classifier
from smeltery.models.store import ModelRun
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.scratch import materialize_with_metrics

_DOMAIN_HASH_BUCKETS = 256


def _with_customer_features(customers: DataFrame) -> DataFrame:
    """Add a `features` vector built from order statistics and hashed email domain tokens."""
    order_features = assemble_features(
        "mean_log_amount", "ln(orders)", "cancelled_share"
    )
    domain_tokens = F.split(
        F.lower(F.substring_index(F.trim("email"), "@", -1)), r"[^\p{L}\p{N}]+"
    )
    feature_inputs = customers.withColumns(
        {"behaviour": order_features, "words": domain_tokens}
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="domain", numFeatures=_DOMAIN_HASH_BUCKETS
    )
    assembler = VectorAssembler(inputCols=["behaviour", "domain"], outputCol="features")
    return assembler.transform(hashing_tf.transform(feature_inputs))


def impute_segments(
    customers: DataFrame, orders: DataFrame, held_out: Column, run: ModelRun
) -> DataFrame:
    """Predict a segment for each customer who has orders but no known segment.

    Labelled customers matching `held_out` are excluded from training and also scored, to measure
    accuracy. Predictions are null if the training set is empty.
    """
    label = F.array_position(F.lit(list(SEGMENTS)), F.col("segment")) - 1
    role = F.when((label >= 0) & held_out, "holdout").when(label >= 0, "training")
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.expr("avg(ln(amount)) AS mean_log_amount"),
        F.expr("avg(int(status <=> 'cancelled')) AS cancelled_share"),
    )
    customer_stats, metrics = materialize_with_metrics(
        customers.select(
            "customer_id",
            "email",
            label.alias("label"),
            role.otherwise("unlabelled").alias("role"),
        ).join(order_stats, "customer_id"),
        training=F.expr("count_if(role = 'training')"),
    )
    if metrics["training"]:
        examples = _with_customer_features(customer_stats)
        model = run.store(fit_classifier(examples.filter("role = 'training'")))
        scored = model.transform(examples.filter("role != 'training'"))
    else:
        scored = customer_stats.withColumn("prediction", F.lit(None).cast("double"))
    run.report(
        scored.filter("role = 'holdout'").selectExpr(
            "count(*) AS holdout_rows", "avg(int(prediction = label)) AS accuracy"
        )
    )
    predicted_segment = F.get(F.lit(list(SEGMENTS)), F.col("prediction").cast("int"))
    return scored.select(
        "customer_id", "role", predicted_segment.alias("predicted_segment")
    )


def cluster_by_value(
    summary: DataFrame, today: date, run: ModelRun, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardised order size, frequency and recency.

    The saved model includes both the scaler and the centroids. If all customers have identical
    features, they are assigned to one cluster and no model is fitted.
    """
    feature_exprs = {
        "log_amount": F.ln("avg_order_amount"),
        "log_orders": F.log1p("order_count"),
        "recency_days": F.datediff(F.lit(today), "last_order_date"),
    }
    feature_struct = F.struct(*feature_exprs)
    buyers, metrics = materialize_with_metrics(
        summary.withColumns(feature_exprs)
        .select("customer_id", *feature_exprs)
        .dropna(),
        rows=F.count("*"),
        varied=F.min(feature_struct) < F.max(feature_struct),
    )
    if not metrics["varied"]:
        return buyers.withColumn("cluster_id", F.lit(0))
    examples = buyers.select("*", assemble_features(*feature_exprs))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    k_means = KMeans(
        featuresCol="scaled",
        predictionCol="cluster_id",
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=5e-3,
    )
    model = Pipeline(stages=[scaler, k_means]).fit(examples)
    quality_rows = [
        (metrics["rows"], model.stages[-1].summary.trainingCost / metrics["rows"])
    ]
    schema = "customers bigint, mean_squared_distance double"
    run.report(create_literal_df(summary.sparkSession, quality_rows, schema))
    return run.store(model).transform(examples).select(*buyers.columns, "cluster_id")
