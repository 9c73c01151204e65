"""Logistic regression on DataFrames with a `features` vector and a `label`."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = ("Enterprise", "Smb", "Startup")


def assemble_features(*expressions: str) -> Column:
    """Assemble SQL expressions into a `features` vector, replacing nulls with 0."""
    values = ", ".join(
        f"coalesce(double({expression}), 0)" for expression in expressions
    )
    return array_to_vector(F.expr(f"array({values})")).alias("features")


def segment_flags() -> list[str]:
    return [f"segment = '{segment}'" for segment in SEGMENTS]


def fit_classifier(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a lightly regularised model, or return None if the training set is empty."""
    if examples.isEmpty():
        return None
    return LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(examples)


def with_probability(model: LogisticRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add the `probability` of label 1, defaulting to 0.5 if there is no model."""
    if model is None:
        return df.withColumn("probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(df).select(*df.columns, probability)


def evaluate_probabilities(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted `probability` and the positive rate of `label`.

    Probabilities are binned to four decimal places, so the window covers at most 10,001 rows.
    """
    cumulative_window = Window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        scored.groupBy(F.round("probability", 4).alias("score"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("label").cast("double")).alias("positives"),
        )
        .withColumn("negatives", F.col("rows") - F.col("positives"))
        .withColumn(
            "outranked",
            F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2,
        )
        .selectExpr(
            "coalesce(sum(rows), 0) AS holdout_rows",
            "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS roc_area",
            "sum(score * rows) / sum(rows) AS mean_probability",
            "sum(positives) / sum(rows) AS actual_share",
        )
    )
