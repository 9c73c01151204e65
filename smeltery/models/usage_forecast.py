"""Daily usage forecasts per job, based on recent level, weekly seasonality and a global trend.

A single job's history is too noisy to show a trend, so the trend is estimated across all jobs.
Each job's seasonality is shrunk towards the global one, keeping only differences beyond noise.

All history is used, with weights that decay exponentially by week. Past days have an `age`, where
1 is the most recent. Weekdays are numbered from the first forecast day.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.runtime.scratch import materialize

_BASELINE_DAYS = 28
# Exponential decay with a half-life of six weeks.
_WEEKLY_DECAY = 0.5 ** (1 / 6)


def daily_job_usage(usage: DataFrame) -> DataFrame:
    """Sum billed usage per job and day, including corrections."""
    return (
        usage.filter("usage_metadata.job_id IS NOT NULL")
        .groupBy("usage_metadata.job_id", "usage_date")
        .agg(F.expr("double(coalesce(sum(usage_quantity), 0)) AS used"))
    )


def _aggregate_weekly_usage(history: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return total usage as a week-by-weekday matrix, oldest first, and the weight of each week.

    A week without usage is treated as missing data and gets zero weight, as does a week in which
    the data resumes after its first day.
    """
    usage_by_age = history.groupBy("age").sum("used").collect()
    totals = np.zeros(
        7 * math.ceil(max([_BASELINE_DAYS, *(age for age, _ in usage_by_age)]) / 7)
    )
    for age, usage in usage_by_age:
        totals[-age] = max(usage, 0)
    weekly_usage = totals.reshape(-1, 7)
    has_usage = weekly_usage.any(axis=1)
    is_complete = has_usage & (
        np.append(False, has_usage[:-1]) | (weekly_usage[:, 0] > 0)
    )
    return (
        weekly_usage,
        is_complete * _WEEKLY_DECAY ** np.arange(len(weekly_usage))[::-1],
    )


def _estimate_weekday_seasonality(
    weekly_usage: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return each weekday's usage relative to that of an average day."""
    weekday_totals = weights @ weekly_usage
    return (
        (weekday_totals / weekday_totals.mean()).tolist()
        if weekday_totals.any()
        else [1.0] * 7
    )


def _estimate_trend(
    weekly_usage: np.ndarray, weights: np.ndarray, horizon_days: int
) -> list[float]:
    """Fit a linear trend and return each forecast day's usage relative to the baseline weeks."""
    baseline = slice(-(_BASELINE_DAYS // 7), None)
    if not weights[baseline].all():
        return [1.0] * horizon_days
    slope, _ = np.polyfit(
        7 * np.arange(len(weekly_usage)),
        weekly_usage.mean(axis=1),
        1,
        w=np.sqrt(weights),
    )
    days_from_midpoint = np.arange(horizon_days) + (_BASELINE_DAYS + 1) / 2
    return (
        (1 + slope * days_from_midpoint / weekly_usage[baseline].mean())
        .clip(0)
        .tolist()
    )


def _compute_job_weekday_stats(history: DataFrame) -> DataFrame:
    """Return the weighted `mean`, its variance (`noise`) and `recent` usage per job and weekday.

    Days without usage count as 0, starting from the earlier of the job's first record and the
    start of the baseline period.
    """
    weekday_padding = (
        history.select("job_id")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 7))", "0D")
    )
    weight = F.pow(_WEEKLY_DECAY, F.expr("(age - 1) div 7"))
    usage = F.col("used")
    history_days = F.greatest(
        F.max("oldest").over(Window.partitionBy("job_id")), F.lit(_BASELINE_DAYS)
    )
    num_weeks = F.floor((history_days + F.col("weekday")) / 7)

    def sum_weights(decay: float) -> Column:
        return (1 - F.pow(decay, num_weeks)) / (1 - decay)

    total_weight = sum_weights(_WEEKLY_DECAY)
    mean = F.col("sum") / total_weight
    effective_weeks = total_weight**2 / sum_weights(_WEEKLY_DECAY**2)
    variance = F.greatest(F.col("squares") / total_weight - mean**2, F.lit(0.0))
    return (
        history.union(weekday_padding)
        .groupBy("job_id", F.expr("pmod(-age, 7) AS weekday"))
        .agg(
            F.sum(weight * usage).alias("sum"),
            F.sum(weight * usage * usage).alias("squares"),
            F.max("age").alias("oldest"),
            F.expr(f"sum(used) FILTER (WHERE age <= {_BASELINE_DAYS}) AS recent"),
        )
        .withColumns({"mean": mean, "noise": variance / (effective_weeks - 1)})
    )


def _shrink_job_seasonality(global_factor: Column) -> Column:
    """Shrink a job's seasonal factor towards the global one, using James-Stein-style shrinkage."""
    job_window = Window.partitionBy("job_id")
    mean = F.col("mean")
    level = F.col("level")
    noise = F.avg("noise").over(job_window)
    residual_variance = F.sum((mean - level * global_factor) ** 2).over(job_window) / 6
    job_weight = F.greatest(1 - F.try_divide(noise, residual_variance), F.lit(0.0))
    return F.when(
        level > 0, global_factor + job_weight * (mean / level - global_factor)
    ).otherwise(global_factor)


def forecast_usage(
    daily_usage: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast each job's daily usage from `start_date`, using only data before that date.

    `baseline_usage` is the mean of the last four weeks and serves as the naive benchmark.
    """
    age = F.datediff(F.lit(start_date), "usage_date").alias("age")
    past_usage = daily_usage.filter(F.col("usage_date") < start_date)
    history = materialize(past_usage.select("job_id", age, "used"))
    global_stats = _aggregate_weekly_usage(history)
    job_window = Window.partitionBy("job_id")
    trend = F.get(F.lit(_estimate_trend(*global_stats, horizon_days)), "ahead")
    forecast = F.col("baseline_usage") * F.col("rhythm") * trend
    return (
        _compute_job_weekday_stats(history)
        .withColumn("baseline_usage", F.sum("recent").over(job_window) / _BASELINE_DAYS)
        .withColumn("level", F.avg("mean").over(job_window))
        .withColumn(
            "rhythm",
            _shrink_job_seasonality(
                F.get(F.lit(_estimate_weekday_seasonality(*global_stats)), "weekday")
            ),
        )
        .filter(F.col("weekday") < horizon_days)
        .withColumn(
            "ahead", F.expr(f"explode(sequence(weekday, {horizon_days - 1}, 7))")
        )
        .select(
            "job_id",
            F.date_add(F.lit(start_date), "ahead").alias("forecast_date"),
            "baseline_usage",
            F.greatest(forecast, F.lit(0.0)).alias("forecast_usage"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame, daily_usage: DataFrame) -> DataFrame:
    """Sum the squared errors of the forecast and baseline at job-day and daily-total grain."""
    actuals = daily_usage.withColumnRenamed("usage_date", "forecast_date")
    return (
        forecasts.join(actuals, ["job_id", "forecast_date"], "left")
        .fillna({"used": 0})
        .groupBy("forecast_date")
        .agg(
            F.expr("sum(pow(forecast_usage - used, 2)) AS forecast_error"),
            F.expr("sum(pow(baseline_usage - used, 2)) AS baseline_error"),
            F.expr("sum(forecast_usage - used) AS forecast_gap"),
            F.expr("sum(baseline_usage - used) AS baseline_gap"),
        )
        .selectExpr(
            "sum(forecast_error) AS forecast_error",
            "sum(baseline_error) AS baseline_error",
            "sum(pow(forecast_gap, 2)) AS forecast_total_error",
            "sum(pow(baseline_gap, 2)) AS baseline_total_error",
        )
    )
