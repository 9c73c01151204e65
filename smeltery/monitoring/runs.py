"""Reliability, schedule adherence and concurrency of job runs.

`runs` is always the output of `aggregate_runs`. Runs can be heavily skewed towards one job, so
ordered calculations use `with_running_aggregates` instead of a window partitioned by job.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_at_hour,
    seconds_between,
    to_utc_date,
)
from smeltery.monitoring.definitions import get_current_names
from smeltery.operators.joins import union_by_name
from smeltery.operators.running import (
    as_of_join,
    compute_order_statistics,
    running_max,
    running_sum,
    with_running_aggregates,
)

SUCCEEDED = "result_state = 'SUCCEEDED'"
FAILED = "result_state IN ('FAILED', 'TIMED_OUT')"


def aggregate_runs(job_runs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the hourly log to one row per run with its latest result (null if unfinished)."""
    latest_result = "max(struct(period_end_time, result_state)) FILTER (WHERE result_state IS NOT NULL)"
    started_at = F.min("period_start_time")
    ended_at = F.max("period_end_time")
    return job_runs.groupBy("job_id", "run_id").agg(
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        seconds_between(started_at, ended_at).alias("duration_seconds"),
        F.expr(latest_result)["result_state"].alias("result_state"),
        *extra_aggs,
    )


def compute_success_rates(
    runs: DataFrame, job_versions: DataFrame, since: datetime
) -> DataFrame:
    """Return each job's success rate and the exact p50 and p95 duration of its successful runs."""
    finished_runs = runs.filter(
        F.col("result_state").isNotNull() & (F.col("started_at") >= since)
    )
    rank_exprs = {
        "p50_seconds": "(n + 1) div 2",
        "p95_seconds": "(95 * n + 99) div 100",
    }
    percentiles = compute_order_statistics(
        finished_runs.filter(SUCCEEDED), ["job_id"], "duration_seconds", rank_exprs
    )
    return (
        finished_runs.groupBy("job_id")
        .agg(
            F.count("*").alias("finished_runs"),
            F.count_if(F.expr(SUCCEEDED)).alias("succeeded_runs"),
        )
        .join(percentiles, "job_id", "left")
        .join(get_current_names(job_versions, "job_id", "job_name"), "job_id", "left")
        .selectExpr(
            "job_id",
            "job_name",
            "finished_runs",
            "succeeded_runs",
            "succeeded_runs / finished_runs AS success_rate",
            *rank_exprs,
        )
    )


def find_concurrency_violations(runs: DataFrame, job_versions: DataFrame) -> DataFrame:
    """Find the runs that exceeded the job's concurrency limit in effect when they started.

    A sweep line over each job's starts, ends and limit changes avoids a self-join of runs.
    """
    nonzero_runs = runs.filter("ended_at > started_at")
    # Each run emits +1 at its start and -1 at its end. A third event, the only one with a run id,
    # sorts after all deltas at the start timestamp and captures the active run count.
    events = (
        nonzero_runs.selectExpr(
            "job_id",
            """stack(3, started_at, NULL, 1, ended_at, NULL, -1, started_at, run_id, 0)
               AS (instant, run_id, step)""",
        )
        .groupBy("job_id", "instant", "run_id")
        .agg(F.sum("step").alias("step"))
    )
    limits = job_versions.selectExpr(
        "job_id",
        "change_time AS instant",
        "struct(change_time, max_concurrent_runs) AS version",
    ).distinct()
    running_aggs = {
        "active_runs": running_sum(F.col("step")),
        "in_force": running_max(F.col("version")),
    }
    return (
        with_running_aggregates(
            union_by_name([events, limits]),
            ["job_id"],
            ["instant", "run_id"],
            running_aggs,
        )
        .selectExpr(
            "job_id",
            "run_id",
            "instant AS started_at",
            "active_runs",
            "coalesce(in_force.max_concurrent_runs, 1) AS run_limit",
        )
        .filter("run_id IS NOT NULL AND active_runs > run_limit")
    )


def find_missed_schedules(
    job_runs: DataFrame,
    job_versions: DataFrame,
    start_date: date,
    end_date: date,
    utc_offset_hours: int,
    grace_period: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find the dates on which a daily scheduled run was late or did not start within 24 hours.

    Dates and hours are in the schedule's time zone. The job version in effect at midnight
    determines that day's scheduled hour.
    """
    date_spine = (
        job_versions.select("job_id")
        .distinct()
        .withColumn(
            "schedule_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .withColumn("midnight", timestamp_at_hour("schedule_date", 0, utc_offset_hours))
    )
    schedules = job_versions.select("job_id", "change_time", "schedule_hour").distinct()
    expected_runs = (
        as_of_join(date_spine, schedules, ["job_id"], "midnight", "change_time")
        .filter("schedule_hour BETWEEN 0 AND 23")
        .withColumn(
            "due_at",
            timestamp_at_hour(
                "schedule_date", F.col("schedule_hour"), utc_offset_hours
            ),
        )
    )
    # Runs are scheduled on the hour, so only the first start in each clock hour matters. It can
    # match its own date or the previous one, which leaves at most 48 candidates per job and day.
    local_date = to_utc_date("start", utc_offset_hours)
    candidate_starts = (
        aggregate_runs(job_runs, F.expr("bool_or(trigger_type = 'CRON') AS scheduled"))
        .filter("scheduled")
        .groupBy("job_id", F.floor(F.unix_seconds("started_at") / SECONDS_PER_HOUR))
        .agg(F.min("started_at").alias("start"))
        .withColumn(
            "schedule_date", F.explode(F.array(local_date, F.date_sub(local_date, 1)))
        )
    )
    in_window = f"start >= due_at AND unix_seconds(start) - unix_seconds(due_at) < {SECONDS_PER_DAY}"
    is_late = seconds_between("due_at", "started_at") > grace_period.total_seconds()
    return (
        expected_runs.join(candidate_starts, ["job_id", "schedule_date"], "left")
        .groupBy("job_id", "schedule_date", "due_at")
        .agg(F.expr(f"min(start) FILTER (WHERE {in_window}) AS started_at"))
        .withColumn(
            "problem", F.when(F.isnull("started_at"), "missed").when(is_late, "late")
        )
        .filter("problem IS NOT NULL")
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Group each job's consecutive failures into streaks and compute their time to recovery.

    Grouping by the number of prior successes combines each streak with the success that ends it.
    """
    outcomes = runs.filter(f"{SUCCEEDED} OR {FAILED}").selectExpr(
        "job_id", "run_id", "started_at", "ended_at", f"{SUCCEEDED} AS succeeded"
    )
    running_aggs = {"successes": running_sum(F.col("succeeded").cast("int"))}
    return (
        with_running_aggregates(
            outcomes, ["job_id"], ["started_at", "run_id"], running_aggs
        )
        .groupBy("job_id", F.expr("successes - int(succeeded)"))
        .agg(
            F.min(F.struct("started_at", "run_id")).alias("first"),
            F.expr("count_if(NOT succeeded) AS failed_runs"),
            F.expr("max(ended_at) FILTER (WHERE succeeded) AS recovered_at"),
        )
        .filter("failed_runs > 0")
        .select(
            "job_id",
            F.col("first.run_id").alias("first_run_id"),
            "first.started_at",
            "failed_runs",
            "recovered_at",
            seconds_between("first.started_at", "recovered_at").alias(
                "recovery_seconds"
            ),
        )
    )
