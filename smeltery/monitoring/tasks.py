"""Task duration and dependency graph analysis. `job_tasks` has one row per job and task."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import seconds_between, to_utc_date
from smeltery.monitoring.runs import SUCCEEDED
from smeltery.operators.graphs import compute_shortest_distances
from smeltery.operators.joins import lookup_join
from smeltery.operators.longest_paths import compute_longest_paths

_TASK_KEYS = ["job_id", "task_key"]
_RUN_KEYS = ["job_id", "run_id"]


def attempts(task_runs: DataFrame) -> DataFrame:
    """Aggregate the hourly log to one row per attempt, with its reported `seconds`, if any."""
    return task_runs.groupBy(*_RUN_KEYS, "task_key", "attempt").agg(
        F.max("execution_duration_seconds").alias("seconds"),
        F.expr(f"bool_or({SUCCEEDED}) AS succeeded"),
    )


def compute_timeout_headroom(
    task_runs: DataFrame, job_tasks: DataFrame, threshold_percent: int = 80
) -> DataFrame:
    """For each task with a timeout, count attempts near or at it and compute minimum headroom."""
    timeouts = job_tasks.filter("timeout_seconds > 0").select(
        *_TASK_KEYS, "timeout_seconds"
    )
    duration_counts = (
        attempts(task_runs)
        .dropna(subset="seconds")
        .groupBy(*_TASK_KEYS, "seconds")
        .count()
    )
    is_near_timeout = (
        f"seconds >= (bigint(timeout_seconds) * {threshold_percent} + 99) div 100"
    )
    attempt_stats = (
        lookup_join(duration_counts, timeouts, _TASK_KEYS)
        .groupBy(_TASK_KEYS)
        .agg(
            F.sum("count").alias("attempts"),
            F.expr(f"sum(count) FILTER (WHERE {is_near_timeout}) AS near_timeout"),
            F.expr(
                "sum(count) FILTER (WHERE seconds >= timeout_seconds) AS at_timeout"
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )
    return (
        timeouts.join(attempt_stats, _TASK_KEYS, "left")
        .fillna(0, ["attempts", "near_timeout", "at_timeout"])
        .selectExpr("*", "timeout_seconds - max_seconds AS headroom_seconds")
    )


def count_retries(task_runs: DataFrame) -> DataFrame:
    """Count the runs in which each task was retried, and those in which a retry succeeded."""
    is_retry = "attempt > 1"
    return (
        attempts(task_runs)
        .groupBy(*_RUN_KEYS, "task_key")
        .agg(
            F.expr(f"count_if({is_retry}) AS retries"),
            F.expr(f"bool_or({is_retry} AND succeeded) AS rescued"),
            F.expr(f"sum(seconds) FILTER (WHERE {is_retry}) AS seconds"),
        )
        .groupBy(_TASK_KEYS)
        .agg(
            F.count("*").alias("runs"),
            F.expr("count_if(retries > 0) AS retried_runs"),
            F.expr("count_if(rescued) AS rescued_runs"),
            F.expr("sum(retries) AS retries"),
            F.expr("coalesce(sum(seconds), 0) AS retry_seconds"),
        )
        .filter("retried_runs > 0")
    )


def find_dependency_violations(task_runs: DataFrame, job_tasks: DataFrame) -> DataFrame:
    """Find the tasks that started before a direct dependency in the same run had ended."""
    intervals = (
        task_runs.filter("NOT result_state <=> 'SKIPPED'")
        .groupBy(*_RUN_KEYS, "task_key")
        .agg(
            F.min("period_start_time").alias("start"),
            F.max("period_end_time").alias("end"),
        )
    )
    downstream = (
        lookup_join(
            intervals.drop("end"),
            job_tasks.select(*_TASK_KEYS, "depends_on"),
            _TASK_KEYS,
        )
        .withColumn("upstream_key", F.explode(F.array_distinct("depends_on")))
        .filter("upstream_key != task_key")
    )
    upstream = intervals.select(
        *_RUN_KEYS, F.col("task_key").alias("upstream_key"), "end"
    )
    early_seconds = seconds_between("start", "end").alias("early_seconds")
    return (
        lookup_join(downstream, upstream, [*_RUN_KEYS, "upstream_key"])
        .filter("start < end")
        .select(*_RUN_KEYS, "task_key", "upstream_key", early_seconds)
    )


def compute_critical_paths(task_runs: DataFrame, job_tasks: DataFrame) -> DataFrame:
    """Return each run's total task time and critical path duration (null if it has a cycle)."""
    durations = (
        attempts(task_runs)
        .groupBy(*_RUN_KEYS, "task_key")
        .agg(F.expr("sum(greatest(seconds, 0)) AS weight"))
    )
    tasks = lookup_join(
        durations, job_tasks.select(*_TASK_KEYS, "depends_on"), _TASK_KEYS, "left"
    )
    nodes = tasks.withColumnsRenamed({"task_key": "node", "depends_on": "upstream"})
    return compute_longest_paths(nodes, _RUN_KEYS).toDF(
        *_RUN_KEYS, "task_count", "total_seconds", "critical_seconds"
    )


def find_downstream_tasks(job_tasks: DataFrame) -> DataFrame:
    """List each task's direct and transitive downstream tasks, with their distance in hops."""
    declared_edges = job_tasks.selectExpr(
        "job_id", "explode(depends_on) AS source", "task_key AS target"
    )
    existing_tasks = job_tasks.selectExpr("job_id", "task_key AS source")
    valid_edges = lookup_join(
        declared_edges, existing_tasks, ["job_id", "source"], "semi"
    )
    return compute_shortest_distances(valid_edges, ["job_id"]).toDF(
        *_TASK_KEYS, "blocked_key", "distance"
    )


def fit_duration_trends(
    task_runs: DataFrame, today: date, days_ahead: int = 30, min_points: int = 10
) -> DataFrame:
    """Fit a least-squares line to each task's successful durations by day, and extrapolate it."""
    day_offset = F.datediff(to_utc_date("period_start_time"), F.lit(today))
    return (
        task_runs.filter(f"{SUCCEEDED} AND execution_duration_seconds IS NOT NULL")
        .distinct()
        .select(
            *_TASK_KEYS,
            day_offset.alias("day"),
            F.col("execution_duration_seconds").alias("seconds"),
        )
        .groupBy(_TASK_KEYS)
        .agg(
            F.count("*").alias("points"),
            F.regr_slope("seconds", "day").alias("seconds_per_day"),
            F.regr_intercept("seconds", "day").alias("current_seconds"),
            F.expr("min(day) < max(day) AS several_days"),
        )
        .filter(f"points >= {min_points} AND several_days")
        .drop("several_days")
        .selectExpr(
            "*",
            f"current_seconds + {days_ahead} * seconds_per_day AS projected_seconds",
        )
    )
