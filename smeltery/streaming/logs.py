"""Streaming jobs over the run logs and the billing records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import SECONDS_PER_DAY, seconds_between, to_utc_date
from smeltery.functions.numbers import USAGE_TYPE, sum_or_zero
from smeltery.monitoring.runs import FAILED
from smeltery.operators.joins import lookup_join, build_key_filter, union_by_name
from smeltery.sources.tables import AppendTable, KeyedTable, Table
from smeltery.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    upsert,
    create_upsert_job,
)

_RUN_KEYS = ["job_id", "run_id"]


def run_counts(jobs: DataFrame, job_runs: DataFrame, folder: str) -> StreamJob:
    """Count the run results of `jobs` per day and result state, ignoring duplicate log records."""
    group_keys = ["end_date", "result_state"]
    staging_table = Table(job_runs.sparkSession, f"{folder}/last_batch")
    counts_table = KeyedTable(job_runs.sparkSession, f"{folder}/counts", group_keys)
    run_results = job_runs.select(
        *_RUN_KEYS, "period_end_time", "result_state"
    ).dropna()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Staging the counts consumes the whole batch, which the join alone might skip.
        staging_table.replace(
            batch_df.withColumn("end_date", to_utc_date("period_end_time"))
            .groupBy("job_id", *group_keys)
            .agg(
                F.count("*").alias("run_count"),
                F.max("period_end_time").alias("last_ended_at"),
            ),
            batch_label,
        )
        new_counts = lookup_join(staging_table.read(), jobs, ["job_id"], "semi").drop(
            "job_id"
        )
        affected_keys = new_counts.select(group_keys).distinct()
        existing = (
            [lookup_join(counts_table.read(), affected_keys, group_keys, "semi")]
            if counts_table.exists()
            else []
        )
        agg_exprs = (F.sum("run_count"), F.max("last_ended_at"))
        counts_table.merge(
            union_by_name([new_counts, *existing])
            .groupBy(group_keys)
            .agg(*agg_exprs)
            .toDF(*new_counts.columns),
            batch_label,
        )

    return StreamJob(
        folder, deduplicate_stream(run_results), process_batch, counts_table.read
    )


def _join_task_and_run_failures(
    task_failures: DataFrame, run_failures: DataFrame
) -> DataFrame:
    """Join each task failure to the failures of its run within the following 24 hours.

    A matching run failure falls on the same day or the next, so the day is part of the join key.
    """
    tasks = (
        task_failures.filter("task_key IS NOT NULL")
        .withColumnRenamed("period_end_time", "task_failed_at")
        .withColumn("day", F.explode(F.array("day", F.date_add("day", 1))))
    )
    runs = run_failures.filter("task_key IS NULL").selectExpr(
        *_RUN_KEYS, "day", "period_end_time AS run_failed_at"
    )
    return (
        lookup_join(tasks, runs, [*_RUN_KEYS, "day"])
        .filter(
            seconds_between("task_failed_at", "run_failed_at").between(
                0, SECONDS_PER_DAY
            )
        )
        .select(*_RUN_KEYS, "task_key", "task_failed_at", "run_failed_at")
    )


def failure_alerts(job_runs: DataFrame, task_runs: DataFrame, folder: str) -> StreamJob:
    """Emit one alert for each failed task of a failed run, regardless of arrival order.

    Past failures are clustered by day, so a batch reads only its own and adjacent days.
    """
    failures_table = AppendTable(
        job_runs.sparkSession, f"{folder}/failures", cluster_by=["day", *_RUN_KEYS]
    )
    alerts_table = AppendTable(job_runs.sparkSession, f"{folder}/alerts")
    # A null task key marks a run-level failure.
    failures = union_by_name(
        [
            task_runs.filter(FAILED).select(*_RUN_KEYS, "period_end_time", "task_key"),
            job_runs.filter(FAILED).select(*_RUN_KEYS, "period_end_time"),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        failures_table.add(
            batch_df.withColumn("day", to_utc_date("period_end_time")), batch_label
        )
        new_failures = failures_table.read_part(batch_label)
        filter_days = build_key_filter(
            new_failures.selectExpr("explode(array(day - 1, day, day + 1)) AS day")
        )
        matches = [
            _join_task_and_run_failures(
                new_failures, filter_days(failures_table.read())
            )
        ]
        if previous_labels := failures_table.parts().keys() - {batch_label}:
            matches.append(
                _join_task_and_run_failures(
                    filter_days(failures_table.read_parts(previous_labels)),
                    new_failures,
                )
            )
        alerts_table.add(union_by_name(matches), batch_label)

    return StreamJob(
        folder, deduplicate_stream(failures), process_batch, alerts_table.read
    )


def silent_runs(
    job_runs: DataFrame, folder: str, max_silence: timedelta = timedelta(hours=2)
) -> StreamJob:
    """List unfinished runs that have not reported for more than `max_silence`.

    Inactivity is measured against the latest event time in the log. Any batch can advance that
    time and make runs stale even if it has no rows for them, so each batch recomputes the list
    from the table of unfinished runs.
    """
    spark = job_runs.sparkSession
    unfinished_table = KeyedTable(spark, f"{folder}/unfinished", _RUN_KEYS)
    max_event_time_table = Table(spark, f"{folder}/clock")
    silent_table = Table(spark, f"{folder}/silent")
    run_progress = job_runs.groupBy(_RUN_KEYS).agg(
        F.min("period_start_time").alias("started_at"),
        F.max("period_end_time").alias("last_seen_at"),
        F.expr("bool_or(result_state IS NOT NULL) AS finished"),
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        upsert(unfinished_table, batch_df, batch_label, deleted=F.col("finished"))
        event_times = [
            unfinished_table.read_part(batch_label),
            *([max_event_time_table.read()] if max_event_time_table.exists() else []),
        ]
        max_event_time_table.replace(
            union_by_name(event_times).agg(F.max("last_seen_at").alias("last_seen_at"))
        )
        silent_seconds = seconds_between(
            "last_seen_at", max_event_time_table.read().scalar()
        )
        silent_table.replace(
            unfinished_table.read()
            .drop("finished")
            .withColumn("silent_seconds", silent_seconds)
            .filter(F.col("silent_seconds") > max_silence.total_seconds())
        )

    return StreamJob(folder, run_progress, process_batch, silent_table.read)


def daily_usage(
    usage: DataFrame, folder: str, late_after: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Maintain total and late-arriving usage per job and day."""
    is_late = (
        seconds_between("usage_start_time", "recorded_at") > late_after.total_seconds()
    )
    daily_totals = usage.groupBy("usage_date", "usage_metadata.job_id").agg(
        F.count("*").alias("records"),
        sum_or_zero("usage_quantity", USAGE_TYPE).alias("total_usage"),
        sum_or_zero(F.when(is_late, F.col("usage_quantity")), USAGE_TYPE).alias(
            "late_usage"
        ),
    )
    return create_upsert_job(folder, daily_totals, ["usage_date", "job_id"])
