"""The four daily dashboard views of recent activity.

Each looks back `days` from `as_of`, which defaults to now, and has no upper bound. Patterns use
SQL LIKE syntax and match any current or historical name of a job or flow.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.monitoring.definitions import find_keys_by_name_pattern
from smeltery.operators.joins import lookup_join
from smeltery.runtime.session import run_concurrently
from smeltery.sources.warehouse import Warehouse

LOOKBACK_DAYS = 30

# A short sequence of ids, or a single-column DataFrame of any size.
type Ids = Sequence[str] | DataFrame


@dataclass(frozen=True)
class DashboardFilters:
    """Name patterns for the job, task and flow views, and ids for the usage view."""

    job_names: str
    task_job_names: str
    flow_names: str
    job_ids: Ids = ()
    flow_ids: Ids = ()


def _filter_recent(log: DataFrame, as_of: datetime | None, days: int) -> DataFrame:
    cutoff = (as_of or datetime.now(UTC)) - timedelta(days=days)
    return log.filter(F.col("period_start_time") >= cutoff)


def _count_results_per_day(
    log: DataFrame,
    matched_keys: DataFrame,
    join_key: str,
    date_alias: str,
    count_alias: str,
) -> DataFrame:
    """Count rows with a result per day and result state, weighted by each key's `names` count."""
    date_col = to_utc_date("period_start_time").alias(date_alias)
    counts = (
        log.filter("result_state IS NOT NULL")
        .groupBy(join_key, date_col, "result_state")
        .count()
    )
    return (
        lookup_join(counts, matched_keys, [join_key])
        .groupBy(date_alias, "result_state")
        .agg(F.sum(F.col("count") * F.col("names")).alias(count_alias))
        .orderBy(date_alias, "result_state")
    )


def run_history(
    job_runs: DataFrame,
    job_versions: DataFrame,
    pattern: str,
    as_of: datetime | None = None,
    days: int = LOOKBACK_DAYS,
    once_per_job: bool = False,
) -> DataFrame:
    """Count the finished runs of the matching jobs per day and result state.

    Runs of a renamed job are counted once per matching name, unless `once_per_job` is set.
    """
    jobs = find_keys_by_name_pattern(job_versions, "job_id", pattern)
    if once_per_job:
        jobs = jobs.withColumn("names", F.lit(1))
    return _count_results_per_day(
        _filter_recent(job_runs, as_of, days), jobs, "job_id", "run_date", "run_count"
    )


def update_history(
    flow_updates: DataFrame,
    flow_versions: DataFrame,
    pattern: str,
    as_of: datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count the finished updates of the matching flows per day and result state."""
    flows = find_keys_by_name_pattern(flow_versions, "pipeline_id", pattern).withColumn(
        "names", F.lit(1)
    )
    updates = _filter_recent(flow_updates, as_of, days)
    return _count_results_per_day(
        updates, flows, "pipeline_id", "update_date", "update_count"
    )


def task_durations(
    task_runs: DataFrame,
    job_versions: DataFrame,
    pattern: str,
    as_of: datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """List every reported task duration of the matching jobs, by day."""
    timed_runs = _filter_recent(task_runs, as_of, days).filter(
        "execution_duration_seconds IS NOT NULL"
    )
    date_col = to_utc_date("period_start_time").alias("run_date")
    return (
        lookup_join(
            timed_runs,
            find_keys_by_name_pattern(job_versions, "job_id", pattern),
            ["job_id"],
            "semi",
        ).select(date_col, "task_key", "execution_duration_seconds")
        # The extra sort keys reduce skew by letting a high-volume day span several partitions.
        .orderBy("run_date", "task_key", "execution_duration_seconds")
    )


def aggregate_daily_usage(
    usage: DataFrame,
    job_ids: Ids,
    flow_ids: Ids,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Sum the daily usage billed to any of the given jobs or flows, including corrections."""
    cutoff = (as_of or datetime.now(UTC).date()) - timedelta(days=days)
    is_selected = F.lit(False)
    for id_field, ids in (("job_id", job_ids), ("dlt_pipeline_id", flow_ids)):
        owner_id = F.col("usage_metadata")[id_field]
        if isinstance(ids, DataFrame):
            id_lookup = (
                ids.toDF(id_field)
                .distinct()
                .withColumn(f"{id_field}_listed", F.lit(True))
            )
            usage = lookup_join(
                usage.withColumn(id_field, owner_id), id_lookup, [id_field], "left"
            )
            is_selected |= F.col(f"{id_field}_listed")
        else:
            is_selected |= owner_id.isin(list(ids))
    return (
        usage.filter((F.col("usage_date") >= cutoff) & is_selected)
        .groupBy("usage_date")
        .agg(F.sum("usage_quantity").alias("total_usage"))
        .orderBy("usage_date")
    )


def refresh_dashboard(
    warehouse: Warehouse,
    name: str,
    read_log: Callable[[str], DataFrame],
    filters: DashboardFilters,
    as_of: datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> dict[str, DataFrame]:
    """Overwrite a dashboard's four gold tables `<name>_<view>` and return them keyed by view.

    `read_log` loads a dataset such as `job_runs` by name. All views share one reference time.
    """
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"A dashboard has a lower-case SQL name, not {name!r}.")
    now = (as_of or datetime.now(UTC)).astimezone(UTC)
    jobs = read_log("job_versions")
    flows = read_log("flow_versions")
    owner_ids = filters.job_ids, filters.flow_ids
    views = {
        "job_run_history": run_history(
            read_log("job_runs"), jobs, filters.job_names, now, days
        ),
        "task_duration_trend": task_durations(
            read_log("task_runs"), jobs, filters.task_job_names, now, days
        ),
        "daily_usage": aggregate_daily_usage(
            read_log("billing_usage"), *owner_ids, now.date(), days
        ),
        "flow_update_history": update_history(
            read_log("flow_updates"), flows, filters.flow_names, now, days
        ),
    }

    def write_view(view: str) -> DataFrame:
        table = warehouse.table(
            "gold", f"{name}_{view}", f"The {view} view of dashboard {name}"
        )
        table.replace(views[view])
        return table.read()

    return dict(
        zip(views, run_concurrently(warehouse.spark, write_view, views), strict=True)
    )
