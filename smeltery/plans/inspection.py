"""Read-only reconciliation of the daily job's deliveries against the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import union_by_name
from smeltery.plans.bronze import bronze_table
from smeltery.runtime.literals import create_literal_df
from smeltery.sources.deliveries import DailyDeliveries
from smeltery.sources.feeds import FEEDS, SOURCE_FILE
from smeltery.sources.warehouse import Warehouse

_REPORT_SCHEMA = (
    "delivery string, row_count bigint, loaded_rows bigint, size_bytes bigint, is_latest boolean, "
    "preview string"
)


def inspect_deliveries(warehouse: Warehouse, preview_records: int = 5) -> DataFrame:
    """List landed deliveries by name, with their row count, bronze row count and size in bytes.

    Each feed's latest delivery also includes a `preview` of its header and first records.
    """
    spark = warehouse.spark
    reports = [create_literal_df(spark, [], _REPORT_SCHEMA)]
    for feed in FEEDS:
        deliveries = DailyDeliveries(warehouse.landing, feed)
        bronze = bronze_table(warehouse, feed)
        if not (days := deliveries.days(spark)):
            continue
        report = deliveries.measure(spark)
        if bronze.exists():
            loaded_counts = (
                bronze.read()
                .groupBy(SOURCE_FILE)
                .count()
                .toDF("delivery", "loaded_rows")
            )
            report = report.join(loaded_counts, "delivery", "left")
        is_latest = F.col("delivery") == f"{feed.name}_{days[-1]}"
        preview = F.when(
            is_latest, deliveries.preview(spark, days[-1], preview_records)
        )
        reports.append(report.withColumns({"is_latest": is_latest, "preview": preview}))
    return union_by_name(reports).fillna({"loaded_rows": 0}).orderBy("delivery")
