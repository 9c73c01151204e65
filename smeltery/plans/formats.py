"""Resolve an environment's landing file format once and persist it for later runs."""

from collections.abc import Callable

from smeltery.plans.bronze import FileSource
from smeltery.runtime import folders
from smeltery.sources.deliveries import DailyDeliveries
from smeltery.sources.feeds import FEEDS, Feed
from smeltery.sources.site_files import SiteFiles
from smeltery.sources.standard_files import StandardFiles
from smeltery.sources.warehouse import Warehouse

FILE_FORMATS: dict[str, Callable[[str, Feed], FileSource]] = {
    "site": SiteFiles,
    "standard": StandardFiles,
    "daily": DailyDeliveries,
}


class FormatMismatchError(ValueError):
    """The file format a job expects does not match the environment's format."""


def resolve_file_format(
    warehouse: Warehouse, requested_format: str | None = None
) -> str:
    """Return the environment's file format, raising an error if a different one is requested.

    A full refresh in the wrong format would find no files and empty every table. Without a
    `requested_format`, a new environment uses `daily` if it has daily deliveries, otherwise `site`.
    """
    spark = warehouse.spark
    format_path = f"{warehouse.home}/file_format"
    if is_recorded := folders.exists(spark, format_path):
        file_format = folders.read_bytes(spark, format_path).decode().strip()
    elif any(DailyDeliveries(warehouse.landing, feed).days(spark) for feed in FEEDS):
        file_format = "daily"
    else:
        file_format = requested_format or "site"
    if file_format not in FILE_FORMATS or requested_format not in (None, file_format):
        raise FormatMismatchError(
            f"{warehouse.environment} is fed with {file_format!r} files, not {requested_format!r}; see {format_path}."
        )
    if not is_recorded and (
        requested_format or any(folders.list_files(spark, warehouse.landing))
    ):
        folders.write_bytes(spark, format_path, file_format.encode())
    return file_format
