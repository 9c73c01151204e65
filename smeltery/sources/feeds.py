"""Definitions of the two source feeds and the lineage columns added during ingestion."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
LINEAGE_COLUMNS = (SOURCE_FILE, INGESTED_AT)


@dataclass(frozen=True)
class Feed:
    """A source entity and its expected schema: ordered column names and their types."""

    name: str
    key: str
    layout: Mapping[str, str] = field(hash=False)

    @property
    def columns(self) -> list[str]:
        return list(self.layout)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.layout.items()
        )

    @property
    def raw_schema(self) -> str:
        """The schema of ingested rows."""
        return f"{self.schema}, {SOURCE_FILE} string, {INGESTED_AT} timestamp"

    @property
    def version_order(self) -> list[str]:
        """The sort columns that determine the latest row for each key.

        All rows in a load share an ingest time, so ties are broken by source file and then by
        content. This makes deduplication independent of row order and batch boundaries.
        """
        return [
            INGESTED_AT,
            SOURCE_FILE,
            *(name for name in self.layout if name != self.key),
        ]


CUSTOMERS = Feed(
    name="customers",
    key="customer_id",
    layout={
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "segment": "string",
    },
)
ORDERS = Feed(
    name="orders",
    key="order_id",
    layout={
        "order_id": "string",
        "customer_id": "string",
        "amount": "double",
        "status": "string",
        "order_date": "date",
    },
)
FEEDS = (CUSTOMERS, ORDERS)
