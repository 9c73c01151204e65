"""Schema evolution for columns added upstream, with type widening as later files require.

Ingestion keeps added fields raw in one map column, so it accepts any number of them without a
predefined schema. Two views over the bronze table expand that map into columns. A type change
therefore rewrites no data, and `007` is still `007` when its column widens from integer to string.
"""

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import narrowest_type, sql_literal, widest_type
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.plans.bronze import bronze_table, get_load_series_id
from smeltery.runtime.scratch import materialize
from smeltery.sources.feeds import INGESTED_AT, LINEAGE_COLUMNS, Feed
from smeltery.sources.site_files import ADDED_FIELDS
from smeltery.sources.warehouse import Warehouse

_SQL_TYPES = {
    "integer": "bigint",
    "double": "double",
    "date": "date",
    "string": "string",
}


def header_to_column_name(header_name: str) -> str:
    """Convert a header to a column name, sanitizing names that might collide or be invalid.

    Spark column names are case-insensitive and the lineage columns start with `_`, so any name
    that is not plain lower case is suffixed with a hash of the original header.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]*", header_name):
        return header_name
    sanitized = re.sub(r"[^a-z0-9]+", "_", header_name.lower()).strip("_") or "column"
    return f"{sanitized}_{hashlib.sha256(header_name.encode()).hexdigest()[:8]}"


class AddedColumnRegistry:
    """Track a feed's added columns and maintain the `<feed>_text` and `<feed>_typed` views."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self._feed = feed
        self._bronze = bronze_table(warehouse, feed)
        description = f"The columns that each load added to the {feed.name}, with their types by then"
        self._saved = warehouse.table("audit", f"{feed.name}_columns", description)

    def update(self) -> None:
        """Merge the columns from new loads into the saved schema, and refresh both views."""
        if get_load_series_id(self._saved) != get_load_series_id(self._bronze):
            first_label = next(iter(self._bronze.parts()))
            self._saved.replace(self._infer(first_label), first_label)
        merged_labels = self._saved.parts()
        for label in self._bronze.parts():
            if label not in merged_labels:
                self._saved.add(self._widen(materialize(self._infer(label))), label)
        column_types = self.types()
        self._bronze.register()
        self._publish("typed", column_types)
        self._publish("text", dict.fromkeys(column_types, "string"))

    def history(self) -> DataFrame:
        """Return the `inferred_type` of each `column_name` after each load that contained it."""
        return self._saved.read().fillna({"inferred_type": "string"})

    def types(self) -> dict[str, str]:
        """Return the current type of each added column, keyed by header name."""
        return dict(
            sorted(_resolve_widest_types(self._saved.read()).fillna("string").collect())
        )

    def read(self, typed: bool = True) -> DataFrame:
        """Return the bronze table with added fields as columns, null where a file lacked them."""
        return self._bronze.spark.table(
            f"{self._bronze.name}_{'typed' if typed else 'text'}"
        )

    def cells(self, typed: bool = True) -> DataFrame:
        """Unpivot the added columns to one row per non-null value, with its record key and lineage.

        Each row has a `column_name` and a `column_type`, with the value in `<column_type>_value`.
        """
        cell_exprs = []
        for name, inferred_type in self.types().items():
            column_type = inferred_type if typed else "string"
            values = (
                (
                    f"`{header_to_column_name(name)}`"
                    if type_name == column_type
                    else "NULL"
                )
                for type_name in _SQL_TYPES
            )
            cell_exprs.append(
                f"struct({sql_literal(name)}, '{column_type}', {', '.join(values)})"
            )
        fields = ", ".join(
            f"{type_name}_value {sql_type}"
            for type_name, sql_type in _SQL_TYPES.items()
        )
        cell_schema = f"struct<column_name string, column_type string, {fields}>"
        cells = F.array(*(F.expr(expr).cast(cell_schema) for expr in cell_exprs)).cast(
            f"array<{cell_schema}>"
        )
        unpivoted_df = self.read(typed).select(
            self._feed.key, *LINEAGE_COLUMNS, F.inline(cells)
        )
        return unpivoted_df.dropna(
            "all", subset=[f"{type_name}_value" for type_name in _SQL_TYPES]
        )

    def _infer(self, label: str) -> DataFrame:
        """Infer the types of one load's added columns. An all-null column gets a null type."""
        load_df = self._bronze.read_part(label)
        value = F.col("value")
        overflows_bigint = (narrowest_type(value) == "integer") & value.try_cast(
            "bigint"
        ).isNull()
        inferred_type = F.when(overflows_bigint, "string").when(
            value.isNotNull(), narrowest_type(value)
        )
        added_fields = (
            ADDED_FIELDS
            if ADDED_FIELDS in load_df.columns
            else "CAST(NULL AS map<string, string>)"
        )
        cells = load_df.selectExpr(
            INGESTED_AT, f"explode({added_fields}) AS (column_name, value)"
        )
        return _resolve_widest_types(
            cells.withColumn("inferred_type", inferred_type), INGESTED_AT
        )

    def _widen(self, inferred_types: DataFrame) -> DataFrame:
        previous_types = lookup_join(
            inferred_types.drop("inferred_type"),
            _resolve_widest_types(self._saved.read()),
            ["column_name"],
        )
        return _resolve_widest_types(
            union_by_name([inferred_types, previous_types]), INGESTED_AT
        )

    def _publish(self, suffix: str, column_types: dict[str, str]) -> None:
        added_exprs = [
            f"try_cast({ADDED_FIELDS}[{sql_literal(name)}] AS {_SQL_TYPES[type_name]}) AS `{header_to_column_name(name)}`"
            for name, type_name in column_types.items()
        ]
        columns = ", ".join(
            [
                *(f"`{name}`" for name in self._feed.columns),
                *added_exprs,
                *LINEAGE_COLUMNS,
            ]
        )
        table_name = self._bronze.name
        self._bronze.spark.sql(
            f"CREATE OR REPLACE VIEW {table_name}_{suffix} AS SELECT {columns} FROM {table_name}"
        )


def _resolve_widest_types(types_df: DataFrame, *extra_keys: str) -> DataFrame:
    widest_type_expr = widest_type(F.col("inferred_type")).alias("inferred_type")
    return types_df.groupBy(*extra_keys, "column_name").agg(widest_type_expr)
