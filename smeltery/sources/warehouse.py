"""Storage layout for an environment's landing folder, tables and ingestion checkpoints."""

import atexit
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.functions.text import sql_literal
from smeltery.runtime import folders
from smeltery.runtime.scratch import new_scratch_path
from smeltery.sources.tables import Table, new_label

LAYERS = ("bronze", "silver", "gold", "audit")
_APPEND_LAYERS = ("bronze", "audit")


class CatalogTable(Table):
    """A table that can be queried by name in SQL. Each write also updates its catalog entry."""

    def __init__(self, warehouse: "Warehouse", layer: str, name: str, description: str):
        super().__init__(warehouse.spark, f"{warehouse.home}/{layer}/{name}")
        self.warehouse = warehouse
        self.layer = layer
        self.name = f"{warehouse.namespace(layer)}.{name}"
        self.description = description

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        super()._write(df, mode, label)
        self.register()

    def register(self) -> None:
        """Point the catalog's external table at the active parts, creating it if missing."""
        self.warehouse.create_namespace(self.layer)
        schema = self.read().schema
        if self.layer in _APPEND_LAYERS:
            self._create_or_widen(schema, self.path, "PARTITIONED BY (_load string)")
            self._set_partitions()
        else:
            (folder,) = self.parts().values()
            self._create_or_widen(schema, folder)
            self._alter(f"SET LOCATION {sql_literal(folder)}")

    def _create_or_widen(
        self, schema: StructType, location: str, partition_clause: str = ""
    ) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet {partition_clause} "
                f"COMMENT {sql_literal(self.description)} LOCATION {sql_literal(location)}"
            )
            return
        existing_columns = set(self.spark.table(self.name).columns)
        new_fields = [field for field in schema if field.name not in existing_columns]
        if new_fields:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")

    def _set_partitions(self) -> None:
        target_partitions = {
            folder.rsplit("/", 1)[1]: folder for folder in self.parts().values()
        }
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        existing_partitions = {
            row.partition.removeprefix("_load=") for row in partition_rows
        }
        if stale_partitions := existing_partitions - target_partitions.keys():
            self._alter(
                "DROP "
                + ", ".join(f"PARTITION (_load='{load}')" for load in stale_partitions)
            )
        if new_partitions := target_partitions.keys() - existing_partitions:
            clauses = (
                f"PARTITION (_load='{load}') LOCATION {sql_literal(target_partitions[load])}"
                for load in new_partitions
            )
            self._alter("ADD " + " ".join(clauses))

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


class Warehouse:
    """One environment, such as `dev` or `prod`, under a root folder.

    Its files are stored in `<root>/<environment>` and its tables are named
    `<environment>_<layer>.<table>`, which keeps environments isolated.
    """

    def __init__(self, spark: SparkSession, root: str, environment: str):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", environment):
            raise ValueError(
                f"An environment is a lower-case SQL name, not {environment!r}."
            )
        self.spark = spark
        self.environment = environment
        self.home = folders.qualify_path(spark, f"{root}/{environment}")
        self.landing = f"{self.home}/landing"
        self._tables: dict[tuple[str, str], CatalogTable] = {}
        self._created_layers: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty environment in scratch space. Its namespaces are dropped on exit."""
        warehouse = cls(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{new_label()}"
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._drop_namespaces)
        return warehouse

    def _drop_namespaces(self) -> None:
        if SparkSession.getActiveSession():
            for layer in self._created_layers:
                self.spark.sql(
                    f"DROP NAMESPACE IF EXISTS {self.namespace(layer)} CASCADE"
                )

    def namespace(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; the layers are {', '.join(LAYERS)}."
            )
        return f"{self.environment}_{layer}"

    def create_namespace(self, layer: str) -> None:
        """Create a layer's namespace if it does not exist."""
        if layer not in self._created_layers:
            name = self.namespace(layer)
            location = sql_literal(f"{self.home}/{layer}")
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {location}")
            self._created_layers.add(layer)

    def prepare(self) -> None:
        """Create the landing folder and the layer namespaces if they do not exist."""
        folders.make_folder(self.spark, self.landing)
        for layer in LAYERS:
            self.create_namespace(layer)

    def table(self, layer: str, name: str, description: str = "") -> CatalogTable:
        """Return a table in this environment, whether or not it has been written yet."""
        table = self._tables.setdefault(
            (layer, name), CatalogTable(self, layer, name, description)
        )
        table.description = description or table.description
        return table

    def superseded(self) -> list[str]:
        """Return the folders outside the current snapshot of each table."""
        table_paths = folders.glob(self.spark, f"{self.home}/{{{','.join(LAYERS)}}}/*")
        return [
            folder
            for path in table_paths
            for folder in Table(self.spark, path).superseded()
        ]

    def checkpoints(self, name: str) -> str:
        """Return the checkpoint location for the stream that writes to table `name`."""
        return f"{self.home}/checkpoints/{name}"
