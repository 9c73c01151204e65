"""Schema inference and schema drift detection for landed CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import narrowest_type, widest_type
from smeltery.operators.ranking import top_n_per_key
from smeltery.sources.feeds import FEEDS, Feed
from smeltery.sources.landing import filter_feed_files
from smeltery.sources.site_files import extract_headers, read_lines, split_lines
from smeltery.sources.warehouse import CatalogTable, Warehouse


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column names from its header and their types from all non-empty values.

    Field types are counted over all lines, and the header's contribution is then subtracted. This
    avoids joining lines to their headers, and only the aggregated counts are shuffled.
    """
    headers_df = extract_headers(lines).selectExpr(
        "file_name", "header AS fields", "-1 AS weight"
    )
    all_lines_df = split_lines(lines).selectExpr("file_name", "fields", "1 AS weight")
    fields_df = all_lines_df.union(headers_df).select(
        "file_name", "weight", F.posexplode("fields")
    )
    return (
        fields_df.withColumn(
            "type", F.when(F.col("col") != "", narrowest_type(F.col("col")))
        )
        .groupBy("file_name", F.expr("pos + 1 AS position"))
        .agg(
            F.expr("collect_list(col) FILTER (WHERE weight < 0) AS names"),
            F.expr("sum(if(type IS NOT NULL, weight, 0)) AS value_count"),
            F.expr("sum(if(type = 'integer', weight, 0)) AS integers"),
            F.expr("sum(if(type = 'double', weight, 0)) AS doubles"),
            F.expr("sum(if(type = 'date', weight, 0)) AS dates"),
        )
        .selectExpr(
            "file_name",
            "position",
            "explode(names) AS column_name",
            """CASE value_count WHEN 0 THEN 'string'
                                WHEN integers THEN 'integer'
                                WHEN integers + doubles THEN 'double'
                                WHEN dates THEN 'date'
                                ELSE 'string' END AS inferred_type""",
            "value_count",
        )
    )


def schemas_table(warehouse: Warehouse) -> CatalogTable:
    return warehouse.table(
        "audit", "file_schemas", "The inferred columns of each landed file"
    )


def merge_schemas(schemas: DataFrame, *group_columns: str) -> DataFrame:
    """Merge file schemas by column name, widening each column to a common type."""
    common_type = widest_type(F.when(F.col("value_count") > 0, F.col("inferred_type")))
    named_columns_df = schemas.filter("column_name != ''")
    return (
        top_n_per_key(named_columns_df, ["file_name", "column_name"], ["position"])
        .groupBy(*group_columns, "column_name")
        .agg(
            F.coalesce(common_type, F.lit("string")).alias("inferred_type"),
            F.avg("position").alias("mean_position"),
            F.count("*").alias("files"),
            F.sum("value_count").alias("value_count"),
        )
    )


def infer_feed(warehouse: Warehouse, name: str, key: str) -> Feed:
    """Infer a `Feed` for ingesting landed `<name>_*.csv` files that have no predefined schema.

    The first call saves the inferred schemas and later calls reuse them, which keeps the bronze
    table's types stable. Columns that appear later are added to the table as strings.
    """
    schema_table = warehouse.table(
        "audit", f"{name}_schemas", f"The inferred columns of the {name} files"
    )
    if not schema_table.exists() or schema_table.read().isEmpty():
        lines = read_lines(warehouse.spark, warehouse.landing, Feed(name, key, {}))
        schema_table.replace(infer_schemas(lines))
    merged_schema_df = merge_schemas(schema_table.read()).replace(
        "integer", "bigint", "inferred_type"
    )
    ordered_columns = merged_schema_df.orderBy("mean_position", "column_name").collect()
    if not ordered_columns:
        raise FileNotFoundError(f"No {name} file with a header has landed yet.")
    return Feed(
        name,
        key,
        {column.column_name: column.inferred_type for column in ordered_columns},
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """List the added, missing and moved columns in each file's header, relative to the expected schema."""
    lines = filter_feed_files(lines)
    expected_columns = F.coalesce(
        *(F.when(F.col("entity") == feed.name, F.lit(feed.columns)) for feed in FEEDS)
    )
    # Sort blank lines last instead of filtering them out, so an all-blank file still yields a row.
    is_blank = F.trim("line_text") == ""
    header = F.when(is_blank, F.array()).otherwise(F.split("line_text", ","))
    return (
        top_n_per_key(lines, ["file_name"], [is_blank, "line_no"])
        .select("file_name", header.alias("header"), expected_columns.alias("layout"))
        .selectExpr(
            "*", "explode(array_remove(array_union(layout, header), '')) AS column_name"
        )
        .selectExpr(
            "file_name",
            "column_name",
            "int(nullif(array_position(layout, column_name), 0)) AS expected_position",
            "int(nullif(array_position(header, column_name), 0)) AS actual_position",
        )
        .filter("NOT expected_position <=> actual_position")
        .selectExpr(
            "file_name",
            "column_name",
            """CASE WHEN expected_position IS NULL THEN 'added'
                    WHEN actual_position IS NULL THEN 'missing'
                    ELSE 'moved' END AS drift""",
            "expected_position",
            "actual_position",
        )
    )
