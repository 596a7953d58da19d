"""Register the lake's Parquet folders in the Spark catalog so they can be queried with SQL."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Distinguishes views created by notelake from other views in the catalog.
VIEW_COMMENT = "The current rows of a notelake table"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
    )


def drop_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return the catalog table type, or None if the table doesn't exist.

    Raises for anything but an external table or a notelake view, because dropping a managed table
    would delete its files.
    """
    if not spark.catalog.tableExists(name):
        return None
    table = spark.catalog.getTable(name)
    if table.tableType != "EXTERNAL" and (table.tableType, table.description) != (
        "VIEW",
        VIEW_COMMENT,
    ):
        raise ValueError(f"{name} exists and is not an external table")
    return table.tableType


def register_external(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Register `name` as an external table at `location`; dropping it leaves the files intact.

    An existing table's location is updated atomically unless its schema has changed.
    """
    table_type = _get_table_type(spark, name)
    if (
        table_type == "EXTERNAL"
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
        return
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_literal(location)}"
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view `name`, dropping any external table with that name."""
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_literal(VIEW_COMMENT)} AS {query}"
    )
