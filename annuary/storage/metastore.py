"""Register data folders as external tables and views in the session catalog."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from annuary.storage.filesystem import Location

# Registration takes multiple statements, and concurrent threads may register the same name.
_CATALOG_LOCK = Lock()

_VIEW_COMMENT = "Maintained by Annuary"


def register_external(
    folder: Location,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Create or replace ``namespace.table`` over the folder, creating the namespace if needed.

    The table is external, so dropping it keeps the files. Managed tables and views not created
    by this library are never replaced, because dropping them could lose data or definitions.
    """
    spark = folder.spark
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    with _CATALOG_LOCK:
        if object_type := _prepare_catalog_entry(spark, name):
            spark.sql(f"DROP {object_type} IDENTIFIER(:name)", {"name": name})
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) "
            f"USING {file_format} {partition_clause} LOCATION :folder",
            {"name": name, "folder": folder.qualified()},
        )
        if partition_by:
            spark.catalog.recoverPartitions(name)
            spark.catalog.refreshTable(name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace view ``namespace.table``, with the checks of :func:`register_external`."""
    quoted_name = _quote_qualified_name(name)
    with _CATALOG_LOCK:
        if _prepare_catalog_entry(spark, name) == "TABLE":
            spark.sql(f"DROP TABLE {quoted_name}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name} COMMENT '{_VIEW_COMMENT}' AS {query}"
        )


def register_alias(spark: SparkSession, alias: str, name: str) -> None:
    """Create an alias view that always resolves to the current definition of ``name``."""
    with _CATALOG_LOCK:
        if _prepare_catalog_entry(spark, alias) == "VIEW":
            return
    register_view(spark, alias, f"SELECT * FROM {_quote_qualified_name(name)}")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table or a view created by this library, keeping the data files."""
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(name):
            spark.sql(
                f"DROP {_prepare_catalog_entry(spark, name)} {_quote_qualified_name(name)}"
            )


def parquet_sql(location: Location) -> str:
    """Return the SQL table reference for a Parquet file or folder."""
    return f"parquet.{_quote_identifier(location.qualified())}"


def refresh_table(spark: SparkSession, name: str) -> None:
    """Refresh the table's cached metadata so the session picks up new files."""
    with _CATALOG_LOCK:
        spark.catalog.refreshTable(name)


def _prepare_catalog_entry(spark: SparkSession, name: str) -> str | None:
    """Create the namespace if needed, and return ``TABLE`` or ``VIEW`` if the name exists."""
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)",
        {"name": name.rpartition(".")[0]},
    )
    if not spark.catalog.tableExists(name):
        return None
    entry = spark.catalog.getTable(name)
    if entry.tableType == "EXTERNAL":
        return "TABLE"
    if entry.tableType == "VIEW" and entry.description == _VIEW_COMMENT:
        return "VIEW"
    raise ValueError(
        f"{name} exists and is not an external table or a view of this library"
    )


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
