"""The warehouse: staging tables, the country dimension, both marts and the audit log."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annuary.model import (
    DIMENSION_SCHEMA,
    LONG_MART_SCHEMA,
    LONG_MART_SQL_NAME,
    SOURCES,
    STAGING_SCHEMA,
    STAGING_TABLES,
    STORAGE_KEY,
    WIDE_KEY,
    wide_schema,
)
from annuary.operators.reshape import HEADLINE_COLUMNS
from annuary.storage.audit import AuditLog
from annuary.storage.filesystem import Location
from annuary.storage.table import KeyedTable, Relation

_STAGING_LAYER_TABLES = (*STAGING_TABLES, "run_log")
_MART_LAYER_TABLES = ("dim_country", "mart_long", "country_year_wide")


class Warehouse:
    """The tables under one root folder. Namespaces and tables are created on first write.

    Args:
        spark: The Spark session.
        root: A folder accessible to all executors that stores all warehouse state.
        staging_namespace: Subfolder and catalog namespace for staging tables and the audit log.
        mart_namespace: Subfolder and catalog namespace for the dimension and the marts.
        wide_columns: Mapping from each value column of the wide table to its indicator.
        schedule_id: Distinguishes this deployment's audit rows from those of other deployments.
        seeds: Initial rows by table name. The seed data is never modified.
        subfolders: Subfolder name overrides by namespace. Defaults to the namespace name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        staging_namespace: str = "staging",
        mart_namespace: str = "mart",
        wide_columns: Mapping[str, str] = HEADLINE_COLUMNS,
        schedule_id: int = 0,
        seeds: Mapping[str, DataFrame | Relation] | None = None,
        subfolders: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.wide_columns = wide_columns
        self.tables: dict[str, KeyedTable] = {}

        def get_folder(namespace: str) -> Location:
            return Location(spark, root) / (subfolders or {}).get(namespace, namespace)

        def add_table(
            namespace: str,
            name: str,
            schema: StructType,
            key: Sequence[str],
            alias: str = "",
        ) -> KeyedTable:
            self.tables[name] = KeyedTable(
                get_folder(namespace) / name,
                schema,
                key,
                seed=(seeds or {}).get(name),
                catalog_name=f"{namespace}.{name}",
                catalog_alias=f"{namespace}.{alias}" if alias else None,
            )
            return self.tables[name]

        self.staging = {
            source: add_table(
                staging_namespace, f"staging_{source}", STAGING_SCHEMA, STORAGE_KEY
            )
            for source in SOURCES
        }
        self.dimension = add_table(
            mart_namespace, "dim_country", DIMENSION_SCHEMA, ["iso3"]
        )
        self.long_mart = add_table(
            mart_namespace,
            "mart_long",
            LONG_MART_SCHEMA,
            STORAGE_KEY,
            alias=LONG_MART_SQL_NAME,
        )
        self.wide_mart = add_table(
            mart_namespace, "country_year_wide", wide_schema(wide_columns), WIDE_KEY
        )
        self.audit = AuditLog(
            get_folder(staging_namespace) / "run_log",
            schedule_id,
            f"{staging_namespace}.run_log",
        )
        self._load_time_file = get_folder(staging_namespace) / "_LOAD_TIME"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        staging_namespace: str = "staging",
        mart_namespace: str = "mart",
    ) -> Warehouse:
        """Open an existing warehouse under these namespaces, even if it was built with others."""
        folder = Location(spark, root)
        warehouse = cls(
            spark,
            root,
            staging_namespace=staging_namespace,
            mart_namespace=mart_namespace,
            subfolders={
                staging_namespace: _resolve_subfolder(
                    folder, _STAGING_LAYER_TABLES, staging_namespace
                ),
                mart_namespace: _resolve_subfolder(
                    folder, _MART_LAYER_TABLES, mart_namespace
                ),
            },
        )
        if not warehouse.exists():
            raise FileNotFoundError(f"a warehouse has not been built in {root}")
        return warehouse

    def exists(self) -> bool:
        return self.audit.exists() or any(
            table.exists() for table in self.tables.values()
        )

    def attach(self) -> None:
        """Register existing tables in this session's catalog without writing any data."""
        if not self.exists():
            raise FileNotFoundError(f"a warehouse has not been built in {self.root}")
        for table in (*self.tables.values(), self.audit):
            table.show_in_catalog()

    def detach(self) -> None:
        """Unregister the tables from the catalog until the next attach or write. Data is kept."""
        for table in (*self.tables.values(), self.audit):
            table.hide_from_catalog()

    def note_load_time(self, load_time: datetime) -> None:
        """Persist a run's ``load_ts`` so that later sessions can identify the rows it loaded."""
        self._load_time_file.replace_text(
            load_time.astimezone(timezone.utc).isoformat()
        )

    def last_load_time(self) -> datetime | None:
        file = self._load_time_file
        return datetime.fromisoformat(file.read_text()) if file.exists() else None

    def read_staging(self) -> dict[str, DataFrame]:
        """Read the staging tables that currently exist, keyed by source."""
        return {
            source: table.read()
            for source, table in self.staging.items()
            if table.exists()
        }

    def read(self, name: str) -> DataFrame:
        """Read a table. Raise if it is missing, so a mistyped root is not treated as empty."""
        table = self.tables[name]
        if not table.exists():
            raise FileNotFoundError(f"{name} has not been built in {table.folder.path}")
        return table.read()


def _resolve_subfolder(root: Location, tables: Collection[str], preferred: str) -> str:
    """Find the subfolder containing any of the tables. Use ``preferred`` if it or none matches."""
    candidates = (
        name for name in root.names() if "." not in name and name not in tables
    )
    matches = [name for name in candidates if set(tables) & set((root / name).names())]
    if not matches or preferred in matches:
        return preferred
    if len(matches) > 1:
        raise ValueError(
            f"{root.path} holds several warehouses; give one of {matches} as namespace"
        )
    return matches[0]
