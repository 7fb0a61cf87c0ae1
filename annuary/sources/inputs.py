"""Read a folder of input tables, each a Parquet file or folder named ``<name>.parquet``.

A warehouse root also works as the input folder for queries that need only warehouse tables.
"""

import re
import sys
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from annuary import model
from annuary.functions.parsing import finite_or_null
from annuary.storage.filesystem import Location
from annuary.storage.metastore import parquet_sql
from annuary.storage.table import Relation
from annuary.storage.warehouse import Warehouse

_WAREHOUSE_SCHEMAS = {
    "staging_who": model.STAGING_SCHEMA,
    "staging_worldbank": model.STAGING_SCHEMA,
    "staging_sdmx": model.STAGING_SCHEMA,
    "dim_country": model.DIMENSION_SCHEMA,
    "mart_long": model.LONG_MART_SCHEMA,
    "run_log": model.RUN_LOG_SCHEMA,
}
SCHEMAS = {
    "countries": model.COUNTRIES_SCHEMA,
    "indicator_catalog": model.CATALOG_SCHEMA,
    "payloads": model.PAYLOADS_SCHEMA,
    "who_rows": model.WHO_ROWS_SCHEMA,
    "worldbank_rows": model.WORLDBANK_ROWS_SCHEMA,
    "sdmx_rows": model.SDMX_ROWS_SCHEMA,
    **_WAREHOUSE_SCHEMAS,
}


class InputReader:
    """Reads input tables with their declared schemas. NaN and infinite values are read as null."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if warehouse := self._warehouse_with(name):
            return (
                warehouse.audit if name == "run_log" else warehouse.tables[name]
            ).read()
        return _nullify_non_finite(
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)), name
        )

    def seed(self, name: str) -> Relation | None:
        """Return a stored table to seed a working copy, or None if missing from the warehouse."""
        if warehouse := self._warehouse_with(name):
            return (
                warehouse.tables[name].relation()
                if warehouse.tables[name].exists()
                else None
            )
        select_exprs = (
            (
                f"IF(abs({field.name}) <= {sys.float_info.max}D, {field.name}, NULL) AS {field.name}"
                if field.dataType == model.DOUBLE
                else field.name
            )
            for field in SCHEMAS[name]
        )
        source_sql = parquet_sql(Location(self.spark, self.path(name)))
        return Relation(
            self.table(name), f"SELECT {', '.join(select_exprs)} FROM {source_sql}"
        )

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, including files that arrive later."""
        # A streaming source path must be a folder or a glob. A glob that matches only the table
        # works whether the table is a single file or a folder of files.
        escaped_folder = re.sub(r"([\\{}\[\]*?])", r"\\\1", self._folder)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _nullify_non_finite(
            reader.parquet(f"{escaped_folder}/{{{name}}}.parquet"), name
        )

    @cached_property
    def warehouse(self) -> Warehouse | None:
        """The warehouse rooted at the input folder, if any."""
        try:
            return Warehouse.open(self.spark, self._folder)
        except FileNotFoundError:
            return None

    def flat_tables(self) -> dict[str, DataFrame]:
        """Return the raw flat-feed tables, keyed by source."""
        return {source: self.table(f"{source}_rows") for source in model.SOURCES}

    def staging_tables(self) -> dict[str, DataFrame]:
        """Return the stored staging tables, keyed by source."""
        return {source: self.table(f"staging_{source}") for source in model.SOURCES}

    def _warehouse_with(self, name: str) -> Warehouse | None:
        """Return the warehouse to read the table from, or None to read it directly as Parquet."""
        if (
            name not in _WAREHOUSE_SCHEMAS
            or Location(self.spark, self.path(name)).exists()
        ):
            return None
        return self.warehouse


def _nullify_non_finite(df: DataFrame, table_name: str) -> DataFrame:
    double_columns = [
        field.name for field in SCHEMAS[table_name] if field.dataType == model.DOUBLE
    ]
    return (
        df.withColumns({name: finite_or_null(col(name)) for name in double_columns})
        if double_columns
        else df
    )
