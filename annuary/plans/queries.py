"""Predefined dry runs. Each runs a job on a working copy and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from annuary.model import (
    FACT_TABLES,
    LONG_MART_SCHEMA,
    OBSERVATIONS_SCHEMA,
    SOURCES,
    STAGING_TABLES,
    STORAGE_KEY,
    WIDE_KEY,
    wide_schema,
)
from annuary.operators.frames import union_tagged
from annuary.operators.reshape import pivot_wide
from annuary.plans.refresh import refresh
from annuary.plans.renames import migrate_country_names
from annuary.plans.working_copy import (
    STORED_TABLES,
    DRY_RUN_LOAD_TIME,
    create_materialized_copy,
    create_dry_run_publication,
    create_working_copy,
)
from annuary.quality.verification import verify
from annuary.sources.inputs import InputReader
from annuary.storage.database import scratch_database
from annuary.storage.exports import PartitionedExport, SortedExport
from annuary.storage.scratch import materialize, create_scratch_folder
from annuary.storage.warehouse import Warehouse


def warehouse_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh without publishing and return each table's counts, audited counts and a preview."""
    inputs = InputReader(spark, data_dir)
    warehouse = create_materialized_copy(inputs, *STORED_TABLES)
    refresh(
        warehouse,
        inputs.table("payloads"),
        inputs.table("countries"),
        load_time=DRY_RUN_LOAD_TIME,
    )
    return verify(Warehouse.open(spark, warehouse.root))


def export_republish(
    spark: SparkSession, data_dir: str, first_year: int = 2015
) -> DataFrame:
    """Overwrite a full export with recent years only and return the rows of its external table."""
    inputs = InputReader(spark, data_dir)
    wide_df = materialize(
        pivot_wide(inputs.table("mart_long"), inputs.table("dim_country"))
    )
    export = PartitionedExport(create_scratch_folder(spark, "export"), wide_schema())
    table_name = "reporting.country_year_wide_recent_ext"
    for df in (wide_df, wide_df.filter(col("year") >= first_year)):
        export.overwrite(df)
        export.register(table_name)
    return export.read_registered(table_name)


def sorted_long_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the long mart sorted by indicator, country and year, and return the numbered rows."""
    export = SortedExport(
        create_scratch_folder(spark, "export"), OBSERVATIONS_SCHEMA, STORAGE_KEY
    )
    export.overwrite(InputReader(spark, data_dir).table("mart_long"))
    return export.read_numbered()
