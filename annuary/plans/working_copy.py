"""Dry runs: run real jobs on an isolated warehouse without modifying the stored tables."""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from annuary.model import STAGING_TABLES
from annuary.plans.publish import Publication
from annuary.session import run_concurrently
from annuary.sources.inputs import InputReader
from annuary.storage.database import scratch_database
from annuary.storage.scratch import create_scratch_folder
from annuary.storage.warehouse import Warehouse

# A fixed load timestamp keeps dry runs deterministic.
DRY_RUN_LOAD_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)

STORED_TABLES = (*STAGING_TABLES, "dim_country", "mart_long")


def create_working_copy(
    inputs: InputReader, *table_names: str, root: str | None = None
) -> Warehouse:
    """Create a warehouse seeded with only the named input tables.

    Uses a new scratch folder unless ``root`` is given, for example to reuse an earlier copy.
    """
    return Warehouse(
        inputs.spark,
        root or create_scratch_folder(inputs.spark, "warehouse").path,
        staging_namespace="trial_staging",
        mart_namespace="trial_mart",
        seeds={name: seed for name in table_names if (seed := inputs.seed(name))},
    )


def create_materialized_copy(inputs: InputReader, *table_names: str) -> Warehouse:
    """Create a working copy and materialize its tables, so it can be opened from its path alone."""
    warehouse = create_working_copy(inputs, *table_names)
    seeded = {name: table for name, table in warehouse.tables.items() if table.exists()}
    run_concurrently(
        inputs.spark, lambda name: seeded[name].replace(seeded[name].read()), seeded
    )
    return warehouse


def create_dry_run_publication(spark: SparkSession) -> Publication:
    """Create a publication that targets a new scratch folder and the scratch database."""
    return Publication(
        create_scratch_folder(spark, "export").path, scratch_database(spark)
    )
