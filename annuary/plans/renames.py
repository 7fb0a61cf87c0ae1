"""Migrate a renamed country's historical facts to its current name.

Facts are keyed by country name, and a dimension refresh overwrites the previous name. Run the
migration after the loads and before that refresh, while the dimension still has the old names.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    min_by,
    when,
)

from annuary.model import FACT_TABLES, STORAGE_KEY
from annuary.session import run_concurrently
from annuary.sources.areas import build_country_dimension_rows
from annuary.storage.scratch import ScratchSpace
from annuary.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def migrate_country_names(warehouse: Warehouse, countries: DataFrame) -> dict[str, int]:
    """Update country names in staging and the long mart, and return migrated row counts by table.

    Each table is replaced atomically, and tables with nothing to migrate aren't rewritten. The
    migration is therefore idempotent, and rerunning it completes an interrupted run.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        renames = scratch.save(
            get_country_renames(warehouse.read("dim_country"), countries)
        )

        def migrate_table(table_name: str) -> int:
            facts = warehouse.tables[table_name].read()
            n_migrated = facts.join(renames, "country", "left_semi").count()
            if n_migrated:
                warehouse.tables[table_name].replace(rename_countries(facts, renames))
            log.info(
                "%s: %d rows moved to a current country name", table_name, n_migrated
            )
            return n_migrated

        return run_concurrently(warehouse.spark, migrate_table, FACT_TABLES)


def get_country_renames(dimension: DataFrame, countries: DataFrame) -> DataFrame:
    """Map each listed code's former name (``country``) to its ``current_name``.

    Names still in use by any code are excluded. A former name shared by several codes maps to
    the current name of the smallest code.
    """
    current = build_country_dimension_rows(countries).withColumnRenamed(
        "country_name", "current_name"
    )
    return (
        dimension.select("iso3", col("country_name").alias("country"))
        .join(
            current.select(col("current_name").alias("country")), "country", "left_anti"
        )
        .join(current, "iso3")
        .groupBy("country")
        .agg(min_by("current_name", "iso3").alias("current_name"))
    )


def rename_countries(facts: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply the mapping from :func:`get_country_renames` and deduplicate colliding keys.

    ``facts`` must be unique by key. On a collision, the most recently loaded row is kept, even if
    its value is null. Ties go to the row that wasn't renamed, then to the smallest former name.
    Only rows of renamed countries are shuffled, and each key has at most one such row per name.
    """
    affected_names = renames.select(
        explode(array("country", "current_name")).alias("country")
    )
    new_name = col("current_name")
    name_cols = {
        "former_name": when(new_name.isNotNull(), col("country")),
        "country": coalesce(new_name, "country"),
    }
    affected = facts.join(affected_names, "country", "left_semi").join(
        renames, "country", "left"
    )
    sort_order = [desc("load_ts"), asc_nulls_first("former_name")]
    row_number = F.row_number().over(
        Window.partitionBy(STORAGE_KEY).orderBy(sort_order)
    )
    deduplicated = (
        affected.withColumns(name_cols)
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    unaffected = facts.join(affected_names, "country", "left_anti")
    return deduplicated.select(facts.columns).unionByName(unaffected)
