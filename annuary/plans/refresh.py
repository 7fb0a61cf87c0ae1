"""The end-to-end pipeline, from provider responses to the published wide table."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from annuary.model import SOURCES, YEAR_FLOOR
from annuary.operators.tally import RowCounter
from annuary.plans.loads import load_sources
from annuary.plans.marts import build_dimension, build_long_mart, build_wide_mart
from annuary.plans.publish import Publication, publish
from annuary.session import run_concurrently
from annuary.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    payloads: DataFrame,
    countries: DataFrame,
    publication: Publication | None = None,
    *,
    load_time: datetime | None = None,
    year_floor: int = YEAR_FLOOR,
    skip_publish: bool = False,
) -> bool:
    """Load every source, rebuild the marts and publish. Return whether publishing succeeded.

    Handles the initial load, updates to an existing warehouse, and recovery from an interrupted
    run. Every step is audited and updates its table atomically. If a step fails, earlier steps
    stay committed, later steps are skipped and the error is raised. Only a publishing failure is
    tolerated, because the warehouse itself is complete by then.

    Args:
        warehouse: The warehouse to refresh.
        payloads: The landed provider responses.
        countries: The country reference list.
        publication: The publishing target. If None, nothing is published.
        load_time: The ``load_ts`` of all rows that the run writes. Defaults to the current time.
        year_floor: The first year to load.
        skip_publish: If True, leave the published copies unchanged.
    """
    load_time = load_time or datetime.now(timezone.utc)
    audit = warehouse.audit

    load_sources(warehouse, SOURCES, payloads, countries, load_time, year_floor)

    with audit.step("integration_dim_country") as dimension_step:
        dimension_step.rows_in = countries.count()
        build_dimension(warehouse, countries)
        dimension_step.rows_out = warehouse.dimension.count()

    with audit.step("integration_long") as long_step:
        # Count patched tables during the build; a separate count would repeat their scans and join.
        counters = {
            name: RowCounter()
            for name in SOURCES
            if warehouse.staging[name].has_patches()
        }
        build_long_mart(warehouse, load_time, year_floor, counters)
        row_counts = run_concurrently(
            warehouse.spark,
            lambda name: warehouse.staging[name].count(counters.get(name)),
            SOURCES,
        )
        long_step.rows_in = sum(row_counts.values())
        long_step.rows_out = warehouse.long_mart.count()

    with audit.step(
        "integration_wide_sql", dimension_step.rows_out + long_step.rows_out
    ) as wide_step:
        build_wide_mart(warehouse)
        wide_step.rows_out = warehouse.wide_mart.count()

    if skip_publish or publication is None:
        return False
    try:
        with audit.step("publish_spark", wide_step.rows_out) as publish_step:
            publish_step.rows_out = publish(
                warehouse.wide_mart.read(), publication
            ).n_rows
    except Exception:
        log.exception("Publishing failed; the warehouse itself is up to date")
        return False
    return True
