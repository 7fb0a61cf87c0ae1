"""Impute each indicator's country-year grid with a two-way fixed effects model.

The model is fitted by backfitting: each country effect is set to the country's mean value net of
the year effects, then each year effect to the year's mean value net of the new country effects.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from annuary.analytics.series import drop_null_values
from annuary.model import DOUBLE, OBSERVATIONS_SCHEMA, build_schema
from annuary.session import portable

FITTED_SCHEMA = build_schema(*OBSERVATIONS_SCHEMA, fitted=DOUBLE)


def fit_effects(facts: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return ``value`` and ``fitted`` for every combination of an indicator's countries and years.

    The fact table grows with the number of indicators, and each has at most one value per
    country-year. Partitioning by indicator lets each task fit locally, so all sweeps together
    need only one shuffle.
    """
    non_null_facts = drop_null_values(facts).select(OBSERVATIONS_SCHEMA.names)
    partitioned = non_null_facts.repartition("indicator").sortWithinPartitions(
        "indicator"
    )
    return partitioned.mapInArrow(partial(_fit_batches, sweeps), FITTED_SCHEMA)


@portable
def _fit_batches(
    sweeps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit each batch's indicators together, buffering the last as it may span into the next batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_indicator_start = pc.index(
            combined["indicator"], combined["indicator"][-1]
        ).as_py()
        if last_indicator_start:
            yield _fit_indicators(combined.slice(0, last_indicator_start), sweeps)
        pending = [combined.slice(last_indicator_start)]
    yield from (_fit_indicators(remainder, sweeps) for remainder in pending)


def _fit_indicators(batch: pa.RecordBatch, sweeps: int) -> pa.RecordBatch:
    def encode_column(column: str) -> np.ndarray:
        return batch[column].dictionary_encode().indices.to_numpy().astype(np.int64)

    def group_within_indicator(column: str) -> tuple[np.ndarray, ...]:
        """Return first row indices, per-row group IDs and sizes of groups ordered by indicator."""
        group_keys = indicator_ids * len(batch) + encode_column(column)
        return np.unique(
            group_keys, return_index=True, return_inverse=True, return_counts=True
        )[1:]

    indicator_ids = encode_column("indicator")
    values = batch["value"].to_numpy()
    country_first_row, country_ids, country_counts = group_within_indicator("country")
    year_first_row, year_ids, year_counts = group_within_indicator("year")

    year_effects = np.zeros(len(year_counts))
    for _ in range(sweeps):
        country_effects = (
            np.bincount(country_ids, values - year_effects[year_ids]) / country_counts
        )
        year_effects = (
            np.bincount(year_ids, values - country_effects[country_ids]) / year_counts
        )

    # In the flattened grid, each country has a contiguous block of all its indicator's years:
    # cell index = country offset + year ID.
    n_years = np.bincount(indicator_ids[year_first_row])
    block_sizes = n_years[indicator_ids[country_first_row]]
    offsets = block_sizes.cumsum() - n_years.cumsum()[indicator_ids[country_first_row]]
    cell_country_ids = np.repeat(np.arange(len(country_effects)), block_sizes)
    cell_year_ids = np.arange(len(cell_country_ids)) - offsets[cell_country_ids]
    cell_values = np.full(len(cell_country_ids), np.nan)
    cell_values[offsets[country_ids] + year_ids] = values
    return pa.record_batch(
        {
            "country": batch["country"].take(country_first_row[cell_country_ids]),
            "year": batch["year"].take(year_first_row[cell_year_ids]),
            "indicator": batch["indicator"].take(country_first_row[cell_country_ids]),
            "value": pa.array(cell_values, mask=np.isnan(cell_values)),
            "fitted": country_effects[cell_country_ids] + year_effects[cell_year_ids],
        }
    )
