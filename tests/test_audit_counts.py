"""Test that audit row counts are exact and need no extra scan. All responses are synthetic."""

import pytest

from annuary.model import PAYLOADS_SCHEMA, STAGING_SCHEMA
from annuary.operators.tally import RowCounter
from annuary.plans.refresh import refresh
from annuary.sources.extract import extract, extract_with_count
from annuary.storage.scratch import ScratchSpace
from annuary.storage.warehouse import Warehouse
from tests.bodies import make_cube_body, make_payload
from tests.support import assert_rows, make_df, utc

OLD, NOW = utc(2024, 1, 1), utc(2025, 7, 1)


def cube(*values):
    years = [str(2000 + n) for n in range(len(values))]
    observations = {f"0:{n}": [value] for n, value in enumerate(values)}
    return make_cube_body(observations, ("REF_AREA", ["ESP"]), ("TIME_PERIOD", years))


def long_mart_counts(warehouse):
    return (
        warehouse.audit.read()
        .filter("step = 'integration_long'")
        .select("rows_in", "rows_out")
    )


@pytest.mark.parametrize(("year_floor", "counts"), [(1990, (5, 3)), (2030, (5, 0))])
def test_audit_counts_duplicate_null_key_and_pre_cutoff_rows(
    spark, countries, folder, year_floor, counts
):
    keys = [
        ("A", 2019),
        ("A", 2019),
        (None, 2019),
        ("A", 1980),
        ("B", 2019),
        ("B", 2019),
    ]
    rows = [(*key, "x", 1.0, OLD) for key in keys]
    warehouse = Warehouse(spark, folder.path)
    warehouse.staging["who"].replace(make_df(spark, rows, STAGING_SCHEMA))
    warehouse.staging["who"].upsert(make_df(spark, rows[-1:], STAGING_SCHEMA))
    refresh(
        warehouse,
        make_df(spark, [], PAYLOADS_SCHEMA),
        countries,
        load_time=NOW,
        year_floor=year_floor,
    )
    assert_rows(long_mart_counts(warehouse), [counts])


def test_row_counter_returns_none_when_rows_are_recomputed(spark, folder):
    one_pass_counter = RowCounter()
    two_pass_counter = RowCounter()
    df = spark.range(100, numPartitions=4)
    one_pass_counter.watch(df).repartition(2, "id").write.parquet(
        (folder / "once").path
    )
    # Range partitioning takes an extra pass to compute the partition boundaries.
    two_pass_counter.watch(df).repartitionByRange(2, "id").write.parquet(
        (folder / "twice").path
    )
    assert (one_pass_counter.total(), two_pass_counter.total()) == (100, None)


def test_extract_counts_only_retained_cells_of_selected_cubes(spark, countries):
    selected = make_payload("expenditure", "x", cube(1, "NaN", None), 2)
    used = [
        selected,
        selected,
        *(make_payload("tax_rate", "y", cube(1, 2, 3), n) for n in (1, 2)),
    ]
    unused = [
        make_payload("expenditure", "x", cube(1, 2, 3, "junk")),
        make_payload("expenditure", "x", cube(1), None),
        make_payload("expenditure", None, cube(1)),
        make_payload("tax_rate", "y", cube(1), None),
        make_payload("body_weight", "z", cube(1), status=500),
    ]
    lower_priority = make_payload("expenditure", "x", cube(1), 3)
    for responses, expected in (
        ([*used, *unused, lower_priority], 8),
        (unused, 0),
        ([], 0),
    ):
        with ScratchSpace(spark) as scratch:
            payloads = make_df(spark, responses, PAYLOADS_SCHEMA)
            df, count = extract_with_count("sdmx", payloads, countries, scratch)
            assert count == df.count() == expected
