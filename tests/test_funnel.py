"""Test the ingestion funnel's exact distinct counts, which avoid storing an entry per ID or key."""

from annuary.model import WORLDBANK_ROWS_SCHEMA
from annuary.quality.feeds import compute_ingestion_funnel
from annuary.quality.queries import transform_funnel
from tests.bodies import COUNTRIES
from tests.support import assert_rows, write_tables
from tests.test_worked_examples import FEB, JAN, sdmx_row


def test_counts_are_exact_for_sparse_negative_and_null_values(spark, tmp_path):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**38, 2**63 - 1]
    years = [
        1990,
        2015,
        2016,
        2022,
        2047,
        2048,
        2054,
        2111,
        2112,
        9999,
        2**30,
        2**31 - 1,
    ]
    null_value_rows = [
        sdmx_row(year=str(year), value=None, row_id=n)
        for n, year in zip(ids, years, strict=True)
    ]
    populated_rows = [sdmx_row(year=year, row_id=None) for year in ("1990", "2047")]
    rows = [
        *null_value_rows,
        *null_value_rows,
        *populated_rows,
        sdmx_row(batch=FEB, row_id=None),
    ]
    assert_rows(
        transform_funnel(
            spark, write_tables(tmp_path, countries=COUNTRIES, sdmx_rows=rows)
        ),
        [("sdmx", JAN, 26, 14, 0, 26, 12, 10), ("sdmx", FEB, 1, 1, 0, 1, 1, 0)],
    )
