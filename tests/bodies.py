"""Builders for synthetic provider responses used in tests."""

import json
from collections.abc import Mapping, Sequence
from itertools import count

from tests.support import utc

COUNTRIES = [("ESP", "Spain", "South"), ("TUR", "Türkiye", None)]

_payload_ids = count(1)


def make_payload(
    feed: str,
    indicator: str,
    body: str | None,
    request_no: int = 1,
    *,
    status: int | None = 200,
    day: int = 1,
) -> tuple:
    """Build a payload row with an auto-incrementing ID."""
    return (
        next(_payload_ids),
        feed,
        indicator,
        request_no,
        utc(2025, 6, day),
        status,
        body,
    )


def make_who_body(*records: object) -> str:
    """Build a WHO response body. Each record is an (area, year, value) tuple or any JSON value."""
    return json.dumps(
        {"value": _tuples_to_dicts(records, ("SpatialDim", "TimeDim", "NumericValue"))}
    )


def make_page_body(pages: object, *records: object) -> str:
    return json.dumps(
        [
            {"pages": pages},
            _tuples_to_dicts(records, ("countryiso3code", "date", "value")),
        ]
    )


def make_cube_body(
    observations: Mapping[str, object], *dimensions: tuple[str, Sequence]
) -> str:
    dimension_specs = [
        {"id": name, "values": [{"id": c} for c in codes]} for name, codes in dimensions
    ]
    content = {
        "dataSets": [{"observations": observations}, {"observations": {"0:0:0": [-1]}}],
        "structures": [{"dimensions": {"observation": dimension_specs}}],
    }
    return json.dumps({"data": content})


def _tuples_to_dicts(records: Sequence[object], fields: Sequence[str]) -> list[object]:
    return [
        dict(zip(fields, record)) if isinstance(record, tuple) else record
        for record in records
    ]
