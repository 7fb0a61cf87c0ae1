"""Read SDMX-JSON cubes of any layout.

Each observation key is a list of indexes, such as ``"2:0:5"``. The n-th index selects a code from
the n-th dimension. Dimension order and code lists are specific to each payload, so they are
resolved per row and never shared between payloads. Only the first data set and structure are read.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    col,
    concat,
    get,
    inline,
    lit,
    map_entries,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from annuary.functions.parsing import parse_integer, parse_number
from annuary.model import CUBE_FEEDS
from annuary.sources.payloads import decode_latest_payloads, parse_bodies

AREA_DIMENSION = "REF_AREA"
TIME_DIMENSION = "TIME_PERIOD"

# Codes that identify a feed's label dimension, mapped to their label names.
BODY_WEIGHT_LABELS = {"MSRD": "measured", "SR": "self_reported"}
TAX_RATE_LABELS = {"AW67": "aw67", "_Z": "total"}

_CUBE_SCHEMA = """struct<data: struct<
    dataSets: array<struct<observations: map<string, array<string>>>>,
    structures: array<struct<dimensions: struct<
        observation: array<struct<id: string, values: array<struct<id: string>>>>>>>>>"""


def read_cubes(payloads: DataFrame) -> DataFrame:
    """Parse the latest payload of each cube request and resolve its dimensions.

    Adds ``broken``, ``observations``, ``dimensions`` (each with ``position``, ``id`` and
    ``codes``), and the ``area``, ``time`` and ``label`` dimensions, which are null if absent.
    """

    def build_dimension_struct(dimension: Column, position: Column) -> Column:
        return struct(
            position.alias("position"),
            dimension["id"].alias("id"),
            dimension["values"]["id"].alias("codes"),
        )

    raw_dimensions = get("content.data.structures", 0)["dimensions"]["observation"]
    cube_columns = {
        "observations": get("content.data.dataSets", 0)["observations"],
        "dimensions": transform(raw_dimensions, build_dimension_struct),
    }
    parsed_df = decode_latest_payloads(
        payloads.filter(col("feed").isin(*CUBE_FEEDS)),
        lambda df: parse_bodies(df, _CUBE_SCHEMA)
        .withColumns(cube_columns)
        .drop("content"),
    )
    return parsed_df.withColumns(
        {
            "area": _last_element(
                F.filter(
                    "dimensions", lambda dimension: dimension["id"] == AREA_DIMENSION
                )
            ),
            "time": _last_element(
                F.filter(
                    "dimensions", lambda dimension: dimension["id"] == TIME_DIMENSION
                )
            ),
            "label": _find_label_dimension(),
        }
    )


def transform_observations(func: Callable[[Column, Column, Column], Column]) -> Column:
    """Apply ``func`` to each observation's key, indexes and raw value, returning an array."""

    def unpack(entry: Column) -> Column:
        return struct(
            entry["key"].alias("name"),
            split(entry["key"], ":").alias("indexes"),
            get(entry["value"], 0).alias("text"),
        )

    unpacked = transform(map_entries("observations"), unpack)
    return transform(
        unpacked, lambda obs: func(obs["name"], obs["indexes"], obs["text"])
    )


def get_dimension_index(dimension: Column, indexes: Column) -> Column:
    """Return an observation's index for the dimension, or null if absent or not an integer."""
    return parse_integer(get(indexes, dimension["position"]))


def get_dimension_code(dimension: Column, index: Column) -> Column:
    """Return the dimension's code at ``index``, or null if it is negative or out of bounds."""
    return get(dimension["codes"], index)


def describe_layouts(cubes: DataFrame) -> DataFrame:
    """Return the dimension order and area, time and label positions per cube with dimensions."""
    n_dimensions = array_size("dimensions")
    roles = ("area", "time", "label")
    return cubes.filter(n_dimensions > 0).select(
        "payload_id",
        "feed",
        n_dimensions.alias("n_dimensions"),
        array_join("dimensions.id", ":", null_replacement="").alias("layout"),
        *(col(f"{role}.position").alias(f"{role}_position") for role in roles),
    )


def flatten(cubes: DataFrame) -> DataFrame:
    """Return one row per observation, unfiltered, with its codes formatted as ``id=code;...``.

    Codes are resolved before exploding the cube to avoid copying the code lists to every row.
    """

    def resolve_observation(
        obs_key: Column, indexes: Column, raw_value: Column
    ) -> Column:
        def get_code(dimension: Column) -> Column:
            return get_dimension_code(
                dimension, get_dimension_index(dimension, indexes)
            )

        def format_code_pair(dimension: Column) -> Column:
            return array_join(
                F.array(dimension["id"], get_code(dimension)), "=", null_replacement=""
            )

        return struct(
            obs_key.alias("obs_key"),
            get_code(col("area")).alias("area"),
            get_code(col("time")).alias("time_period"),
            array_join(transform("dimensions", format_code_pair), ";").alias("codes"),
            raw_value.alias("value"),
        )

    return (
        cubes.filter(array_size("dimensions") > 0)
        .select("payload_id", inline(transform_observations(resolve_observation)))
        .withColumn("value", parse_number(col("value")))
    )


def _find_label_dimension() -> Column:
    """Find the dimension that splits a cube into indicators, matching on codes as its id varies."""
    weight_codes = lit(list(BODY_WEIGHT_LABELS))
    tax_codes = lit(list(TAX_RATE_LABELS))

    def is_measurement_method(dimension: Column) -> Column:
        is_area_or_time = (
            dimension["id"].isin(AREA_DIMENSION, TIME_DIMENSION).eqNullSafe(True)
        )
        return arrays_overlap(dimension["codes"], weight_codes) & ~is_area_or_time

    def has_all_tax_codes(dimension: Column) -> Column:
        return array_size(array_except(tax_codes, dimension["codes"])) == 0

    def has_any_tax_code(dimension: Column) -> Column:
        return arrays_overlap(dimension["codes"], tax_codes)

    ranked_tax_dimensions = concat(
        F.filter("dimensions", has_all_tax_codes),
        F.filter("dimensions", has_any_tax_code),
    )
    feed = col("feed")
    return when(
        feed == "body_weight",
        _last_element(F.filter("dimensions", is_measurement_method)),
    ).when(feed == "tax_rate", get(ranked_tax_dimensions, 0))


def _last_element(array: Column) -> Column:
    return try_element_at(array, lit(-1))
