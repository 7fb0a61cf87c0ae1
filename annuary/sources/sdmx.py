"""Extract observations from expenditure, body-weight and tax-rate cubes.

Cubes are all-or-nothing: a single quarterly period or unparseable value among the rows that would
be kept means the cube isn't the expected dataset. An expenditure indicator has several candidate
cubes, and only the first that yields rows is used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    inline_outer,
    length,
    lit,
    lower,
    map_from_arrays,
    min_by,
    size,
    struct,
    transform,
    when,
)

from annuary.functions.parsing import parse_integer, parse_number
from annuary.model import LINEAGE_COLUMNS, REQUEST_KEY
from annuary.operators.joins import join_salted
from annuary.sources.areas import build_area_lookup
from annuary.sources.cubes import (
    BODY_WEIGHT_LABELS,
    TAX_RATE_LABELS,
    get_dimension_code,
    transform_observations,
    get_dimension_index,
    read_cubes,
)
from annuary.storage.scratch import ScratchSpace


def decode_cells(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Decode the latest cubes into one row per observation, or a single row for a cube with none.

    ``kept`` flags cells with a listed country, a period and a non-null raw value. ``faulty`` flags
    cells that invalidate their cube, and ``unplaceable`` flags cubes whose observations lack an
    area or time dimension. The functions below read the cells twice, so materialize them first.
    """
    feed = col("feed")
    is_kept = col("kept")
    raw_value = col("text")
    iso3_lookup = build_area_lookup(countries).filter(length("area") == 3)
    # The provider encodes missing values as the string "NaN", which becomes null and isn't an error.
    is_unparseable = col("year").isNull() | (
        col("value").isNull() & (raw_value != "NaN")
    )
    return (
        _resolve_indexes(read_cubes(payloads))
        .join(iso3_lookup, "area", "left")
        .withColumns(
            {
                "kept": col("placed")
                & col("country").isNotNull()
                & raw_value.isNotNull(),
                "year": parse_integer(col("period")),
                "value": parse_number(raw_value),
            }
        )
        .select(
            *REQUEST_KEY,
            *LINEAGE_COLUMNS,
            "broken",
            "unplaceable",
            "kept",
            (
                (is_kept & is_unparseable) | ((feed == "expenditure") & col("garbled"))
            ).alias("faulty"),
            "country",
            "year",
            _indicator_suffix(feed, col("label")).alias("suffix"),
            "value",
        )
    )


def classify_cubes(decoded_cells: DataFrame) -> DataFrame:
    """Classify each cube as ``broken``, ``failed``, ``empty`` or ``usable``, with ``n_kept``."""
    n_kept = count_if("kept")
    verdict = (
        when(col("broken"), "broken")
        .when(bool_or("faulty"), "failed")
        .when(n_kept == 0, "empty")
        .otherwise("usable")
    )
    return decoded_cells.groupBy(
        *REQUEST_KEY, "payload_id", "broken", "unplaceable"
    ).agg(verdict.alias("verdict"), n_kept.alias("n_kept"))


def extract_observations(
    decoded_cells: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the ``kept`` cells of the selected cubes and their count, summed from ``n_kept``.

    ``suffix`` completes the name of an indicator that is split by label.
    """
    usable_cubes = classify_cubes(decoded_cells).filter("verdict = 'usable'")
    # An indicator's expenditure candidates share one group; every other cube is its own group.
    candidate_group = when(col("feed") != "expenditure", col("request_no"))
    selected_cubes = usable_cubes.groupBy(
        "feed", "indicator", candidate_group.alias("contest")
    ).agg(
        F.min("request_no").alias("request_no"),
        min_by("n_kept", "request_no").alias("n_kept"),
    )
    metrics = Observation()
    # A null join key matches no cells, so exclude those requests from the row count too.
    selected_cubes = selected_cubes.dropna(subset=REQUEST_KEY).observe(
        metrics, F.sum("n_kept").alias("rows")
    )
    selected_keys = scratch.lookup(selected_cubes.select(REQUEST_KEY))
    observations_df = decoded_cells.filter("kept").join(
        selected_keys, REQUEST_KEY, "left_semi"
    )
    return observations_df, metrics.get["rows"] or 0


def summarize_cube_outcomes(decoded_cells: DataFrame) -> DataFrame:
    """Return each cube's outcome: ``broken``, ``empty``, ``failed``, ``chosen`` or ``unused``.

    ``n_rows`` is the number of rows a chosen cube produces, or an unused one would have produced.
    """
    classified_cubes = classify_cubes(decoded_cells)
    is_usable = col("verdict") == "usable"
    first_usable = classified_cubes.groupBy("feed", "indicator").agg(
        F.min(when(is_usable, col("request_no"))).alias("first_usable")
    )
    is_unused = (col("feed") == "expenditure") & (
        col("request_no") > col("first_usable")
    )
    outcome = (
        when(~is_usable, col("verdict")).when(is_unused, "unused").otherwise("chosen")
    )
    return join_salted(
        classified_cubes, first_usable, ["feed", "indicator"], "request_no"
    ).select(
        *REQUEST_KEY,
        "payload_id",
        outcome.alias("outcome"),
        when(is_usable, col("n_kept")).otherwise(0).alias("n_rows"),
    )


def _resolve_indexes(cubes: DataFrame) -> DataFrame:
    """Resolve each observation's area, period and label before exploding the cube into rows.

    ``garbled`` means that its area or time index isn't an integer. ``placed`` means that it has
    a period and, in a body-weight cube with a label dimension, an integer label index.
    """
    area = col("area")
    time = col("time")
    label = col("label")
    dimensions = {"area_at": area, "time_at": time, "label_at": label}

    def extract_indexes(_: Column, indexes: Column, raw_value: Column) -> Column:
        index_columns = (
            get_dimension_index(dimension, indexes).alias(name)
            for name, dimension in dimensions.items()
        )
        return struct(*index_columns, raw_value.alias("text"))

    def resolve_codes(cell: Column) -> Column:
        area_index, time_index, label_index = (cell[name] for name in dimensions)
        is_missing_label = (
            label_index.isNull() & label.isNotNull() & (col("feed") == "body_weight")
        )
        has_period = time_index.between(0, array_size(time["codes"]) - 1).eqNullSafe(
            True
        )
        return struct(
            get_dimension_code(area, area_index).alias("area"),
            get_dimension_code(time, time_index).alias("period"),
            get_dimension_code(label, label_index).alias("label"),
            cell["text"].alias("text"),
            (area_index.isNull() | time_index.isNull()).alias("garbled"),
            (has_period & ~is_missing_label).alias("placed"),
        )

    has_area_and_time = area.isNotNull() & time.isNotNull()
    return cubes.select(
        *REQUEST_KEY,
        *LINEAGE_COLUMNS,
        "broken",
        (~has_area_and_time & (size("observations") > 0))
        .eqNullSafe(True)
        .alias("unplaceable"),
        when(
            has_area_and_time,
            transform(transform_observations(extract_indexes), resolve_codes),
        ).alias("cells"),
    ).select(
        *REQUEST_KEY, *LINEAGE_COLUMNS, "broken", "unplaceable", inline_outer("cells")
    )


def _indicator_suffix(feed: Column, label: Column) -> Column:
    def map_label(label_names: Mapping[str, str]) -> Column:
        return map_from_arrays(lit(list(label_names)), lit(list(label_names.values())))[
            label
        ]

    fallback_name = when(label != "", lower(label)).otherwise("unknown")
    suffix = when(
        feed == "body_weight", coalesce(map_label(BODY_WEIGHT_LABELS), fallback_name)
    ).when(feed == "tax_rate", coalesce(map_label(TAX_RATE_LABELS), lit("other")))
    return coalesce(concat(lit("_"), suffix), lit(""))
