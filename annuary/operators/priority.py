"""Resolve conflicts between sources that report the same key.

Only source priority matters: a null from a higher-priority source overrides a non-null value from
a lower-priority one. Integer ranks keep each selection to one hash aggregation with a map-side
combine.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_or,
    col,
    count,
    get,
    lit,
    min_by,
    struct,
    when,
)

from annuary.model import KEY, OBSERVATIONS_SCHEMA, SOURCE_PRIORITY, STORAGE_KEY
from annuary.operators.frames import union_all


def order_by_priority(
    sources: Iterable[str], priority: Sequence[str] = SOURCE_PRIORITY
) -> list[str]:
    """Return the sources in ``priority``, highest first, followed by any others sorted by name."""
    return [*priority, *sorted(set(sources) - set(priority))]


def source_to_rank(
    source: Column, source_order: Sequence[str] = SOURCE_PRIORITY
) -> Column:
    """Return a source's 1-based rank. ``source_order`` must include every source in the data."""
    return array_position(lit(list(source_order)), source)


def rank_to_source(
    rank: Column, source_order: Sequence[str] = SOURCE_PRIORITY
) -> Column:
    """Return the source with the given rank; the inverse of :func:`source_to_rank`."""
    return get(lit(list(source_order)), (rank - 1).cast("int"))


def deduplicate_by_priority(
    tables: Mapping[str, DataFrame], priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Return one row per key, with ``value`` and ``source`` from its highest-priority source."""
    source_order = order_by_priority(tables, priority)
    return (
        _union_with_rank(tables, source_order)
        .groupBy(STORAGE_KEY)
        .agg(min_by("value", "rank").alias("value"), F.min("rank").alias("rank"))
        .select(
            *KEY, "value", rank_to_source(col("rank"), source_order).alias("source")
        )
    )


def explain_priority(
    tables: Mapping[str, DataFrame], priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Return each key's top two sources and values, flagging nulls that mask a non-null value."""
    source_order = order_by_priority(tables, priority)
    rank, value = col("rank"), col("value")
    candidates = [
        struct(
            bool_or(rank == source_rank).alias("made"),
            lit(source).alias("source"),
            F.max(when(rank == source_rank, value)).alias("value"),
        )
        for source_rank, source in enumerate(source_order, 1)
        if source in tables
    ]
    selected = get("offers", 0)
    runner_up = get("offers", 1)
    return (
        _union_with_rank(tables, source_order)
        .groupBy(KEY)
        .agg(array(candidates).alias("offers"), count("value").alias("n_numbers"))
        .withColumn("offers", F.filter("offers", lambda candidate: candidate["made"]))
        .select(
            *KEY,
            selected["value"].alias("value"),
            selected["source"].alias("source"),
            array_size("offers").alias("n_sources"),
            runner_up["source"].alias("next_source"),
            runner_up["value"].alias("next_value"),
            (selected["value"].isNull() & (col("n_numbers") > 0)).alias("hides_number"),
        )
    )


def _union_with_rank(
    tables: Mapping[str, DataFrame], source_order: Sequence[str]
) -> DataFrame:
    return union_all(
        df.select(
            *OBSERVATIONS_SCHEMA.names,
            lit(source_order.index(source) + 1).alias("rank"),
        )
        for source, df in tables.items()
    )
