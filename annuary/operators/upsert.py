"""Upsert changes into stored rows. Both inputs must have unique, non-null keys.

An update overwrites the whole stored row, even with nulls, and rows are never deleted. The
implementations produce the same result and differ only in cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from annuary.operators.joins import SizeEstimate, broadcast_if_small


def merge(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert with a full outer join, for changes that are large or expensive to compute.

    Evaluates ``changes`` once and reuses its partitioning by key.
    """
    non_key_cols = [name for name in stored.columns if name not in key]
    change = F.col("_change")
    joined = stored.join(
        changes.select(*key, struct(non_key_cols).alias("_change")), list(key), "full"
    )
    merged_cols = {
        name: when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in non_key_cols
    }
    return joined.withColumns(merged_cols).select(stored.columns)


def overlay(
    stored: DataFrame, changes: DataFrame, key: Sequence[str], size: SizeEstimate
) -> DataFrame:
    """Upsert with an anti join and a union, for changes of a known size.

    Avoids shuffling ``stored`` when the changed keys are small enough to broadcast.
    """
    changed_keys = broadcast_if_small(changes.select(*key), size)
    return (
        stored.join(changed_keys, list(key), "left_anti")
        .unionByName(changes)
        .select(stored.columns)
    )


def build_upsert_sql(
    stored: str,
    changes: Sequence[str],
    columns: Sequence[str],
    key: Sequence[str],
    size: SizeEstimate,
) -> str:
    """Build the SQL for a view that upserts the ``changes`` queries into the ``stored`` query.

    If several queries change the same key, the last one takes precedence.
    """
    columns_sql, keys_sql = (
        ", ".join(f"`{name}`" for name in names) for names in (columns, key)
    )
    change_queries = (
        f"SELECT {columns_sql}, {i} AS _number FROM ({query})"
        for i, query in enumerate(changes)
    )
    latest_exprs = (
        f"`{col}`" if col in key else f"max_by(`{col}`, _number) AS `{col}`"
        for col in columns
    )
    return f"""
        WITH changes AS ({" UNION ALL ".join(change_queries)})
        SELECT /*+ {size.join_hint}(changes) */ {columns_sql}
        FROM ({stored}) LEFT ANTI JOIN changes USING ({keys_sql})
        UNION ALL
        SELECT {", ".join(latest_exprs)} FROM changes GROUP BY {keys_sql}
    """
