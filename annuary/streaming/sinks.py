"""Idempotent streaming sinks for keyed tables: a restart neither loses nor duplicates rows."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from annuary.model import DOUBLE, LONG, build_schema
from annuary.operators.joins import broadcast_if_small, build_range_filter
from annuary.session import settings
from annuary.storage.filesystem import Location
from annuary.storage.scratch import ScratchSpace
from annuary.storage.table import KeyedTable

# State stored for each running mean, so that late rows can be merged into it.
_TOTALS_FIELDS = {"value_sum": DOUBLE, "value_count": LONG}


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and then stop, as a scheduled job would."""
    writer.trigger(availableNow=True).start().awaitTermination()


def limit_state_partitions(
    spark: SparkSession, partitions: int = 4
) -> AbstractContextManager[None]:
    """Limit the shuffle partitions of streams started in this context.

    Use this for streams whose state stays small regardless of input size. A stream's partition
    count is fixed at its first start, and every batch commits one state store per partition. With
    the thousands typical on a cluster, that overhead would far exceed the processing cost.
    """
    return settings(spark, {"spark.sql.shuffle.partitions": partitions})


def for_each_batch(
    stream: DataFrame, checkpoint: str, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows and ID to the handler."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(batch_handler)


def upsert_changes(
    stream: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation. Replaying a batch is idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(table.folder.spark) as scratch:
            batch_df, n_rows = scratch.save_counted(batch_df)
            table.upsert(batch_df, n_rows=n_rows)

    return for_each_batch(stream, checkpoint, upsert_batch)


def upsert_running_means(
    stream: DataFrame,
    derived_columns: Mapping[str, Column],
    table: KeyedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Upsert, for each key, the mean ``value`` of all rows with its highest ``precedence``.

    ``derived_columns`` computes the table's remaining columns from that precedence. Rows may arrive
    out of order or arbitrarily late, and they overwrite values stored before the stream started.

    No watermark can expire this state, so the sums and counts are stored in a sorted table under
    the checkpoint, isolated from other writers of the target. Each batch reads only the key ranges
    it overlaps. Accumulation is not idempotent, so the state is committed last, tagged with the
    batch ID: a replayed batch is either skipped as already committed or starts from the same state.
    """
    spark, key = table.folder.spark, table.key
    precedence_field = stream.schema.toNullable()["precedence"]
    schema = build_schema(
        *(table.schema[name] for name in key), precedence_field, **_TOTALS_FIELDS
    )
    state = KeyedTable(Location(spark, checkpoint) / "totals", schema, key)
    output_columns = {
        **derived_columns,
        "value": try_divide("value_sum", "value_count"),
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_tag = state.last_tag()
        if last_tag == str(batch_id):
            return
        with ScratchSpace(spark) as scratch:
            totals, size = scratch.save_sized(
                _aggregate_highest_precedence(batch_df, key)
            )
            if last_tag is not None:
                pruned_df = state.read().filter(build_range_filter(totals, key[0]))
                # Same columns as the batch totals and a subset of their keys, so `size` bounds it.
                stored_totals = pruned_df.join(
                    broadcast_if_small(totals, size), key, "left_semi"
                )
                totals = _merge_with_stored_totals(
                    totals, broadcast_if_small(stored_totals, size), key
                )
                totals, size = scratch.save_sized(totals)
            table.upsert(totals.withColumns(output_columns), n_rows=size.rows)
            state.upsert(totals, str(batch_id), size.rows)

    return for_each_batch(
        stream.select(*table.key, "precedence", "value"), checkpoint, merge_batch
    )


def _aggregate_highest_precedence(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's highest precedence and the sum and count of values at that precedence."""
    return (
        df.groupBy(*key, "precedence")
        .agg(
            zeroifnull(F.sum("value")).alias("value_sum"),
            count("value").alias("value_count"),
        )
        .groupBy(*key)
        .agg(
            *(max_by(name, "precedence").alias(name) for name in _TOTALS_FIELDS),
            F.max("precedence").alias("precedence"),
        )
    )


def _merge_with_stored_totals(
    totals: DataFrame, stored_totals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop batch totals below the stored precedence, and add stored totals of equal precedence."""
    old_df = stored_totals.select(
        *key, struct("precedence", *_TOTALS_FIELDS).alias("old")
    )
    old = col("old")
    precedence = col("precedence")
    same_precedence = old["precedence"] == precedence
    return (
        totals.join(old_df, list(key), "left")
        .filter(old["precedence"].isNull() | (old["precedence"] <= precedence))
        .withColumns(
            {
                n: col(n) + when(same_precedence, old[n]).otherwise(0)
                for n in _TOTALS_FIELDS
            }
        )
    )
