"""Streaming jobs. Each returns a writer to start with a trigger or pass to ``run_available_now``.

Input may arrive in any order and be split across any batches. Late data is always accepted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType

from annuary.model import (
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    REQUEST_KEY,
    STRING,
    YEAR_FLOOR,
    build_schema,
)
from annuary.operators.batches import precedence, source_and_batch
from annuary.operators.joins import broadcast_if_small, build_range_filter
from annuary.operators.normalize import typed_columns
from annuary.operators.reshape import HEADLINE_COLUMNS, join_country_codes
from annuary.quality.runs import summarize_steps_by_day
from annuary.sources import flat, who, worldbank
from annuary.sources.payloads import keep_latest_payloads, parse_envelopes
from annuary.storage.filesystem import Location
from annuary.storage.scratch import ScratchSpace
from annuary.storage.table import KeyedTable
from annuary.streaming.sinks import for_each_batch, upsert_changes, upsert_running_means

_PAGES_SCHEMA = build_schema(
    feed=STRING,
    indicator=STRING,
    request_no=INT,
    payload_id=LONG,
    fetched_at=TIMESTAMP,
    broken=BooleanType(),
    n_records=LONG,
    pages=DOUBLE,
)
_DOWNLOAD_STATES_SCHEMA = build_schema(
    indicator=STRING, state=STRING, stop_page=INT, n_records=LONG
)
_DAILY_RUNS_SCHEMA = build_schema(
    run_day=DateType(),
    step=STRING,
    n_started=LONG,
    n_error=LONG,
    n_unfinished=LONG,
    rows_out=LONG,
)


def load_who_responses(
    payloads: DataFrame,
    countries: DataFrame,
    staging: KeyedTable,
    checkpoint: str,
    year_floor: int = YEAR_FLOOR,
) -> DataStreamWriter:
    """Upsert each key's mean value from the latest valid WHO response containing that key.

    A duplicate response repeats all of its records, so it does not change any mean.
    """
    records = who.observations(who.decode(payloads), countries)
    precedence_col = struct("fetched_at", "payload_id")
    typed_df = records.withColumns(
        {**typed_columns(records), "precedence": precedence_col}
    )
    derived_columns = {"load_ts": col("precedence.fetched_at")}
    return upsert_running_means(
        typed_df.filter(typed_df.year >= year_floor),
        derived_columns,
        staging,
        checkpoint,
    )


def load_flat_feeds(
    feeds: Mapping[str, DataFrame],
    countries: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    year_floor: int = YEAR_FLOOR,
) -> DataStreamWriter:
    """Upsert each key's mean value from the latest batch of its highest-priority source.

    Pass one feed to maintain its staging table, or all feeds to maintain the long mart.
    """
    precedence_col = precedence(col("source"), col("batch_ts"))
    valid_df = flat.get_valid_rows(feeds, countries, year_floor).withColumn(
        "precedence", precedence_col
    )
    source, batch_ts = source_and_batch(col("precedence"))
    return upsert_running_means(
        valid_df, {"source": source, "load_ts": batch_ts}, table, checkpoint
    )


def maintain_wide_mart(
    facts: DataFrame,
    dimension: DataFrame,
    wide_mart: KeyedTable,
    checkpoint: str,
    columns: Mapping[str, str] = HEADLINE_COLUMNS,
) -> DataStreamWriter:
    """Pivot incoming facts into the wide mart, keeping each cell's latest value by ``load_ts``.

    The state is one row per country-year, regardless of the number of indicators.
    """
    indicator = col("indicator")
    load_ts = col("load_ts")
    pivot_exprs = [
        max_by("value", when(indicator == name, load_ts)).alias(column)
        for column, name in columns.items()
    ]
    wide_df = join_country_codes(
        facts.groupBy("country", "year").agg(*pivot_exprs), dimension
    )
    return upsert_changes(wide_df, wide_mart, checkpoint)


def daily_runs_table(folder: Location) -> KeyedTable:
    """Return the target table for :func:`monitor_runs`."""
    return KeyedTable(folder, _DAILY_RUNS_SCHEMA, ["run_day", "step"])


def monitor_runs(
    run_log: DataFrame, summary: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Count audited steps by UTC day. The state is one row per day and step."""
    return upsert_changes(summarize_steps_by_day(run_log), summary, checkpoint)


def download_states_table(folder: Location) -> KeyedTable:
    """Return the target table for :func:`track_downloads`."""
    return KeyedTable(folder, _DOWNLOAD_STATES_SCHEMA, ["indicator"])


def track_downloads(
    payloads: DataFrame, states: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Track whether each World Bank indicator's download is complete, failed or pending.

    The latest envelope of each page is stored alongside the states table. States are recomputed
    only for indicators that receive a page.
    """
    pages = KeyedTable(
        states.folder / "pages", _PAGES_SCHEMA, ["indicator", "request_no"]
    )

    def update_states(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(states.folder.spark) as scratch:
            incoming_df, size = scratch.save_sized(keep_latest_payloads(batch_df))
            lookup_df = broadcast_if_small(incoming_df, size)
            latest_df = incoming_df
            if pages.exists():
                pruned_df = pages.read().filter(
                    build_range_filter(incoming_df, "indicator")
                )
                existing_df = pruned_df.join(lookup_df, "indicator", "left_semi")
                latest_df = scratch.save(
                    keep_latest_payloads(incoming_df.unionByName(existing_df))
                )
            pages.upsert(
                latest_df.join(lookup_df, REQUEST_KEY, "left_semi"), n_rows=size.rows
            )
            states_df, n_states = scratch.save_counted(
                worldbank.compute_download_states(latest_df)
            )
            states.upsert(states_df, n_rows=n_states)

    envelopes = parse_envelopes(payloads.filter("feed = 'worldbank'")).select(
        _PAGES_SCHEMA.names
    )
    return for_each_batch(envelopes, checkpoint, update_states)


def append_deduplicated(
    stream: DataFrame, key: str, table: Location, checkpoint: str
) -> DataStreamWriter:
    """Deduplicate a stream by key and append rows with new keys to a Parquet folder.

    Keys are checked against the target table, so duplicates are dropped however late they arrive,
    there is no unbounded state store, and a replayed batch appends only missing rows. Files are
    sorted by key, and each batch reads only the key ranges it overlaps.
    """

    def append_new_rows(batch_df: DataFrame, _: int) -> None:
        existing_keys = (
            table.spark.read.schema(stream.schema).parquet(table.path).select(key)
        )
        new_df = batch_df.dropDuplicates([key])
        with ScratchSpace(table.spark) as scratch:
            if not existing_keys.isEmpty():
                batch_keys, size = scratch.save_sized(new_df.select(key))
                candidate_keys = existing_keys.filter(
                    build_range_filter(batch_keys, key)
                )
                duplicate_keys = candidate_keys.join(
                    broadcast_if_small(batch_keys, size), key, "left_semi"
                )
                new_df = new_df.join(
                    broadcast_if_small(duplicate_keys, size), key, "left_anti"
                )
            sorted_df = new_df.select(stream.columns).sortWithinPartitions(key)
            sorted_df.write.parquet(table.path, mode="append")

    table.make_folder()
    return for_each_batch(stream, checkpoint, append_new_rows)
