"""Predefined trial runs that stream all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from annuary.model import SDMX_ROWS_SCHEMA, SOURCES
from annuary.plans.working_copy import create_working_copy
from annuary.sources.inputs import InputReader
from annuary.storage.scratch import create_scratch_folder
from annuary.streaming import jobs
from annuary.streaming.sinks import run_available_now, limit_state_partitions


def stream_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of WHO responses into an initially empty staging table."""
    inputs = InputReader(spark, data_dir)
    staging = create_working_copy(inputs).staging["who"]
    payloads = inputs.stream("payloads")
    countries = inputs.table("countries")
    run_available_now(
        jobs.load_who_responses(payloads, countries, staging, _checkpoint(spark))
    )
    return staging.read()


def stream_page_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which World Bank downloads are complete as their pages arrive."""
    states = jobs.download_states_table(create_scratch_folder(spark, "downloads"))
    payloads = InputReader(spark, data_dir).stream("payloads")
    run_available_now(jobs.track_downloads(payloads, states, _checkpoint(spark)))
    return states.read()


def stream_staging_upsert(
    spark: SparkSession, data_dir: str, source: str = "who"
) -> DataFrame:
    """Upsert a source's stream of flat rows into a working copy of its staging table."""
    inputs = InputReader(spark, data_dir)
    staging = create_working_copy(inputs, f"staging_{source}").staging[source]
    feed = {source: inputs.stream(f"{source}_rows")}
    run_available_now(
        jobs.load_flat_feeds(
            feed, inputs.table("countries"), staging, _checkpoint(spark)
        )
    )
    return staging.read()


def stream_long_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long mart from three streams, applying source priority as rows arrive."""
    inputs = InputReader(spark, data_dir)
    mart = create_working_copy(inputs).long_mart
    feeds = {source: inputs.stream(f"{source}_rows") for source in SOURCES}
    run_available_now(
        jobs.load_flat_feeds(feeds, inputs.table("countries"), mart, _checkpoint(spark))
    )
    return mart.read()


def stream_wide_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally pivot a stream of long mart rows into the wide mart."""
    inputs = InputReader(spark, data_dir)
    wide_mart = create_working_copy(inputs).wide_mart
    facts = inputs.stream("mart_long")
    dimension = inputs.table("dim_country")
    with limit_state_partitions(spark):
        run_available_now(
            jobs.maintain_wide_mart(facts, dimension, wide_mart, _checkpoint(spark))
        )
    return wide_mart.read()


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flat SDMX feed, deduplicating by ``row_id``."""
    landing_folder = create_scratch_folder(spark, "landing")
    stream = InputReader(spark, data_dir).stream("sdmx_rows")
    run_available_now(
        jobs.append_deduplicated(stream, "row_id", landing_folder, _checkpoint(spark))
    )
    return spark.read.schema(SDMX_ROWS_SCHEMA).parquet(landing_folder.path)


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and maintain daily counts of steps and their output rows."""
    summary = jobs.daily_runs_table(create_scratch_folder(spark, "runs"))
    run_log = InputReader(spark, data_dir).stream("run_log")
    with limit_state_partitions(spark):
        run_available_now(jobs.monitor_runs(run_log, summary, _checkpoint(spark)))
    return summary.read()


def _checkpoint(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path
