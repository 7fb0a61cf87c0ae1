"""Predefined data quality reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from annuary.model import FACT_TABLES, SOURCES
from annuary.operators.frames import union_tagged
from annuary.operators.priority import explain_priority
from annuary.plans.working_copy import STORED_TABLES, create_working_copy
from annuary.quality import constraints, feeds, fields, lineage, panels, runs
from annuary.sources import flat
from annuary.sources.extract import extract_with_lineage
from annuary.sources.inputs import InputReader
from annuary.storage.scratch import create_scratch_folder


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in provider records and how often each is null or numeric."""
    return fields.profile_fields(InputReader(spark, data_dir).table("payloads"))


def mart_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each newly extracted value to its contributing and overridden responses."""
    read_table = InputReader(spark, data_dir).table
    return lineage.build_lineage(
        extract_with_lineage(read_table("payloads"), read_table("countries"))
    )


def country_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the feeds' area codes against the country list and count the rows per code."""
    inputs = InputReader(spark, data_dir)
    coded_feeds = {
        source: inputs.table(f"{source}_rows") for source in flat.CODED_SOURCES
    }
    return feeds.classify_area_codes(coded_feeds, inputs.table("countries"))


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flat rows that a load would reject to a quarantine table and list the reasons."""
    inputs = InputReader(spark, data_dir)
    quarantine_path = create_scratch_folder(spark, "quarantine").path
    quarantined_df = feeds.quarantine_rejected_rows(
        inputs.flat_tables(), inputs.table("countries"), quarantine_path
    )
    return quarantined_df.select("source", "row_id", "batch_ts", "reason", "raw_text")


def transform_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows at every ingestion stage, from input rows to stored keys."""
    inputs = InputReader(spark, data_dir)
    return feeds.compute_ingestion_funnel(
        inputs.flat_tables(), inputs.table("countries")
    )


def duplicate_key_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose conflicting values, such as breakdowns and totals, would be averaged."""
    inputs = InputReader(spark, data_dir)
    return feeds.find_conflicting_keys(inputs.flat_tables(), inputs.table("countries"))


def staging_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest batches to show what they would insert, update, nullify or not change."""
    inputs = InputReader(spark, data_dir)
    countries = inputs.table("countries")
    return feeds.preview_changes(
        inputs.flat_tables(), countries, inputs.staging_tables()
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct indicators, series and keys in each feed, for sizing its loads."""
    return feeds.estimate_cardinality(InputReader(spark, data_dir).flat_tables())


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, source: str = "who"
) -> DataFrame:
    """Estimate each indicator's typical range in a flat feed, for range checks on later loads."""
    feed_df = InputReader(spark, data_dir).table(f"{source}_rows")
    return feeds.compute_value_ranges(flat.select_observation_columns(feed_df, source))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, code-length and status constraint violations per incoming and stored table."""
    read_table = InputReader(spark, data_dir).table
    checks = {
        **{
            f"{name}_rows": constraints.check_feed(name, read_table(f"{name}_rows"))
            for name in SOURCES
        },
        **{name: constraints.check_panel(read_table(name)) for name in FACT_TABLES},
        "dim_country": constraints.check_dimension(read_table("dim_country")),
        "run_log": constraints.check_run_log(read_table("run_log")),
    }
    return union_tagged(checks, "table_name")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per warehouse table and input rows per step. A missing table's count is null."""
    inputs = InputReader(spark, data_dir)
    return panels.count_input_rows(
        inputs.warehouse or create_working_copy(inputs, *STORED_TABLES)
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, indicators, countries and years of each staging table and the long mart."""
    read_table = InputReader(spark, data_dir).table
    return union_tagged(
        {name: panels.profile_panel(read_table(name)) for name in FACT_TABLES},
        "table_name",
    )


def preview_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a small random sample of the long mart for inspection."""
    return panels.sample(InputReader(spark, data_dir).table("mart_long"), size, seed)


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's completeness and contributing sources."""
    return panels.compute_coverage(InputReader(spark, data_dir).table("mart_long"))


def staging_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged indicators recent loads missed or only partially refreshed."""
    return panels.compute_freshness(InputReader(spark, data_dir).staging_tables())


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries whose facts the wide build drops or duplicates, now or after a refresh."""
    read_table = InputReader(spark, data_dir).table
    return panels.find_mismatched_countries(
        read_table("mart_long"), read_table("dim_country"), read_table("countries")
    )


def source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the highest-priority source for each staging key and what it overrides."""
    return explain_priority(InputReader(spark, data_dir).staging_tables())


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare values across sources that report the same key."""
    return panels.compare_sources(InputReader(spark, data_dir).staging_tables())


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where the stored long mart no longer matches staging."""
    inputs = InputReader(spark, data_dir)
    return panels.reconcile_long_mart(
        inputs.table("mart_long"), inputs.staging_tables()
    )


def run_step_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, killed attempts, durations and the latest state of each audited step."""
    return runs.compute_step_statistics(InputReader(spark, data_dir).table("run_log"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run in the audit log with its outcome and last step."""
    return runs.summarize_runs(InputReader(spark, data_dir).table("run_log"))


def run_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful extracts with unusually low or high row counts."""
    return runs.detect_volume_anomalies(InputReader(spark, data_dir).table("run_log"))


def run_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each step's failures by error type, with the number of schedules affected."""
    return runs.summarize_errors(InputReader(spark, data_dir).table("run_log"))
