"""Profiling and reconciliation checks for the staging tables and the long mart."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from annuary.functions.compare import relative_difference
from annuary.model import KEY, SOURCE_PRIORITY, YEAR_FLOOR
from annuary.operators.frames import union_all, union_tagged
from annuary.operators.priority import deduplicate_by_priority, order_by_priority
from annuary.operators.upsert import merge
from annuary.sources.areas import build_country_dimension_rows
from annuary.storage.warehouse import Warehouse

# Input tables for each pipeline step.
STEP_INPUTS = {
    "integration_long": ("staging_who", "staging_worldbank", "staging_sdmx"),
    "integration_wide_sql": ("dim_country", "mart_long"),
    "verification": ("country_year_wide",),
}


def count_input_rows(
    warehouse: Warehouse, step_inputs: Mapping[str, Sequence[str]] = STEP_INPUTS
) -> DataFrame:
    """Return each input table's row count (null if it is missing) and the total for its step."""

    def count_table_rows(step: str, name: str) -> DataFrame:
        table = warehouse.tables[name]
        return table.read().agg(
            lit(name).alias("table_name"),
            lit(step).alias("step"),
            when(lit(table.exists()), count("*")).alias("n_rows"),
        )

    counts_df = union_all(
        count_table_rows(step, name)
        for step, names in step_inputs.items()
        for name in names
    )
    step_total = F.sum(zeroifnull("n_rows")).over(Window.partitionBy("step"))
    return counts_df.withColumn("step_rows_in", step_total)


def profile_panel(panel: DataFrame) -> DataFrame:
    """Return a one-row summary of size, indicators, countries, year range and last load time."""
    country_stats_df = panel.groupBy("country").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("load_ts").alias("last_load"),
    )
    return country_stats_df.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        zeroifnull(F.sum("n_values")).alias("n_values"),
        panel.agg(count_distinct("indicator")).scalar().alias("n_indicators"),
        count("*").alias("n_countries"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.max("last_load").alias("last_load"),
        array_join(sort_array(collect_list("country")), "|").alias("country_list"),
    )


def sample(panel: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample rows uniformly without replacement. The sample depends only on the seed and keys."""
    return panel.orderBy(xxhash64(lit(seed), *KEY), *KEY).limit(size)


def compute_coverage(facts: DataFrame) -> DataFrame:
    """Compute country-year completeness and value counts by source for each indicator."""
    has_value = isnotnull("value")
    source = col("source")
    observed_year = when(has_value, col("year"))
    n_values = count("value")
    n_countries = count_distinct(when(has_value, col("country")))
    n_years = F.max(observed_year).cast("long") - F.min(observed_year) + 1
    return facts.groupBy("indicator").agg(
        count_if(~has_value).alias("n_null"),
        n_values.alias("n_values"),
        n_countries.alias("n_countries"),
        F.min(observed_year).alias("first_year"),
        F.max(observed_year).alias("last_year"),
        try_divide(n_values, n_countries * n_years).alias("completeness"),
        *(
            count_if(has_value & (source == name)).alias(f"n_{name}")
            for name in SOURCE_PRIORITY
        ),
        count_if(has_value & ~source.isin(*SOURCE_PRIORITY)).alias("n_other"),
    )


def compute_freshness(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Return the last load time and stale row count for each source and indicator.

    Loads never delete, so stale data can go unnoticed. A failing indicator shows up in
    ``days_behind``, its lag behind the source's latest load. Withdrawn values show up in
    ``n_lingering``, the number of rows that the indicator's last load did not refresh.
    """
    load_counts_df = (
        union_tagged(staging, "source")
        .groupBy("source", "indicator", "load_ts")
        .count()
    )
    latest_load_df = load_counts_df.groupBy("source").agg(
        F.max("load_ts").alias("newest")
    )
    lag_micros = unix_micros("newest") - unix_micros("last_load")
    return (
        load_counts_df.groupBy("source", "indicator")
        .agg(
            F.sum("count").alias("n_rows"),
            (F.sum("count") - max_by("count", "load_ts")).alias("n_lingering"),
            F.max("load_ts").alias("last_load"),
        )
        .join(latest_load_df, "source")
        .withColumn("days_behind", lag_micros / 86_400e6)
        .drop("newest")
    )


def find_mismatched_countries(
    facts: DataFrame, dimension: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find countries without exactly one code in the current or refreshed dimension.

    The wide build drops facts for a name with no code and duplicates them if it has several.
    """

    def count_codes_per_name(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("country_name").count().toDF("country", count_col)

    refreshed_df = merge(dimension, build_country_dimension_rows(countries), ["iso3"])
    country_stats_df = facts.groupBy("country").agg(
        count("*").alias("n_rows"),
        count_distinct("indicator").alias("n_indicators"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return (
        country_stats_df.join(
            count_codes_per_name(dimension, "codes_now"), "country", "left"
        )
        .join(count_codes_per_name(refreshed_df, "codes_after"), "country", "left")
        .fillna(0, ["codes_now", "codes_after"])
        .filter("codes_now != 1 OR codes_after != 1")
        .select("country", "codes_now", "codes_after", *country_stats_df.columns[1:])
    )


def reconcile_long_mart(
    facts: DataFrame, staging: Mapping[str, DataFrame], year_floor: int = YEAR_FLOOR
) -> DataFrame:
    """Return the keys where the long mart differs from the result expected from staging.

    ``issue`` is ``missing``, ``orphan``, ``source_differs`` or ``value_differs``.
    """

    def prepare_for_join(df: DataFrame, prefix: str) -> DataFrame:
        recent_df = df.filter(col("year") >= year_floor).select(*KEY, "value", "source")
        return recent_df.toDF(*KEY, f"{prefix}_value", f"{prefix}_source")

    issue = (
        when(isnull("mart_source"), "missing")
        .when(isnull("expected_source"), "orphan")
        .when(col("mart_source") != col("expected_source"), "source_differs")
        .when(~equal_null("mart_value", "expected_value"), "value_differs")
    )
    joined_df = prepare_for_join(facts, "mart").join(
        prepare_for_join(deduplicate_by_priority(staging), "expected"), KEY, "full"
    )
    compared_df = joined_df.select(
        *KEY, issue.alias("issue"), *joined_df.columns[len(KEY) :]
    )
    return compared_df.dropna(subset=["issue"])


def compare_sources(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize value differences per indicator and source pair where both have a value."""
    sources = [source for source in order_by_priority(staging) if source in staging]
    pivoted_df = (
        union_tagged(staging, "source")
        .groupBy(KEY)
        .agg(*(F.max(when(col("source") == s, col("value"))).alias(s) for s in sources))
    )
    comparisons = [
        struct(lit(a), lit(b), col(a).alias("a"), col(b).alias("b"))
        for a, b in combinations(sources, 2)
    ]
    a, b = col("a"), col("b")
    return (
        pivoted_df.select(
            "indicator",
            inline(array(comparisons)).alias("source_a", "source_b", "a", "b"),
        )
        .dropna(subset=["a", "b"])
        .groupBy("indicator", "source_a", "source_b")
        .agg(
            count("*").alias("n_keys"),
            count_if(a == b).alias("n_equal"),
            count_if(a > b).alias("n_a_higher"),
            avg(F.abs(a - b)).alias("mean_abs_diff"),
            F.max(F.abs(a - b)).alias("max_abs_diff"),
            avg(relative_difference(a, b)).alias("mean_rel_diff"),
        )
    )
