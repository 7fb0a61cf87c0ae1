"""Profile the flat feeds and preview the effects of cleaning, averaging and loading them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from annuary.functions import bitsets
from annuary.functions.compare import is_close
from annuary.functions.instants import utc_month
from annuary.functions.parsing import country_key, parse_number, strip
from annuary.model import KEY, SERIES_KEY
from annuary.operators.batches import newest_batch
from annuary.operators.frames import union_tagged, with_columns_no_pushdown
from annuary.sources import flat

LATE_AFTER_HOURS = 24

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_LG_K = 14
# Limits a quantile's rank error to 0.1% of the number of values.
_QUANTILE_ACCURACY = 1000


def classify_area_codes(
    feeds: Mapping[str, DataFrame], countries: DataFrame
) -> DataFrame:
    """Count rows per raw area code and classify it as ``listed``, ``repairable`` or ``unlisted``.

    Loads accept only listed codes. A repairable code would match if stripped and upper-cased.
    """
    code_counts = (
        flat.union_raw_feeds(feeds)
        .groupBy("source", col("raw_country").alias("raw_code"))
        .agg(count("*").alias("n_rows"))
        .dropna(subset=["raw_code"])
        .withColumn("tidy_code", country_key(col("raw_code")))
    )
    country_lookup = countries.select("iso3", struct("iso3", "country_name"))
    outcome = (
        when(isnotnull("exact"), "listed")
        .when(isnotnull("repaired"), "repairable")
        .otherwise("unlisted")
    )
    return (
        code_counts.join(country_lookup.toDF("raw_code", "exact"), "raw_code", "left")
        .join(country_lookup.toDF("tidy_code", "repaired"), "tidy_code", "left")
        .withColumn("entry", coalesce("exact", "repaired"))
        .select("source", "raw_code", outcome.alias("outcome"), "entry.*", "n_rows")
    )


def quarantine_rejected_rows(
    feeds: Mapping[str, DataFrame], countries: DataFrame, path: str
) -> DataFrame:
    """Write rejected rows, with raw columns and reason, to a new Parquet table and return it."""
    rejected = flat.get_rejected_rows(feeds, countries)
    rejected.write.parquet(path)
    return countries.sparkSession.read.schema(rejected.schema).parquet(path)


def compute_ingestion_funnel(
    feeds: Mapping[str, DataFrame], countries: DataFrame
) -> DataFrame:
    """Count raw, duplicate, late and valid rows, and distinct valid keys, per source and batch.

    IDs and keys are nearly all distinct, so grouping by them would buffer and shuffle an entry for
    almost every row. Instead, bitsets give exact distinct counts of IDs and of years per series.
    """
    batch_key = ["source", "batch_ts"]
    row_id, year = col("row_id"), col("year")
    delay_micros = unix_micros("received_at") - unix_micros("batch_ts")
    raw_counts = (
        flat.union_raw_feeds(feeds)
        .groupBy(*batch_key, bitsets.block_index(row_id))
        .agg(
            count("*").alias("n_rows"),
            bitsets.count_distinct_in_block(row_id).alias("n_ids"),
            count_if(delay_micros > LATE_AFTER_HOURS * 3_600_000_000).alias("n_late"),
        )
        .groupBy(batch_key)
        .agg(
            F.sum("n_rows").alias("n_raw"),
            (F.sum("n_rows") - F.sum("n_ids")).alias("n_repeats"),
            F.sum("n_late").alias("n_late"),
        )
    )
    valid_counts = (
        flat.get_valid_rows(feeds, countries)
        .groupBy(*batch_key, *SERIES_KEY, bitsets.block_index(year))
        .agg(
            count("*").alias("n_rows"),
            bitsets.count_distinct_in_block(year).alias("n_years"),
            bitsets.count_distinct_in_block(when(isnotnull("value"), year)).alias(
                "n_with_value"
            ),
        )
        .groupBy(batch_key)
        .agg(
            F.sum("n_rows").alias("n_clean"),
            F.sum("n_years").alias("n_keys"),
            (F.sum("n_years") - F.sum("n_with_value")).alias("n_null_keys"),
        )
    )
    return raw_counts.join(valid_counts, batch_key, "left").fillna(0)


def find_conflicting_keys(
    feeds: Mapping[str, DataFrame], countries: DataFrame
) -> DataFrame:
    """Return keys with conflicting values within a batch, which the stored mean would mask."""
    return (
        flat.get_valid_rows(feeds, countries)
        .groupBy("source", "batch_ts", *KEY)
        .agg(
            count("value").alias("n_values"),
            count_distinct("value").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
        .filter("n_distinct > 1")
    )


def preview_changes(
    feeds: Mapping[str, DataFrame],
    countries: DataFrame,
    staging: Mapping[str, DataFrame],
) -> DataFrame:
    """Diff each feed's latest batch against staging; count change types per source and indicator."""
    columns = ["source", *KEY, "value"]
    incoming = flat.get_valid_rows(
        {source: newest_batch(df) for source, df in feeds.items()}, countries
    )
    stored = union_tagged(staging, "source")
    sides = {"new": incoming.select(columns), "old": stored.select(columns)}
    is_new = col("side") == "new"
    value = col("value")
    new_value = avg(when(is_new, value))
    old_value = F.max(when(~is_new, value))
    change_type = (
        when(bool_and(is_new), "inserted")
        .when(~bool_or(is_new), "untouched")
        .when(is_close(new_value, old_value), "same")
        .when(new_value.isNull(), "blanked")
        .otherwise("revised")
    )
    change_types = ("inserted", "untouched", "blanked", "same", "revised")
    return (
        union_tagged(sides, "side")
        .groupBy("source", *KEY)
        .agg(change_type.alias("change"))
        .groupBy("source", "indicator")
        .agg(
            *(
                count_if(col("change") == kind).alias(f"n_{kind}")
                for kind in change_types
            )
        )
    )


def estimate_cardinality(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct indicators, series and keys per source, by UTC month and overall (``all``).

    Only fixed-size HyperLogLog sketches are shuffled for each batch; monthly and overall estimates
    merge those sketches.
    """
    columns_by_metric = {
        "n_indicators": ["indicator"],
        "n_series": SERIES_KEY,
        "n_keys": KEY,
    }
    sketches = [
        hll_sketch_agg(xxhash64(*columns), _SKETCH_LG_K).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    ]
    periods = array(utc_month(col("batch_ts")), lit("all"))
    return (
        flat.union_feeds_with_clean_keys(feeds)
        .dropna(subset=KEY)
        .groupBy("source", "batch_ts")
        .agg(count("*").alias("n_rows"), *sketches)
        .withColumn("batch_month", explode(periods))
        .groupBy("source", "batch_month")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def compute_value_ranges(raw_observations: DataFrame) -> DataFrame:
    """Compute each indicator's exact min and max and approximate 5%, 50% and 95% quantiles."""
    parsed_cols = {
        "indicator": strip(col("indicator")),
        "value": parse_number(col("value")),
    }
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        with_columns_no_pushdown(raw_observations, parsed_cols)
        .dropna(subset=list(parsed_cols))
        .groupBy("indicator")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
