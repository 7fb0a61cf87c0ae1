"""Verify warehouse tables against the audit log after a refresh."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from annuary.model import SOURCES
from annuary.operators.frames import union_all
from annuary.storage.warehouse import Warehouse

# The audited step that writes each table.
WRITING_STEPS = {
    **{f"staging_{source}": f"load_{source}" for source in SOURCES},
    "dim_country": "integration_dim_country",
    "mart_long": "integration_long",
    "country_year_wide": "integration_wide_sql",
}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def verify(warehouse: Warehouse, preview_rows: int = 5) -> DataFrame:
    """Return one row summarizing each table's current contents, including the audit log. Read-only.

    ``n_fresh`` counts the rows with the last run's load timestamp. ``logged_rows`` is the count
    logged when the table's step last succeeded: the batch size for staging, otherwise the table
    size. ``preview`` is a JSON array of up to ``preview_rows`` rows. A metric is null if the table
    is missing or lacks the required column.
    """
    load_time = warehouse.last_load_time()
    summaries_df = union_all(
        _summarize_table(
            table.read(), table.exists(), load_time, preview_rows
        ).withColumns({"table_name": lit(name), "step": lit(WRITING_STEPS.get(name))})
        for name, table in {**warehouse.tables, "run_log": warehouse.audit}.items()
    )
    logged_counts_df = (
        warehouse.audit.read()
        .filter("status = 'OK' AND end_ts IS NOT NULL")
        .groupBy("step")
        .agg(max_by("rows_out", "id").alias("logged_rows"))
    )
    return summaries_df.join(logged_counts_df, "step", "left").select(
        "table_name",
        "n_rows",
        "n_fresh",
        "first_year",
        "last_year",
        "logged_rows",
        "preview",
    )


def _summarize_table(
    df: DataFrame, exists: bool, load_time: datetime | None, preview_rows: int
) -> DataFrame:
    year = col("year") if "year" in df.columns else lit(None).cast("int")
    n_fresh = lit(None).cast("long")
    if load_time and "load_ts" in df.columns:
        n_fresh = count_if(col("load_ts") == load_time)
    metrics_df = df.agg(
        count("*").alias("n_rows"),
        n_fresh.alias("n_fresh"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    ).withColumn("preview", _rows_to_json(df.limit(preview_rows)))
    return metrics_df.select(
        [when(lit(exists), col(name)).alias(name) for name in metrics_df.columns]
    )


def _rows_to_json(preview_df: DataFrame) -> Column:
    return preview_df.agg(
        to_json(collect_list(struct("*")), _LOSSLESS_JSON_OPTIONS)
    ).scalar()
