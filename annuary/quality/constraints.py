"""Count violations of the constraints that a database would enforce.

Each constraint check returns ``rule`` and ``n_violations``, including rows for rules that pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from annuary.model import KEY
from annuary.operators.normalize import MissingColumnError, SourceRules, normalize
from annuary.sources import flat


def check_source_acceptance(df: DataFrame, rules: SourceRules) -> DataFrame:
    """Return one row with whether the source rules accept ``df`` and its normalized row count."""
    try:
        normalized = normalize(df, rules)
    except MissingColumnError:
        return df.sparkSession.sql(
            "SELECT false AS accepted, CAST(NULL AS BIGINT) AS n_rows"
        )
    return normalized.agg(lit(True).alias("accepted"), count("*").alias("n_rows"))


def check_panel(panel: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count null keys (``null_key``) and duplicates among non-null keys (``duplicate_key``)."""
    has_null_key = isnull("country") | isnull("year") | isnull("indicator")
    row_count = col("count")
    return _count_violations(
        panel.groupBy(*within, *KEY).count(),
        null_key=when(has_null_key, row_count),
        duplicate_key=when(~has_null_key, row_count - 1),
    )


def check_feed(source: str, df: DataFrame) -> DataFrame:
    """Run the panel checks on a flat feed's cleaned keys. Keys may repeat across batches."""
    return check_panel(
        flat.union_feeds_with_clean_keys({source: df}), within=["batch_ts"]
    )


def check_dimension(dimension: DataFrame) -> DataFrame:
    """Check that codes are unique (``duplicate_key``) and three characters long (``code_length``)."""
    row_count = col("count")
    return _count_violations(
        dimension.groupBy("iso3").count(),
        duplicate_key=row_count - 1,
        code_length=when(length("iso3") != 3, row_count),
    )


def check_run_log(run_log: DataFrame) -> DataFrame:
    """Check for unique IDs (``duplicate_key``) and OK, ERROR or null statuses (``status_value``)."""
    id_counts = run_log.groupBy("id").agg(
        count("*").alias("copies"),
        count_if(~col("status").isin("OK", "ERROR")).alias("strange"),
    )
    return _count_violations(
        id_counts, duplicate_key=col("copies") - 1, status_value=col("strange")
    )


def _count_violations(group_counts: DataFrame, **violations: Column) -> DataFrame:
    totals = group_counts.agg(
        *(zeroifnull(F.sum(n)).alias(rule) for rule, n in violations.items())
    )
    return totals.unpivot([], list(violations), "rule", "n_violations")
