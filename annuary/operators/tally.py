"""Count rows with observed metrics to avoid an extra scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    collect_list,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

# ``monotonically_increasing_id`` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 1 << 33


class RowCounter:
    """Count the input rows of a single job. The job must read every row.

    Upstream of a shuffle, a plain observed count can be wrong: Spark double-counts partitions that
    it recomputes, for example after losing an executor. To detect this, the first row of each
    partition also records the partition ID.
    """

    def __init__(self) -> None:
        self._seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. The job must read the returned DataFrame."""
        is_first = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        tagged = df.withColumn("_partition", when(is_first, spark_partition_id()))
        metrics = count("*").alias("rows"), collect_list("_partition").alias(
            "partitions"
        )
        return tagged.observe(self._seen, *metrics).drop("_partition")

    def total(self) -> int | None:
        """Wait for the job and return the row count, or None if no exact count is available."""
        try:
            metrics = self._seen.get
        except Py4JJavaError:
            # A stage with empty output is pruned from the plan, along with its metrics.
            return None
        partition_ids = metrics["partitions"]
        return (
            metrics["rows"] if len(partition_ids) == len(set(partition_ids)) else None
        )
