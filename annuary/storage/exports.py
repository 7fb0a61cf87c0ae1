"""Parquet exports for consumers outside the warehouse."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.types import StringType, StructType

from annuary.model import WIDE_KEY
from annuary.operators.frames import empty_frame
from annuary.session import settings
from annuary.storage.filesystem import Location
from annuary.storage.metastore import register_external
from annuary.storage.scratch import materialize

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000


class PartitionedExport:
    """A Parquet export with Hive-style partitioning, such as ``iso3=ESP/year=2019``."""

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        partition_by: Sequence[str] = tuple(WIDE_KEY),
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire export, removing all existing partitions."""
        _require_export_folder(self.folder, f"{self.partition_by[0]}=")
        self._write(df, "static")

    def refresh(self, df: DataFrame) -> DataFrame:
        """Update the export to match ``df`` and return the keys of the changed partitions.

        Unchanged partitions are not rewritten. A partition with no remaining rows keeps an
        empty file until the next :meth:`overwrite`.
        """
        df = materialize(df.select(self.schema.names))
        diff_df = (
            df.withColumn("_side", lit(1))
            .unionByName(self.read().withColumn("_side", lit(-1)))
            .groupBy(self.schema.names)
            .agg(F.sum("_side").alias("_surplus"))
        )
        changed_df = materialize(
            diff_df.filter("_surplus != 0").select(self.partition_by).distinct()
        )
        self._empty(changed_df.join(df, self.partition_by, "left_anti"))
        self._write(df.join(changed_df, self.partition_by, "left_semi"), "dynamic")
        return changed_df

    def register(self, table: str) -> None:
        """Create or replace an external table for the export and recover its partitions."""
        register_external(self.folder, table, self.schema, self.partition_by)

    def read(self) -> DataFrame:
        """Read the export with its original columns and types."""
        reader = self.folder.spark.read.schema(self.schema)
        return self._as_written(reader.parquet(self.folder.path))

    def read_registered(self, table: str) -> DataFrame:
        """Return a snapshot of the external table, unaffected by later re-registration."""
        spark = self.folder.spark
        # By default Spark starts one task per partition folder just to list its files.
        listing_conf = {_LISTING_PARALLELISM: spark.sparkContext.defaultParallelism}
        with settings(spark, listing_conf):
            return materialize(self._as_written(spark.table(table)))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Write cost scales with partition count, not data size, so set the task count explicitly.
        # AQE would coalesce a small table with thousands of partition folders into a single task.
        num_tasks = self.folder.spark.sparkContext.defaultParallelism
        (
            df.repartitionByRange(num_tasks, *self.partition_by)
            .write.option("partitionOverwriteMode", overwrite_mode)
            .parquet(self.folder.path, mode="overwrite", partitionBy=self.partition_by)
        )

    def _empty(self, partitions_df: DataFrame) -> None:
        """Truncate partitions one at a time, since dynamic overwrite skips those with no rows."""
        if partitions_df.isEmpty():
            return
        spark = self.folder.spark
        existing_df = spark.read.schema(self.schema).parquet(self.folder.path)
        partition_path = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        with_path_df = self._as_written(
            existing_df.withColumn("_folder", partition_path), "_folder"
        )
        paths_df = (
            with_path_df.join(partitions_df, self.partition_by)
            .select("_folder")
            .distinct()
        )
        empty_df = empty_frame(spark, self.schema).drop(*self.partition_by)
        for (path,) in materialize(paths_df).toLocalIterator():
            empty_df.write.parquet(unquote(path), mode="overwrite")

    def _as_written(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        # Spark writes empty strings to the null partition. Keys are never null, so restore them.
        string_keys = [
            key
            for key in self.partition_by
            if self.schema[key].dataType == StringType()
        ]
        return df.select(*self.schema.names, *extra_columns).fillna("", string_keys)


class SortedExport:
    """A Parquet export that is globally sorted when read in file name order."""

    def __init__(self, folder: Location, schema: StructType, order_by: Sequence[str]):
        self.folder = folder
        self.schema = schema
        self.order_by = list(order_by)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the export. Each task sorts and writes one range of the full sort key."""
        _require_export_folder(self.folder, "part-")
        df = df.select(self.schema.names)
        if (
            int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
            > _MAX_ORDERED_FILES
        ):
            partitioned_df = df.repartitionByRange(_MAX_ORDERED_FILES, *self.order_by)
        else:
            partitioned_df = df.repartitionByRange(*self.order_by)
        (
            partitioned_df.sortWithinPartitions(self.order_by)
            .write.option("maxRecordsPerFile", 0)
            .parquet(self.folder.path, mode="overwrite")
        )

    def read_numbered(self) -> DataFrame:
        """Read the export with a global, 1-based row number in ``row_no``.

        The row number is derived from the row's index in its file plus the row counts of all
        preceding files, so only the per-file counts need a single-partition sort.
        """
        df = (
            self.folder.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select("*", "_metadata.file_name", "_metadata.row_index")
        )
        file_offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
        offsets_df = (
            df.groupBy("file_name")
            .count()
            .select("file_name", file_offset.alias("offset"))
        )
        row_no = col("offset") + col("row_index") + 1
        return df.join(offsets_df, "file_name").select(
            row_no.alias("row_no"), *self.schema.names
        )


def _require_export_folder(folder: Location, data_prefix: str) -> None:
    """Raise if the folder contains non-export data, so a mistyped path cannot overwrite it."""
    allowed_prefixes = (data_prefix, "_SUCCESS", "_temporary", ".spark-staging-")
    unexpected = [
        name for name in folder.names() if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise ValueError(
            f"{folder.path} is not an earlier export: it contains {unexpected[0]!r}"
        )
