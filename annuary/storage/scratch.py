"""Materialize intermediate results in shared storage so they survive executor loss.

Each job deletes its own temporary tables. Tables backing a returned DataFrame are deleted when
the enclosing :func:`scratch_owner` exits or, if there is none, when the application exits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from annuary.operators.joins import SizeEstimate, broadcast_if_small, size_aggregates
from annuary.session import is_local_mode, settings
from annuary.storage.filesystem import Location, OwnedFolder

_OWNER_SETTING = "spark.annuary.scratch.owner"
_APPLICATION_FOLDER = f"annuary-{uuid4().hex}"
_APPLICATION_FOLDER_LOCK = Lock()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """A new folder below ``spark.checkpoint.dir``.

    A cluster must name that shared folder. Only a one-process session without the setting falls
    back to a temporary folder, which disappears when Python exits.
    """
    owner_path = spark.conf.get(_OWNER_SETTING, None)
    parent = Location(spark, owner_path) if owner_path else _application_folder(spark)
    return (parent / f"{prefix}-{uuid4().hex}").claim()


@contextmanager
def scratch_owner(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that the session created within this context.

    Write or collect results before exiting, since their DataFrames may depend on that data.
    """
    folder = create_scratch_folder(spark, "owner")
    try:
        with settings(spark, {_OWNER_SETTING: folder.path}):
            yield
    finally:
        folder.remove()


def write_and_measure(rows: DataFrame, folder: Location) -> SizeEstimate:
    """Write the rows to a new Parquet folder and return their size, observed during the write."""
    observation = Observation()
    rows.observe(observation, *size_aggregates(rows)).write.parquet(folder.path)
    return SizeEstimate(**observation.get)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame that reads them back."""
    return ScratchSpace(rows.sparkSession).save(rows)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a join input filtered from a large table, and broadcast it if small enough.

    Spark would otherwise estimate it at the full table's size and shuffle the other join input.
    """
    return ScratchSpace(rows.sparkSession).lookup(rows)


class ScratchSpace:
    """Scratch tables for a single job, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the rows and return a DataFrame that reads them back, truncating the lineage."""
        path = (self._folder / uuid4().hex).path
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_sized(self, rows: DataFrame) -> tuple[DataFrame, SizeEstimate]:
        """Like :meth:`save`, but also return a size estimate."""
        folder = self._folder / uuid4().hex
        size = write_and_measure(rows, folder)
        return self._spark.read.schema(rows.schema).parquet(folder.path), size

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`save`, but also return the row count."""
        observation = Observation()
        saved_df = self.save(rows.observe(observation, count("*").alias("rows")))
        return saved_df, observation.get["rows"]

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialize a join input and add a broadcast hint if it is small enough."""
        return broadcast_if_small(*self.save_sized(rows))


def _application_folder(spark: SparkSession) -> Location:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{Path(_temporary_directory().name).as_posix()}"
    folder = Location(spark, root) / _APPLICATION_FOLDER
    with _APPLICATION_FOLDER_LOCK:
        if not folder.exists():
            folder.claim().remove_at_exit()
    return folder


@cache
def _temporary_directory() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="annuary-", ignore_cleanup_errors=True)
