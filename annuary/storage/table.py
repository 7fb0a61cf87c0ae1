"""Atomic upserts on plain Parquet.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses the table.
Each write therefore goes to a new version folder, which is committed by adding a marker file
containing its size. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from annuary.operators.frames import empty_frame, union_all
from annuary.operators.joins import SizeEstimate
from annuary.operators.tally import RowCounter
from annuary.operators.upsert import merge, overlay, build_upsert_sql
from annuary.storage import metastore
from annuary.storage.filesystem import Location, OwnedFolder
from annuary.storage.scratch import write_and_measure

log = logging.getLogger(__name__)

# A version supersedes earlier versions numbered ``first`` or higher. Snapshots have
# ``first`` = 0 and also supersede the seed.
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-from-(?P<first>\d+)(?:-(?P<tag>.+))?"
)
_COMMIT_FILE = "_ROWS"


class Relation(NamedTuple):
    """A DataFrame and, if available, an equivalent session-independent SQL query."""

    rows: DataFrame
    sql: str | None = None


class _Version(NamedTuple):
    number: int
    first: int
    tag: str | None
    size: SizeEstimate
    folder: Location


class KeyedTable:
    """A merge-on-read table with one row per key: the latest snapshot plus subsequent patches.

    Files are sorted by key, so a filter on the first key column skips most Parquet pages.

    Args:
        folder: Root folder for the table's versions.
        schema: The table schema.
        key: The primary key columns.
        seed: Base data used until the first snapshot. It is never modified, so the table acts
            as a zero-copy clone.
        catalog_name: The ``namespace.table`` to register in the catalog after each commit.
        catalog_alias: An alias for ``catalog_name``.
        grace: How long a writer retains its superseded versions for in-flight readers.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: Sequence[str],
        *,
        seed: DataFrame | Relation | None = None,
        catalog_name: str | None = None,
        catalog_alias: str | None = None,
        grace: timedelta = timedelta(hours=1),
    ):
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self._seed = Relation(seed) if isinstance(seed, DataFrame) else seed
        self._catalog_name = catalog_name
        self._catalog_alias = catalog_alias
        self._grace = grace
        self._written: dict[int, OwnedFolder] = {}
        self._replaced: list[tuple[float, OwnedFolder]] = []

    def exists(self) -> bool:
        return self._seed is not None or bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if the table doesn't exist yet."""
        return self.relation().rows

    def relation(self) -> Relation:
        """Return the committed rows and their equivalent SQL query, if available."""
        patches = self._live_versions()
        if patches and not patches[0].first:
            base = self._scan(patches.pop(0))
        elif self._seed is not None:
            base = Relation(self._seed.rows.to(self.schema), self._seed.sql)
        else:
            base = Relation(empty_frame(self.folder.spark, self.schema))
        if not patches:
            return base
        dfs, queries = zip(*map(self._scan, patches))
        size = SizeEstimate(*map(sum, zip(*(patch.size for patch in patches))))
        updates_df = (
            dfs[0] if len(dfs) == 1 else self._newest_rows(_union_numbered_layers(dfs))
        )
        return Relation(
            overlay(base.rows, updates_df, self.key, size),
            base.sql
            and build_upsert_sql(base.sql, queries, self.schema.names, self.key, size),
        )

    def has_patches(self) -> bool:
        return any(version.first for version in self._live_versions())

    def count(self, row_counter: RowCounter | None = None) -> int:
        """Return the row count from snapshot metadata or ``row_counter``, falling back to a scan."""
        versions = self._live_versions()
        if versions and not versions[-1].first:
            return versions[-1].size.rows
        if row_counter and (total := row_counter.total()) is not None:
            return total
        return self.read().count()

    def last_tag(self) -> str | None:
        """Return the latest commit's tag, which lets a writer identify its own commit."""
        versions = self._live_versions()
        return versions[-1].tag if versions else None

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        self._commit(df, 0, tag)

    def rewrite(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert by writing a new snapshot, which is best when most rows change."""
        self.replace(merge(self.read(), df, self.key) if self.exists() else df, tag)

    def upsert(self, df: DataFrame, tag: str | None = None, n_rows: int = 0) -> None:
        """Upsert rows with unique keys, at a cost that scales with the batch size.

        The batch is written as a patch. Any version at most twice the combined size of all later
        ones is compacted into that patch along with them, so both the version count and write
        amplification stay logarithmic. Pass ``n_rows``, if known, to include the batch in that size.
        """
        versions = self._live_versions()
        if not versions and not (
            self._seed and (self._seed.sql or not self._catalog_name)
        ):
            # There is no base data to patch, or the seed has no SQL for a view to reference.
            self.rewrite(df, tag)
            return
        sizes = [*(version.size.rows for version in versions), n_rows]
        candidate_indices = (
            i for i in range(len(versions)) if sizes[i] <= 2 * sum(sizes[i + 1 :])
        )
        to_compact = versions[next(candidate_indices, len(versions)) :]
        if to_compact:
            dfs = [
                *(self._scan(version).rows for version in to_compact),
                df.select(self.schema.names),
            ]
            df = self._newest_rows(
                _union_numbered_layers(dfs).repartitionByRange(*self.key)
            )
        self._commit(df, to_compact[0].first if to_compact else None, tag)

    def show_in_catalog(self) -> None:
        """Register the committed rows as an external table, or as a view if there are patches."""
        versions = self._live_versions()
        if not self._catalog_name or not versions:
            return
        if not versions[-1].first:
            metastore.register_external(
                versions[-1].folder, self._catalog_name, self.schema
            )
        elif query := self.relation().sql:
            metastore.register_view(self.folder.spark, self._catalog_name, query)
        else:
            raise ValueError(
                f"{self.folder.path} holds patches of rows that are not stored"
            )
        if self._catalog_alias:
            metastore.register_alias(
                self.folder.spark, self._catalog_alias, self._catalog_name
            )

    def hide_from_catalog(self) -> None:
        for name in filter(None, (self._catalog_alias, self._catalog_name)):
            metastore.unregister(self.folder.spark, name)

    def obsolete_folders(self) -> list[str]:
        """Return the paths of versions no new reader will use, for cleanup by a retention policy."""
        live_numbers = {version.number for version in self._live_versions()}
        return [
            (self.folder / match[0]).path
            for match in self._folder_names()
            if int(match["number"]) < max(live_numbers, default=0)
            and int(match["number"]) not in live_numbers
        ]

    def _commit(self, df: DataFrame, first: int | None, tag: str | None) -> None:
        number = (
            max((int(match["number"]) for match in self._folder_names()), default=0) + 1
        )
        first = number if first is None else first
        folder = (
            self.folder / (f"{number:08d}-from-{first}" + (f"-{tag}" if tag else ""))
        ).claim()
        self._written[number] = folder
        typed_df = df.select(self.schema.names).to(self.schema)
        size = write_and_measure(typed_df.sortWithinPartitions(self.key), folder)
        (folder / _COMMIT_FILE).write_text(f"{size.rows} {size.bytes}\n")
        try:
            self.show_in_catalog()
        except (PySparkException, ValueError):
            # The data is already committed, so don't report a catalog error as a failed write.
            log.exception("%s is written, but the catalog doesn't show it", folder.path)
        self._retire_own_versions(range(first, number))

    def _retire_own_versions(self, superseded: range) -> None:
        """Queue this writer's superseded versions for deletion and delete any that have expired.

        This limits a long-running writer's disk usage. The grace period protects in-flight readers.
        """
        now = time.monotonic()
        while (
            self._replaced and self._replaced[0][0] + self._grace.total_seconds() <= now
        ):
            self._replaced.pop(0)[1].remove()
        self._replaced += [
            (now, self._written.pop(n)) for n in [*self._written] if n in superseded
        ]

    def _folder_names(self) -> list[re.Match]:
        return list(
            filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.folder.names()))
        )

    def _live_versions(self) -> list[_Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        versions = []
        for match in reversed(self._folder_names()):
            number = int(match["number"])
            folder = self.folder / match[0]
            if versions and number >= versions[0].first:
                continue
            commit_file = folder / _COMMIT_FILE
            commit_text = commit_file.read_text() if commit_file.exists() else ""
            if commit_text.endswith("\n"):
                size = SizeEstimate(*map(int, commit_text.split()))
                versions.insert(
                    0, _Version(number, int(match["first"]), match["tag"], size, folder)
                )
        return versions

    def _scan(self, version: _Version) -> Relation:
        df = self.folder.spark.read.schema(self.schema).parquet(version.folder.path)
        return Relation(df, f"SELECT * FROM {metastore.parquet_sql(version.folder)}")

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        return df.groupBy(self.key).agg(
            *(max_by(c, "_number").alias(c) for c in value_columns)
        )


def _union_numbered_layers(dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(df.withColumn("_number", lit(i)) for i, df in enumerate(dfs))
