"""Audit log table with one row for each step that a job starts."""

import json
import logging
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from annuary.model import RUN_LOG_SCHEMA
from annuary.operators.frames import empty_frame
from annuary.storage.filesystem import Location
from annuary.storage.metastore import refresh_table, register_external, unregister

log = logging.getLogger(__name__)


@dataclass
class StepCounts:
    """Input and output row counts, set by the running step."""

    rows_in: int | None = None
    rows_out: int | None = None


class AuditLog:
    """A folder of JSON records matching ``RUN_LOG_SCHEMA``. Supports one writer at a time.

    Records are written directly from the driver, without a Spark job. This takes milliseconds
    and still works when a step fails because of a cluster failure.
    """

    def __init__(
        self, folder: Location, schedule_id: int = 0, catalog_name: str | None = None
    ):
        self._folder = folder
        self._schedule_id = schedule_id
        self._catalog_name = catalog_name
        self._last_id: int | None = None

    def exists(self) -> bool:
        return self._folder.exists()

    def show_in_catalog(self) -> None:
        if self._catalog_name and self.exists():
            register_external(
                self._folder, self._catalog_name, RUN_LOG_SCHEMA, file_format="json"
            )

    def hide_from_catalog(self) -> None:
        if self._catalog_name:
            unregister(self._folder.spark, self._catalog_name)
            # Force the next step to reopen the log, which re-registers the table.
            self._last_id = None

    def read(self) -> DataFrame:
        """Return the logged steps, or an empty DataFrame if the table doesn't exist yet."""
        if not self.exists():
            return empty_frame(self._folder.spark, RUN_LOG_SCHEMA)
        return self._folder.spark.read.schema(RUN_LOG_SCHEMA).json(self._folder.path)

    @contextmanager
    def step(self, name: str, rows_in: int | None = None) -> Iterator[StepCounts]:
        """Log the enclosed block as a step.

        The record is written on entry, so a killed step shows as ``OK`` with no end time. A
        failed step is logged as ``ERROR`` with its traceback and no counts, and the exception
        is re-raised.
        """
        record = {
            "id": self._next_id(),
            "schedule_id": self._schedule_id,
            "step": name,
            "start_ts": _utc_now_iso(),
            "status": "OK",
        }
        self._store(record)
        counts = StepCounts(rows_in)
        try:
            yield counts
        except Exception:
            self._store(
                record,
                end_ts=_utc_now_iso(),
                status="ERROR",
                error_msg=traceback.format_exc(),
            )
            raise
        self._store(record, end_ts=_utc_now_iso(), **asdict(counts))
        log.info("%s: %s rows in, %s rows out", name, counts.rows_in, counts.rows_out)

    def _store(self, record: dict[str, object], **updates: object) -> None:
        self._file(record["id"]).replace_text(json.dumps(record | updates))
        if self._catalog_name:
            refresh_table(self._folder.spark, self._catalog_name)

    def _next_id(self) -> int:
        if self._last_id is None:
            self._last_id = self._open()
        self._last_id += 1
        while self._file(self._last_id).exists():
            self._last_id += 1
        return self._last_id

    def _open(self) -> int:
        """Create the table if it doesn't exist and return its highest id, or 0 if empty."""
        self._folder.make_folder()
        self.show_in_catalog()
        stem = (self._folder.last_name() or "").removesuffix(".json")
        return int(stem) if stem.isdigit() else 0

    def _file(self, record_id: int) -> Location:
        return self._folder / f"{record_id:012d}.json"


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")
