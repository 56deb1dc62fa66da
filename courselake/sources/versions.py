"""Atomic folder replacement: write a new version alongside the old one, then update a pointer."""

import json
import uuid

from pyspark.sql import SparkSession

from courselake.sources.files import Folder


class Journal:
    """An append-only, single-writer log of small JSON records, stored as numbered files."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        names = (name for name in self._folder.names() if name.endswith(".json"))
        self._newest = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )

    def add(self, record) -> None:
        """Append a record atomically."""
        self._folder.add_text(_file_name(self._catch_up() + 1), json.dumps(record))

    def records(self) -> list:
        """Return all records, oldest first."""
        return [
            self._read(sequence_no) for sequence_no in range(1, self._catch_up() + 1)
        ]

    def last(self):
        """Return the latest record, or None if the journal is empty."""
        return self._read(self._newest) if self._catch_up() else None

    def _catch_up(self) -> int:
        while self._folder.has(_file_name(self._newest + 1)):
            self._newest += 1
        return self._newest

    def _read(self, sequence_no: int):
        return json.loads(self._folder.read_text(_file_name(sequence_no)))


def _file_name(sequence_no: int) -> str:
    return f"{sequence_no:010d}.json"


class VersionedFolder:
    """A folder whose contents are replaced atomically by publishing a new version.

    Each version has its own subfolder and becomes visible only when published, so a failed write
    does not affect readers. Old versions are never deleted here, since they may still have active
    readers; :meth:`unused` lists them for a retention policy.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self.location = self._folder.path
        self._journal = Journal(spark, f"{self.location}/_versions")

    def new_path(self) -> str:
        """Generate a unique path for the next version."""
        return f"{self.location}/version-{uuid.uuid4().hex[:16]}"

    def publish(self, path: str, **metadata) -> None:
        """Make ``path`` the current version and record its ``metadata``."""
        self._journal.add({"path": path, **metadata})

    def current(self) -> dict | None:
        """Return the current version's ``path`` and metadata, or None if nothing is published."""
        return self._journal.last()

    def current_path(self) -> str:
        """Return the path of the current version."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"nothing has been published at {self.location}")
        return current["path"]

    def unused(self) -> list[str]:
        """List the paths of superseded or unpublished versions."""
        current_path = (self.current() or {}).get("path")
        versions = (
            name for name in self._folder.names() if name.startswith("version-")
        )
        return [
            path
            for name in versions
            if (path := f"{self.location}/{name}") != current_path
        ]
