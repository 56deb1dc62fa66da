"""Data lake layout: one root folder with a database for each medallion layer."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import SparkSession

from courselake.sources.files import Folder
from courselake.sources.scratch import scratch_path
from courselake.sources.tables import Database
from courselake.sources.versions import Journal, VersionedFolder

logger = logging.getLogger(__name__)


class RunCheckpoint:
    """Tracks the completed steps of a job run so that a restart can skip them."""

    def __init__(self, journal: Journal):
        self._journal = journal

    def finished(self) -> set[str]:
        """Return the names of the completed steps."""
        return {step for steps in self._journal.records() for step in steps}

    def finish(self, steps: Iterable[str]) -> None:
        """Mark steps as completed once their results have been persisted."""
        self._journal.add(list(steps))

    def run(self, steps: Mapping[str, Callable]) -> None:
        """Run the named steps in order, skipping those already completed."""
        completed = self.finished()
        for name, step in steps.items():
            if name not in completed:
                step()
                self.finish([name])
            logger.info("step %s is finished", name)


class Lake:
    """The bronze, silver and gold databases under ``root``, each created on first use.

    ``prefix`` is prepended to the database names so that several projects can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.bronze = Database(spark, f"{prefix}bronze", f"{self.root}/bronze")
        self.silver = Database(spark, f"{prefix}silver", f"{self.root}/silver")
        self.gold = Database(spark, f"{prefix}gold", f"{self.root}/gold")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the shared checkpoint folder, for trial runs.

        Its files are deleted when the application exits. Its database entries, prefixed with
        ``temporary_``, remain if the metastore is persistent.
        """
        return cls(
            spark, scratch_path(spark, "lake"), f"temporary_{uuid.uuid4().hex[:12]}_"
        )

    def create_layers(self) -> None:
        """Create the bronze, silver and gold databases if they do not exist."""
        for layer in (self.bronze, self.silver, self.gold):
            layer.create()

    def refresh(self) -> None:
        """Register all stored tables in the catalog. New sessions need this before running SQL."""
        for layer in (self.bronze, self.silver, self.gold):
            for table in layer.stored_tables():
                table.refresh()

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/checkpoints/{job}"

    def journal(self, job: str) -> Journal:
        """Return the journal that records a batch job's completed work."""
        return Journal(self.spark, f"{self.root}/runs/{job}")

    def progress(self, job: str, run_id: str) -> RunCheckpoint:
        """Return the checkpoint for one run of a batch job."""
        return RunCheckpoint(self.journal(f"{job}/run-{quote(run_id, safe='')}"))

    def model(self, name: str) -> VersionedFolder:
        """Return the versioned folder for a trained model."""
        return VersionedFolder(self.spark, f"{self.root}/models/{name}")
