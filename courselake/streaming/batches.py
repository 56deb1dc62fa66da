"""Micro-batch processing helpers and exactly-once table sinks.

On restart, Spark replays the unfinished batch with the same batch number and rows. Each batch
therefore overwrites its own partition, which makes writes idempotent.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.changes import merge_by_key
from courselake.operators.joins import lookup_join
from courselake.operators.sizing import with_accurate_size_stats
from courselake.session import changed_settings
from courselake.sources.scratch import short_lived_scratch
from courselake.sources.tables import Database, Table

BATCH_COLUMN = "batch_no"
_BEFORE_FIRST_BATCH = -1
_MAX_PENDING_BATCHES = 200


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    target: Table,
    every: str | None,
    output_mode: str = "append",
    settings: dict | None = None,
) -> None:
    """Run the stream, calling ``write_batch`` with each micro-batch and its batch number.

    The query stops after processing the available data. If ``every`` is a trigger interval, such
    as ``"1 minute"``, it runs until stopped. If no data has ever arrived, ``write_batch`` is called
    with an empty batch to create ``target``. ``settings`` apply to this query only.
    """

    def write_and_clean_up(batch: DataFrame, batch_no: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            write_batch(batch, batch_no)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(write_and_clean_up).trigger(**trigger)
    with changed_settings(stream.sparkSession, settings or {}):
        query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        write_batch(
            stream.sparkSession.createDataFrame([], stream.schema), _BEFORE_FIRST_BATCH
        )


def deduplicate_batch(
    batch: DataFrame, batch_no: int, table: Table, key: str
) -> DataFrame:
    """Deduplicate the batch and drop rows whose key an earlier batch already wrote to ``table``.

    Rows that share a key must be identical. Looking keys up in the table avoids unbounded
    streaming state, and Parquet statistics let the scan skip data outside the batch's key range.
    """
    if table.exists():
        min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
        previous_batches = table.read().filter(F.col(BATCH_COLUMN) < batch_no)
        existing_keys = previous_batches.filter(
            F.col(key).between(min_key, max_key)
        ).select(key)
        duplicate_keys = batch.select(key).distinct().join(existing_keys, key, "semi")
        batch = lookup_join(
            batch, with_accurate_size_stats(duplicate_keys), [key], "anti"
        )
    return batch.distinct()


class MergedTable:
    """A merge-on-read table whose amortized upsert cost scales with batch size, not table size.

    Merging into Parquet rewrites the table, so each batch is first staged as an increment in
    ``NAME_increments``. Increments are merged when they reach ``merge_share`` of the table's size
    or the pending batch limit, and on :meth:`merge_pending`. :meth:`read` always includes them.

    ``merge`` takes the existing rows (initially None) and the increments, and returns the new table.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        merge_share: float = 0.1,
    ):
        self.table = database.table(name)
        self.increments = database.table(f"{name}_increments")
        self._merge = merge
        self._merge_share = merge_share

    @classmethod
    def keyed(
        cls,
        database: Database,
        name: str,
        key: str,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> "MergedTable":
        """Create a table with one row per key, using ``reduce`` to combine rows that share a key."""

        def merge(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
            return (
                reduce(updates)
                if existing is None
                else merge_by_key(existing, updates, key, reduce)
            )

        return cls(database, name, merge)

    def add(self, increment: DataFrame, batch_no: int) -> None:
        """Stage a batch's rows and merge if due. Batches that were already committed are skipped."""
        if batch_no <= _get_last_batch_no(self.increments):
            return
        self.increments.replace_partition(increment, batch_no=batch_no)
        self.increments.publish(
            replace(self.increments.files(), notes={"last_batch": batch_no})
        )
        if not self.table.exists() or self._is_merge_due():
            self.merge_pending()

    def read(self) -> DataFrame:
        """Return the current rows, including pending increments."""
        pending = self._pending()
        if not pending:
            return self.table.read()
        updates = self.increments.read().filter(
            F.col(BATCH_COLUMN).between(pending[0], pending[-1])
        )
        return self._merge(
            self.table.read() if self.table.exists() else None,
            updates.drop(BATCH_COLUMN),
        )

    def merge_pending(self) -> DataFrame:
        """Merge pending increments into the base table and return its rows."""
        if pending := self._pending():
            return self.table.replace(self.read(), last_batch=pending[-1])
        return self.table.read()

    def _is_merge_due(self) -> bool:
        pending = self._pending()
        pending_bytes = sum(
            self.increments.size_in_bytes(batch_no=batch_no) for batch_no in pending
        )
        threshold_bytes = self._merge_share * self.table.size_in_bytes()
        return pending_bytes >= threshold_bytes or len(pending) >= _MAX_PENDING_BATCHES

    def _pending(self) -> list[int]:
        """Return the batch numbers that are committed but not yet merged."""
        unmerged = range(
            _get_last_batch_no(self.table) + 1, _get_last_batch_no(self.increments) + 1
        )
        partitions = self.increments.partition_values() if unmerged else []
        return [batch_no for batch_no in unmerged if str(batch_no) in partitions]


def _get_last_batch_no(table: Table) -> int:
    files = table.files()
    return (files.notes if files else {}).get("last_batch", _BEFORE_FIRST_BATCH - 1)
