"""Incremental, exactly-once ingestion of landing files of every format into bronze.

Files are ingested in numbered loads. Each load saves its file list, records its start in a journal,
overwrites its own partition in each table, and is then marked as finished. An interrupted load is
replayed from its file list, so no file is skipped or ingested twice.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.dates import utc_literal
from courselake.operators.relational import add_audit_columns, union_all
from courselake.operators.sizing import coalesce_small_files
from courselake.plans.bronze.ingest import FORMATS, read_records, tag_source
from courselake.schemas import BRONZE_COLUMNS
from courselake.sources.lake import Lake
from courselake.sources.landing import Landing

_FILE_KEY = ["source_file", "source_name"]


def load_new_files(
    lake: Lake, landing: Landing, sources: DataFrame, load_date: date, process_id: str
) -> DataFrame:
    """Append new files from known sources to ``bronze.landed_courses`` and return the table.

    Rows include audit columns, and ``bronze.landed_files`` tracks every loaded file.
    """
    journal = lake.journal("landed_courses")
    started_at = datetime.now(timezone.utc)
    landing, pending_files = landing.snapshot(), lake.bronze.table("pending_files")

    def commit_load(load: dict) -> None:
        _store_load(lake, landing, pending_files.read(), started_at, **load)
        journal.add({"load_no": load["load_no"], "finished": True})

    last_load = journal.last() or {"load_no": 0, "finished": True}
    if not last_load.get("finished"):
        commit_load(last_load)
    new_files = pending_files.replace(_find_new_files(lake, landing, sources))
    # Always run the first load, even with no files, so that the tables are created.
    if last_load["load_no"] == 0 or not new_files.isEmpty():
        load = dict(
            load_no=last_load["load_no"] + 1, day=str(load_date), process_id=process_id
        )
        journal.add(load)
        commit_load(load)
    return lake.bronze.table("landed_courses").read()


def _find_new_files(lake: Lake, landing: Landing, sources: DataFrame) -> DataFrame:
    """Return the files that still need loading, tagged with their category."""
    supported_files = coalesce_small_files(
        landing.raw_files().filter(F.col("file_format").isin(*FORMATS)).drop("content")
    )
    candidates = tag_source(supported_files, sources).withColumnRenamed(
        "file_name", "source_file"
    )
    loaded_files = lake.bronze.table("landed_files")
    return (
        candidates.join(loaded_files.read(), "source_file", "anti")
        if loaded_files.exists()
        else candidates
    )


def _store_load(
    lake: Lake,
    landing: Landing,
    files: DataFrame,
    at: datetime,
    *,
    load_no: int,
    day: str,
    process_id: str,
) -> None:
    """Write one load's records and file metadata to its partition in each table.

    The scan is pruned to the hours in which new files arrived. The collected list of hours is
    bounded by the time span, regardless of the number of files.
    """
    arrival_hour = F.timestamp_diff(
        "HOUR", utc_literal(datetime(1970, 1, 1)), F.col("arrived_at")
    )
    hour_filter = arrival_hour.isin(files.agg(F.collect_set(arrival_hour)).first()[0])
    records = (
        union_all(
            read_records(landing, file_format, hour_filter) for file_format in FORMATS
        )
        .withColumnRenamed("file_name", "source_file")
        .join(files.select(*_FILE_KEY, "category").distinct(), _FILE_KEY)
        .select("source_file", "file_format", *BRONZE_COLUMNS, "arrived_at")
    )
    file_metadata = files.select(
        "source_file", "file_format", "size_bytes", "arrived_at"
    )
    load_date = date.fromisoformat(day)
    for name, df in {"landed_courses": records, "landed_files": file_metadata}.items():
        audited = add_audit_columns(df, load_date, process_id, at)
        lake.bronze.table(name).replace_partition(
            audited, load_date=load_date, load_no=load_no
        )
