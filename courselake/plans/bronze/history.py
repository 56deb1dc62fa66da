"""Loading, point-in-time queries and archival for the bronze history of daily full exports."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.dates import ALL_DAYS, DayRange, utc_literal
from courselake.operators.changes import compare_snapshots
from courselake.operators.joins import lookup_join
from courselake.operators.layout import repartition_for_write
from courselake.operators.ordered import versions
from courselake.operators.quality import require_contained
from courselake.operators.ranking import latest_per_key
from courselake.operators.relational import get_distinct_dates
from courselake.operators.sizing import with_accurate_size_stats, get_shuffle_partitions
from courselake.schemas import LOAD_ORDER
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize

HISTORY_TABLE = "course_loads"
ARCHIVE_TABLE = "course_loads_archive"

_COMPARED_COLUMNS = ["category", "title", "summary", "enrollment", "stars", "rating"]
_BUCKETS_PER_PARTITION = 16


def with_load_date(loads: DataFrame) -> DataFrame:
    """Derive ``load_date`` from ``loaded_at``, unless that partition column already exists."""
    if "load_date" in loads.columns:
        return loads
    return loads.withColumn("load_date", F.to_date("loaded_at"))


def with_export_date(loads: DataFrame) -> DataFrame:
    """Derive ``export_date`` from ``exported_at``, independent of the load time."""
    return loads.withColumn("export_date", F.to_date("exported_at"))


def append_days(
    lake: Lake,
    loads: DataFrame,
    days: DayRange = ALL_DAYS,
    process_id: str | None = None,
) -> DataFrame:
    """Write the rows loaded on ``days`` to ``bronze.course_loads`` and return the table.

    Each day's partition is overwritten in full, so reruns and retries are idempotent and leave
    other partitions untouched. ``process_id`` tags the rows with the current run.
    """
    batch = with_load_date(loads).filter(days.covers("load_date"))
    if process_id is not None:
        batch = batch.withColumn("process_id", F.lit(process_id))
    history = lake.bronze.table(HISTORY_TABLE)
    history.replace_partitions(batch, ["load_date"])
    return history.read()


def latest_per_link(loads: DataFrame) -> DataFrame:
    """Return the most recently exported row for each course, dropping rows with a null link."""
    return latest_per_key(loads.filter(F.isnotnull("link")), ["link"], LOAD_ORDER)


def get_latest_exports(loads: DataFrame) -> DataFrame:
    """Return the current catalogue: the rows from each category's latest export date."""
    exports = with_export_date(loads)
    latest_dates = exports.groupBy("category").agg(
        F.max("export_date").alias("export_date")
    )
    return lookup_join(
        exports, with_accurate_size_stats(latest_dates), latest_dates.columns, "semi"
    ).drop("export_date")


def get_catalogue_as_of(loads: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest row for each course among those loaded at or before ``as_of``."""
    as_of_ts = utc_literal(as_of)
    is_loaded = (F.col("load_date") <= F.to_date(as_of_ts)) & (
        F.col("loaded_at") <= as_of_ts
    )
    return latest_per_link(with_load_date(loads).filter(is_loaded).drop("load_date"))


def deduplicate(loads: DataFrame) -> DataFrame:
    """Keep the latest row per course, category and export date, with the row count in ``copies``.

    Rows with a null link only count as duplicates when they are redeliveries of one ``record_id``.
    """
    fallback_key = F.when(F.isnull("link"), F.col("record_id"))
    keyed = with_export_date(loads).withColumn("unlinked", fallback_key)
    keys = ["link", "category", "export_date", "unlinked"]
    deduplicated = latest_per_key(keyed, keys, LOAD_ORDER, copies=F.count("*"))
    return deduplicated.select(*loads.columns, "copies")


def compute_daily_changes(loads: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive daily full exports.

    Each row includes the course's new values, which are null for a delete.

    Deduplication and the snapshot diff share one shuffle by link. That shuffle would send all rows
    of a hot key to one task, so the pass that collects the export dates also detects hash buckets
    skewed by duplicates. Only those buckets are deduplicated before the shuffle.
    """
    exports = with_export_date(loads)
    bucket = F.pmod(
        F.xxhash64("link"), _BUCKETS_PER_PARTITION * get_shuffle_partitions(loads)
    )
    bucket_stats = materialize(
        exports.groupBy("export_date", bucket.alias("bucket")).agg(
            F.count("link").alias("rows"),
            F.approx_count_distinct("link", rsd=0.1).alias("links"),
        )
    )
    keys = ["link", "export_date"]
    listings = exports.filter(F.isnotnull("link")).select(
        *keys, *LOAD_ORDER, *_COMPARED_COLUMNS
    )
    if skewed_buckets := _find_skewed_buckets(bucket_stats):
        deduplicated = latest_per_key(
            listings.filter(bucket.isin(skewed_buckets)), keys, LOAD_ORDER
        )
        listings = listings.filter(~bucket.isin(skewed_buckets)).unionByName(
            deduplicated
        )
    snapshots = latest_per_key(listings.repartition("link"), keys, LOAD_ORDER)
    dates = get_distinct_dates(bucket_stats, "export_date")
    return compare_snapshots(
        snapshots, "link", "export_date", dates, _COMPARED_COLUMNS
    ).select(
        "export_date",
        "link",
        "change_type",
        "changed_columns",
        F.col("old.record_id").alias("old_record_id"),
        F.col("new.record_id").alias("new_record_id"),
        *(f"new.{name}" for name in _COMPARED_COLUMNS),
    )


def _find_skewed_buckets(bucket_stats: DataFrame) -> list[int]:
    """Return the buckets that are mostly duplicates, and so worth deduplicating up front."""
    totals = bucket_stats.groupBy("bucket").agg(
        (F.sum("rows") > 2 * F.sum("links")).alias("is_crowded")
    )
    return [row.bucket for row in totals.filter("is_crowded").collect()]


def build_course_versions(
    loads: DataFrame, tracked_columns: tuple[str, ...] = ("title", "stars")
) -> DataFrame:
    """Build each course's SCD Type 2 history of ``tracked_columns``, with validity periods."""
    listings = loads.filter(F.isnotnull("link")).select(
        "link", *LOAD_ORDER, *tracked_columns
    )
    observations = latest_per_key(listings, ["link", "exported_at"], ["record_id"])
    return build_scd2_versions(observations, "link", tracked_columns)


def build_scd2_versions(
    observations: DataFrame, key: str, tracked_columns: tuple[str, ...]
) -> DataFrame:
    """Build SCD Type 2 versions, flagging the latest for each key as current.

    ``observations`` must be unique on ``key`` and ``exported_at``.
    """
    return versions(observations, key, "exported_at", tracked_columns).withColumns(
        {"version": F.col("version").cast("int"), "is_current": F.isnull("valid_to")}
    )


def archive_superseded(
    lake: Lake, cut_off: date, target_file_bytes: int = 512 * 2**20
) -> None:
    """Move rows loaded before ``cut_off`` to the archive, except each course's latest record.

    Only rows missing from the archive are appended. The history is rewritten without the
    superseded rows only after the archive is verified to contain them all, so a failure at any
    point, or a rerun, cannot lose or duplicate data.
    """
    history = lake.bronze.table(HISTORY_TABLE)
    archive = lake.bronze.table(ARCHIVE_TABLE)
    loads = history.read()
    is_old = F.col("load_date") < cut_off
    latest = latest_per_link(loads.select("link", "load_date", *LOAD_ORDER))
    retained_ids = materialize(latest.filter(is_old).select("record_id"))
    superseded = lookup_join(loads.filter(is_old), retained_ids, ["record_id"], "anti")
    retained = lookup_join(loads.filter(is_old), retained_ids, ["record_id"], "semi")

    def read_archived() -> DataFrame:
        return archive.read().filter(is_old).select(superseded.columns)

    missing = superseded.exceptAll(read_archived()) if archive.exists() else superseded
    repartitioned = repartition_for_write(
        missing, "load_date", history.rows_filling(target_file_bytes)
    )
    archive.append(repartitioned, ["load_date"], compression="zstd")
    require_contained(superseded, read_archived(), archive.name)
    history.replace(loads.filter(~is_old).unionByName(retained), ["load_date"])


def count_by_storage_tier(lake: Lake) -> DataFrame:
    """Count rows, distinct records and distinct courses per storage tier and load date."""
    active = lake.bronze.table(HISTORY_TABLE).read().withColumn("tier", F.lit("active"))
    archive = (
        lake.bronze.table(ARCHIVE_TABLE).read().withColumn("tier", F.lit("archive"))
    )
    return (
        active.unionByName(archive)
        .groupBy("tier", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_id").alias("record_count"),
            F.count_distinct("link").alias("link_count"),
        )
    )
