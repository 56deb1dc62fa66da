"""Streaming jobs that incrementally update silver tables."""

from pyspark.sql import DataFrame

from courselake.operators.joins import lookup_join
from courselake.operators.sizing import with_accurate_size_stats
from courselake.plans.bronze.history import latest_per_link
from courselake.plans.pages.fields import parse_latest_course_fields
from courselake.plans.silver import merge, transform
from courselake.schemas import SILVER_COLUMNS
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize
from courselake.streaming.batches import MergedTable, for_each_batch


def upsert_current_courses(
    lake: Lake, loads: DataFrame, pages: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert the latest valid row for each course into ``silver.courses_current``.

    ``pages`` is read once at startup. Invalid rows are written to
    ``silver.courses_current_quarantine`` with their rejection reason.
    """
    current = MergedTable.keyed(lake.silver, "courses_current", "link", latest_per_link)
    quarantine = lake.silver.table("courses_current_quarantine")
    page_fields = materialize(parse_latest_course_fields(pages))
    validation_fields = page_fields.select(
        "link", "page_usable", "written_course_rating"
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        _, rejected = transform.split_valid_and_rejected(
            transform.enrich_by_url(batch, validation_fields)
        )
        quarantine.replace_partition(rejected, batch_no=batch_no)
        # All rows for a link join to the same page, so only the latest complete row needs enriching.
        latest = latest_per_link(transform.drop_incomplete(batch))
        typed = transform.cast_course_columns(
            transform.enrich_by_url(latest, page_fields)
        )
        published = typed.filter(transform.is_published())
        current.add(
            published.select("record_id", "exported_at", *SILVER_COLUMNS), batch_no
        )

    for_each_batch(
        loads, write_batch, lake.checkpoint("courses_current"), current.table, every
    )
    return current.merge_pending()


def apply_changes(
    lake: Lake, changes: DataFrame, every: str | None = None
) -> DataFrame:
    """Apply a stream of changes to ``silver.courses``, which must exist.

    ``silver.streamed_decisions`` stores each course's latest change, including delete tombstones,
    so a late change cannot overwrite a newer one or restore a deleted course. Invalid changes go
    to ``silver.courses_rejected_changes``. Returns the courses, each with its ``change_id``.
    """
    quarantine = lake.silver.table("courses_rejected_changes")
    latest_changes = MergedTable.keyed(
        lake.silver, "streamed_decisions", "link", merge.deciding_changes
    )

    def apply_pending(existing: DataFrame, pending: DataFrame) -> DataFrame:
        changed_links = with_accurate_size_stats(pending.select("link").distinct())
        updates = with_accurate_size_stats(
            lookup_join(latest_changes.read(), changed_links, ["link"], "semi")
        )
        return merge.apply_latest_changes(existing, updates).drop("change_id")

    courses = MergedTable(lake.silver, "courses", apply_pending)

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        valid, invalid = merge.validate_changes(batch)
        quarantine.replace_partition(invalid, batch_no=batch_no)
        batch_changes = materialize(merge.deciding_changes(valid))
        latest_changes.add(batch_changes, batch_no)
        courses.add(batch_changes, batch_no)

    for_each_batch(
        changes,
        write_batch,
        lake.checkpoint("course_changes"),
        courses.increments,
        every,
    )
    return merge.with_change_ids(courses.merge_pending(), latest_changes.read())
