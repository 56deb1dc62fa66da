"""Column lists and schema definitions for the course catalogue."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns from keyword arguments."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Maps each export column to its field name in the source systems.
EXPORT_FIELDS = {
    "course_index": "index",
    "title": "Title",
    "summary": "Summary",
    "enrollment": "Enrollment",
    "stars": "Stars",
    "rating": "Rating",
    "link": "Link",
}
EXPORT_COLUMNS = list(EXPORT_FIELDS)
BRONZE_COLUMNS = [*EXPORT_COLUMNS, "category"]

# ``rating`` is the number of ratings; the score is ``stars``.
EXPORT_TYPES = {
    "course_index": INT,
    "title": TEXT,
    "summary": TEXT,
    "enrollment": INT,
    "stars": DOUBLE,
    "rating": INT,
    "link": TEXT,
}

# Columns parsed from course pages. ``written_rating`` and ``written_course_rating`` are counts too.
PAGE_TYPES = {
    "instructor_tag": TEXT,
    "written_rating": INT,
    "total_students_author": INT,
    "latest_enroll": INT,
    "total_courses": INT,
    "instructor_rating": DOUBLE,
    "img_url": TEXT,
    "course_rating": DOUBLE,
    "written_course_rating": INT,
    "author_name": TEXT,
    "last_modified": TEXT,
}
PAGE_COLUMNS = list(PAGE_TYPES)
SILVER_COLUMNS = [*BRONZE_COLUMNS, *PAGE_COLUMNS, "created_timestamp"]

# Allowed types for each silver column. Where two are listed, legacy tables use the second.
SILVER_TYPES = {
    name: [dtype] for name, dtype in (EXPORT_TYPES | PAGE_TYPES).items()
} | {
    "course_index": [INT, LONG],
    "category": [TEXT],
    "created_timestamp": [TimestampType(), TIMESTAMP_NTZ],
}

# Sort keys that order each log table from oldest to newest.
LOAD_ORDER = ["exported_at", "record_id"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
CHANGE_ORDER = ["changed_at", "change_id"]
PROFILE_ORDER = ["observed_at", "profile_id"]

_RAW_EXPORT_TYPES = dict.fromkeys(EXPORT_COLUMNS, TEXT)

INPUT_TABLES = {
    "course_sources": build_schema(source_name=TEXT, category=TEXT, division=TEXT),
    "landing_lines": build_schema(
        file_name=TEXT,
        line_no=LONG,
        source_name=TEXT,
        file_format=TEXT,
        arrived_at=TIMESTAMP_NTZ,
        raw_line=TEXT,
    ),
    "course_assets": build_schema(
        file_name=TEXT, arrived_at=TIMESTAMP_NTZ, payload=BinaryType()
    ),
    "course_loads": build_schema(
        record_id=LONG,
        **_RAW_EXPORT_TYPES,
        category=TEXT,
        exported_at=TIMESTAMP_NTZ,
        loaded_at=TIMESTAMP_NTZ,
        process_id=TEXT,
        source_file=TEXT,
    ),
    "course_pages": build_schema(
        fetch_id=LONG,
        url=TEXT,
        fetched_at=TIMESTAMP_NTZ,
        http_status=INT,
        redirect_url=TEXT,
        html=TEXT,
        fetch_error=TEXT,
    ),
    "course_scrapes": build_schema(
        **(_RAW_EXPORT_TYPES | {"enrollment": INT}), category=TEXT, packed_data=TEXT
    ),
    "courses": build_schema(
        **(EXPORT_TYPES | {"course_index": LONG}),
        category=TEXT,
        **PAGE_TYPES,
        created_timestamp=TIMESTAMP_NTZ,
    ),
    "course_changes": build_schema(
        change_id=LONG,
        link=TEXT,
        change_type=TEXT,
        changed_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        title=TEXT,
        category=TEXT,
        enrollment=INT,
        stars=DOUBLE,
        rating=INT,
    ),
    "author_profiles": build_schema(
        profile_id=LONG,
        author_name=TEXT,
        observed_at=TIMESTAMP_NTZ,
        instructor_tag=TEXT,
        instructor_rating=DOUBLE,
        written_rating=INT,
        total_students_author=INT,
        total_courses=INT,
    ),
    "course_searches": build_schema(
        search_id=LONG, term=TEXT, searched_at=TIMESTAMP_NTZ
    ),
    "site_replies": build_schema(
        reply_id=LONG,
        url=TEXT,
        http_status=INT,
        redirect_url=TEXT,
        html=TEXT,
        fetch_error=TEXT,
    ),
}
