"""Test queries with no SQL equivalent against plain Python on typical, edge-case and empty tables."""

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from courselake.plans.adhoc import queries as adhoc
from courselake.plans.pages import queries as pages
from courselake.plans.pages.expected_sql import RESOLVE_REDIRECTS
from courselake.plans.quality import queries as quality
from courselake.plans.silver import queries as silver
from courselake.plans.silver.expected_sql import APPLY_CHANGE_FEED
from courselake.plans.silver.transform import unpack_page_texts
from courselake.schemas import BRONZE_COLUMNS, PAGE_COLUMNS, SILVER_COLUMNS
from courselake.streaming import queries as streaming
from tests import by_hand
from tests.by_hand import page_texts, select_columns, parse_page_fields
from tests.support import assert_same_rows, read_rows, run_sql


def read_successful_pages(data_dir):
    return [
        page
        for page in read_rows(data_dir, "course_pages")
        if page["http_status"] == 200
    ]


def check_and_drop_timestamp(df, single_run=True):
    """Assert that created_timestamp is non-null (and constant for a single run), then drop it."""
    timestamp_col = F.col("created_timestamp")
    distinct_count, null_count = df.agg(
        F.count_distinct(timestamp_col), F.count_if(timestamp_col.isNull())
    ).first()
    assert null_count == 0 and (distinct_count <= 1 or not single_run)
    return df.drop("created_timestamp")


def test_extract_course_fields(spark, data_dir):
    expected = [
        select_columns(p, "fetch_id", "url") | page_texts(p["html"])
        for p in read_successful_pages(data_dir)
    ]
    assert_same_rows(pages.extract_course_fields(spark, data_dir), expected)


def test_extract_html_elements(spark, data_dir):
    def extract_elements(html):
        return {
            "title": [e.text for e in by_hand.find(html, "title")],
            "image": [e.attributes.get("src") for e in by_hand.find(html, "img")],
            "related": [
                e.attributes.get("href") for e in by_hand.find(html, "a", "related")
            ],
            "item": by_hand.extract_page_elements(html)["list_items"],
        }

    expected = [
        {
            "fetch_id": page["fetch_id"],
            "selector": selector,
            "match_no": match_no,
            "extracted": value,
        }
        for page in read_rows(data_dir, "course_pages")
        for selector, matches in extract_elements(page["html"]).items()
        for match_no, value in enumerate(matches)
    ]
    assert_same_rows(pages.extract_html_elements(spark, data_dir), expected)


def test_page_selector_health(spark, data_dir):
    page_counts, missing_counts = Counter(), Counter()
    for page in read_successful_pages(data_dir):
        day = page["fetched_at"].date()
        page_counts[day] += 1
        missing_counts.update(
            (day, name) for name in by_hand.find_missing_elements(page["html"])
        )
    expected = [
        {
            "fetch_date": day,
            "requirement": name,
            "page_count": total,
            "missing_count": missing_counts[day, name],
            "missing_share": missing_counts[day, name] / total,
        }
        for day, total in page_counts.items()
        for name in by_hand.find_missing_elements(None)
    ]
    assert_same_rows(pages.page_selector_health(spark, data_dir), expected)


def test_enrich_through_redirects(spark, data_dir):
    redirects_by_url = {
        row["url"]: row for row in run_sql(data_dir, RESOLVE_REDIRECTS).to_pylist()
    }
    pages_by_url = by_hand.group_successful_pages(read_successful_pages(data_dir))
    enrichment_columns = [
        "author_name",
        "latest_enroll",
        "course_rating",
        "written_course_rating",
    ]
    expected = []
    for link in {row["link"] for row in read_rows(data_dir, "course_loads")} - {None}:
        redirect = redirects_by_url.get(link, {"final_url": None, "hops": None})
        page = [{"fetch_id": None, "html": None}, *pages_by_url[redirect["final_url"]]][
            -1
        ]
        page_fields = select_columns(
            parse_page_fields(page_texts(page["html"])), *enrichment_columns
        ) | select_columns(page, "fetch_id")
        expected.append(
            {"link": link} | select_columns(redirect, "final_url", "hops") | page_fields
        )
    assert_same_rows(pages.enrich_through_redirects(spark, data_dir), expected)


def test_enrich_by_url(spark, data_dir):
    pages_by_url = by_hand.group_successful_pages(read_successful_pages(data_dir))
    expected = []
    for row in read_rows(data_dir, "courses"):
        page = parse_page_fields(
            page_texts([{"html": None}, *pages_by_url[row["link"]]][-1]["html"])
        )
        expected.append(
            select_columns(
                row,
                "category",
                "course_index",
                "link",
                "latest_enroll",
                "course_rating",
            )
            | {
                "page_enroll": page["latest_enroll"],
                "page_rating": page["course_rating"],
            }
        )
    assert_same_rows(adhoc.enrich_by_url(spark, data_dir), expected)


def test_packed_page_texts_round_trip(spark, data_dir):
    pages_by_url = by_hand.group_successful_pages(read_successful_pages(data_dir))
    expected = [
        {"link": url} | page_texts(fetches[-1]["html"])
        for url, fetches in pages_by_url.items()
    ]
    assert_same_rows(unpack_page_texts(adhoc.join_fields(spark, data_dir)), expected)


def test_build_silver_raw(spark, data_dir):
    classified_rows = by_hand.classify_bronze_rows(
        read_rows(data_dir, "course_loads"), read_successful_pages(data_dir)
    )
    expected = [
        select_columns(row, "record_id", *BRONZE_COLUMNS)
        | {"enrollment": by_hand.as_int(row["enrollment"])}
        | texts
        for row, texts, outcome in classified_rows
        if outcome != "incomplete"
    ]
    assert_same_rows(silver.build_silver_raw(spark, data_dir), expected)


def test_build_silver(spark, data_dir):
    expected = by_hand.silver_rows(
        read_rows(data_dir, "course_loads"), read_successful_pages(data_dir)
    )
    assert_same_rows(
        check_and_drop_timestamp(silver.build_silver(spark, data_dir)), expected
    )


def test_resume_silver_from_raw(spark, data_dir):
    def unpack(packed):
        fields = (
            packed[1:-1].split(",") if packed and packed[0] + packed[-1] == "[]" else []
        )
        if len(fields) < 11:
            return dict.fromkeys(PAGE_COLUMNS)
        while len(fields) > 11 and not fields[7].startswith(" "):
            fields[6:8] = [",".join(fields[6:8])]
        texts = map(by_hand.trim, [*fields[:10], ",".join(fields[10:])])
        return {
            name: None if text == "null" else text
            for name, text in zip(PAGE_COLUMNS, texts)
        }

    scrapes = read_rows(data_dir, "course_scrapes")
    parsed_rows = [
        by_hand.parse_course_row(row, unpack(row["packed_data"])) for row in scrapes
    ]
    expected = [
        row | {"published": (row["written_course_rating"] or 0) > 4}
        for row in parsed_rows
    ]
    assert_same_rows(
        check_and_drop_timestamp(silver.resume_silver_from_raw(spark, data_dir)),
        expected,
    )


def test_enrich_merged_courses(spark, data_dir):
    def sort_key(row):
        return [
            (row[n] is None, row[n])
            for n in ("category", "course_index", *SILVER_COLUMNS)
        ]

    courses = read_rows(data_dir, "courses")
    pages_by_url = by_hand.group_successful_pages(read_successful_pages(data_dir))
    first_course_by_link = {
        row["link"]: row for row in sorted(courses, key=sort_key, reverse=True)
    }
    listings = run_sql(data_dir, APPLY_CHANGE_FEED).to_pylist()
    unchanged_links = {row["link"] for row in listings if row["change_id"] is None}
    unchanged_metadata = {"change_id": None, "page_state": "kept"}
    expected = [
        row | unchanged_metadata for row in courses if row["link"] in unchanged_links
    ]
    for listing in (row for row in listings if row["link"] not in unchanged_links):
        link = listing["link"]
        row = first_course_by_link.get(link, dict.fromkeys(SILVER_COLUMNS)) | listing
        row["page_state"] = "carried" if link in first_course_by_link else "pending"
        if pages_by_url[link] and not by_hand.find_missing_elements(
            html := pages_by_url[link][-1]["html"]
        ):
            row |= parse_page_fields(page_texts(html))
            row |= {
                "created_timestamp": datetime(2024, 3, 19),
                "page_state": "enriched",
            }
        expected.append(row)
    expected = [
        row | {"published": (row["written_course_rating"] or 0) > 4} for row in expected
    ]
    assert_same_rows(silver.enrich_merged_courses(spark, data_dir), expected)


def test_append_daily_silver(spark, data_dir):
    def is_fetched_by_load_date(row, page):
        return page["fetched_at"].date() <= row["load_date"]

    records = {
        row["record_id"]: row for row in read_rows(data_dir, "course_loads")
    }.values()
    dated_records = [row | {"load_date": row["loaded_at"].date()} for row in records]
    passthrough_columns = ["record_id", "load_date"]
    expected = by_hand.silver_rows(
        dated_records,
        read_successful_pages(data_dir),
        *passthrough_columns,
        is_known=is_fetched_by_load_date,
    )
    assert_same_rows(
        check_and_drop_timestamp(silver.append_daily_silver(spark, data_dir)), expected
    )


def test_enrich_as_of_export(spark, data_dir):
    pages_by_url = by_hand.group_successful_pages(read_successful_pages(data_dir))
    expected = {}
    for row in read_rows(data_dir, "course_loads"):
        pages_as_of_export = [
            page
            for page in pages_by_url[row["link"]]
            if page["fetched_at"] <= row["exported_at"]
        ]
        page = (
            pages_as_of_export[-1] if pages_as_of_export else defaultdict(lambda: None)
        )
        expected[row["record_id"]] = (
            select_columns(row, "record_id", "link", "exported_at")
            | select_columns(page, "fetch_id", "fetched_at")
            | select_columns(
                parse_page_fields(page_texts(page["html"])), "latest_enroll"
            )
        )
    assert_same_rows(silver.enrich_as_of_export(spark, data_dir), expected.values())


def test_reconcile_layers(spark, data_dir):
    count_columns = [
        "bronze_rows",
        "incomplete",
        "no_page",
        "unusable_page",
        "few_ratings",
        "published",
    ]
    counts_by_category = defaultdict(Counter)
    loads = read_rows(data_dir, "course_loads")
    for row, _, outcome in by_hand.classify_bronze_rows(
        loads, read_successful_pages(data_dir)
    ):
        counts_by_category[row["category"]].update(["bronze_rows", outcome])
    expected = [
        {"category": category} | select_columns(counts, *count_columns)
        for category, counts in counts_by_category.items()
    ]
    assert_same_rows(quality.reconcile_layers(spark, data_dir), expected)


def test_quarantine_corrupt_lines(spark, data_dir, lake):
    lines = read_rows(data_dir, "landing_lines")
    known_sources = {
        source["source_name"] for source in read_rows(data_dir, "course_sources")
    }
    headers = {
        row["file_name"]: row["raw_line"] for row in lines if row["line_no"] == 1
    }

    def is_data_line(file_format, line_no, raw_line, **_):
        is_wrapper = raw_line.startswith("<?xml") or raw_line in (
            "<courses>",
            "</courses>",
        )
        is_header_or_wrapper = {"csv": line_no == 1, "xml": is_wrapper}.get(file_format)
        return raw_line.strip(" ") and not is_header_or_wrapper

    def get_quarantine_reason(file_name, source_name, file_format, raw_line, **_):
        header = headers.get(file_name)
        expected_field_count = header is not None and len(
            by_hand.parse_csv_line(header)
        )
        checks = {
            "unknown_source": source_name not in known_sources,
            "unknown_format": file_format not in ("csv", "json", "xml"),
            "open_quote": file_format == "csv" and raw_line.count('"') % 2,
            "repeated_header": file_format == "csv" and raw_line == header,
            "field_count": file_format == "csv"
            and len(by_hand.parse_csv_line(raw_line)) != expected_field_count,
            "bad_json": file_format == "json" and not by_hand.is_json_object(raw_line),
            "bad_xml": file_format == "xml" and not by_hand.parse_xml_record(raw_line),
        }
        return next((name for name, failed in checks.items() if failed), None)

    data_lines = [row for row in lines if is_data_line(**row)]
    output_columns = ["file_name", "line_no", "file_format", "raw_line"]
    corrupt_lines = [
        select_columns(row, *output_columns) | {"reason": get_quarantine_reason(**row)}
        for row in data_lines
        if get_quarantine_reason(**row)
    ]
    assert_same_rows(
        quality.quarantine_corrupt_lines(spark, data_dir, lake), corrupt_lines
    )
    accepted_lines = [row for row in data_lines if not get_quarantine_reason(**row)]
    assert_same_rows(lake.bronze.table("accepted_lines").read(), accepted_lines)


def test_stream_silver(spark, data_dir):
    loads = read_rows(data_dir, "course_loads")
    rows = by_hand.silver_rows(
        loads, read_successful_pages(data_dir), "record_id", "exported_at"
    )
    rows.sort(key=lambda row: (row["exported_at"], row["record_id"]))
    expected = {row["link"]: row for row in rows}.values()
    assert_same_rows(
        check_and_drop_timestamp(streaming.stream_silver(spark, data_dir), False),
        expected,
    )


def test_stream_page_growth(spark, data_dir):
    expected = []
    for url, fetches in by_hand.group_successful_pages(
        read_successful_pages(data_dir)
    ).items():
        enrollments = [
            parse_page_fields(page_texts(page["html"]))["latest_enroll"]
            for page in fetches
        ]
        raw_readings = zip((page["fetched_at"] for page in fetches), enrollments)
        if readings := [reading for reading in raw_readings if reading[1] is not None]:
            expected.append(
                {"url": url, "readings": len(readings)}
                | dict(zip(["first_at", "first_enroll"], readings[0]))
                | dict(zip(["latest_at", "latest_enroll"], readings[-1]))
                | {"increased_count": readings[-1][1] - readings[0][1]}
            )
    assert_same_rows(streaming.stream_page_growth(spark, data_dir), expected)
