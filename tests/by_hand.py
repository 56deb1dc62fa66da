"""Row-by-row reference implementation of page parsing and silver rules, using stdlib parsers."""

import csv
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser
from xml.etree import ElementTree

from courselake.schemas import (
    BRONZE_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_FIELDS,
    PAGE_COLUMNS,
)

MIN_ELEMENT_COUNTS = {"list_items": 4, "images": 2, "spans": 7}


@dataclass
class Element:
    tag: str
    attributes: dict
    text: str = ""

    @property
    def classes(self):
        return self.attributes.get("class", "")


class _ElementCollector(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.elements, self.open = [], []

    def handle_startendtag(self, tag, attrs):
        self.elements.append(Element(tag, {name: value or "" for name, value in attrs}))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not self.cdata_elem:
            for element in self.open:
                element.text += data


@cache
def elements(html):
    collector = _ElementCollector()
    collector.feed(html or "")
    collector.close()
    return collector.elements


def find(html, tag, css_class=None):
    matches = (element for element in elements(html) if element.tag == tag)
    return [
        element
        for element in matches
        if not css_class or css_class in element.classes.split()
    ]


def extract_page_elements(html):
    def find_texts(tag, css_class=None, exact_classes=None):
        return [
            e.text
            for e in find(html, tag, css_class)
            if not exact_classes or e.classes == exact_classes
        ]

    author_classes = (
        "ud-btn ud-btn-large ud-btn-link ud-heading-md ud-text-sm ud-instructor-links"
    )
    job_title_classes = "ud-text-md instructor--instructor__job-title--3iHjg"
    rating_classes = "ud-heading-sm star-rating-module--rating-number--2xeHu"
    return {
        "author_name": find_texts("a", exact_classes=author_classes),
        "course_rating": find_texts("span", exact_classes=rating_classes),
        "images": [image.attributes.get("src") for image in find(html, "img")],
        "instructor_tag": find_texts("div", exact_classes=job_title_classes),
        "last_modified": find_texts("div", "last-update-date"),
        "latest_enroll": find_texts("div", "enrollment"),
        "list_items": find_texts("div", "ud-block-list-item-content"),
        "spans": [text for text in find_texts("span") if text.strip(",")],
    }


def find_missing_elements(html):
    return [
        name
        for name, matches in extract_page_elements(html).items()
        if len(matches) < MIN_ELEMENT_COUNTS.get(name, 1)
    ]


@cache
def page_texts(html):
    if find_missing_elements(html):
        return dict.fromkeys(PAGE_COLUMNS)
    page_elements = extract_page_elements(html)
    author_metric_columns = (
        "instructor_rating written_rating total_students_author total_courses".split()
    )
    raw_fields = {
        name: matches[0]
        for name, matches in page_elements.items()
        if name not in MIN_ELEMENT_COUNTS
    }
    raw_fields |= dict(zip(author_metric_columns, page_elements["list_items"][-4:]))
    raw_fields |= {
        "img_url": page_elements["images"][1],
        "written_course_rating": page_elements["spans"][6],
    }
    comma_replacements = {"instructor_tag": " ", "img_url": ",", "last_modified": ","}
    return {
        name: text and trim(text.replace(",", comma_replacements.get(name, "")))
        for name, text in raw_fields.items()
    }


def trim(text):
    return text.strip(" \t\n\v\f\r")


def as_double(text):
    return (
        float(text) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text or "") else None
    )


def as_int(text):
    number = as_double(text)
    return (
        int(number) if number is not None and -(2**31) <= int(number) < 2**31 else None
    )


def parse_page_fields(raw_fields):
    def find_first_match(pattern, name):
        return next(iter(re.findall(pattern, raw_fields[name] or "")), None)

    count_columns = ["written_rating", "total_students_author", "total_courses"]
    count_columns += ["latest_enroll", "written_course_rating"]
    month = find_first_match("Last updated ([0-9][0-9]?/[0-9]{4})", "last_modified")
    return {name: raw_fields[name] for name in PAGE_COLUMNS} | {
        **{name: as_int(find_first_match("[0-9]+", name)) for name in count_columns},
        "instructor_rating": as_double((raw_fields["instructor_rating"] or "")[:3]),
        "course_rating": as_double(raw_fields["course_rating"]),
        "last_modified": month and month.zfill(7),
    }


def parse_course_row(row, raw_fields):
    numeric_fields = {
        name: as_int(str(row[name]))
        for name in ("course_index", "enrollment", "rating")
    }
    numeric_fields["stars"] = as_double(row["stars"])
    return (
        select_columns(row, *BRONZE_COLUMNS)
        | numeric_fields
        | parse_page_fields(raw_fields)
    )


def select_columns(row, *names):
    return {name: row[name] for name in names}


def group_successful_pages(pages):
    """Group the pages fetched with HTTP 200 by URL, oldest first."""
    pages_by_url = defaultdict(list)
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"])):
        if page["http_status"] == 200:
            pages_by_url[page["url"]].append(page)
    return pages_by_url


def classify_bronze_rows(bronze, pages, is_known=lambda row, page: True):
    """Yield each bronze row with the raw fields of its latest known page and its outcome."""
    pages_by_url = group_successful_pages(pages)
    for row in bronze:
        known_pages = [
            page for page in pages_by_url[row["link"]] if is_known(row, page)
        ]
        raw_fields = page_texts(known_pages[-1]["html"] if known_pages else None)
        if (
            None in select_columns(row, *EXPORT_COLUMNS).values()
            or as_int(row["enrollment"]) is None
        ):
            yield row, raw_fields, "incomplete"
        elif not known_pages:
            yield row, raw_fields, "no_page"
        elif raw_fields["author_name"] is None:
            yield row, raw_fields, "unusable_page"
        elif (parse_page_fields(raw_fields)["written_course_rating"] or 0) <= 4:
            yield row, raw_fields, "few_ratings"
        else:
            yield row, raw_fields, "published"


def silver_rows(bronze, pages, *passthrough_columns, **options):
    return [
        select_columns(row, *passthrough_columns) | parse_course_row(row, raw_fields)
        for row, raw_fields, outcome in classify_bronze_rows(bronze, pages, **options)
        if outcome == "published"
    ]


def parse_csv_line(line):
    return next(csv.reader([line])) or [""]


def is_json_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def parse_xml_record(line):
    try:
        course = ElementTree.fromstring(line)
    except ElementTree.ParseError:
        return None
    children = {name: course.find(tag) for name, tag in EXPORT_FIELDS.items()}
    raw_fields = {
        name: "" if child is None else "".join(child.itertext())
        for name, child in children.items()
    }
    return (
        {name: trim(text) or None for name, text in raw_fields.items()}
        if course.tag == "course"
        else None
    )
