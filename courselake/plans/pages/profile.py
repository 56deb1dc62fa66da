"""Selectors and field mappings for course pages. A new site layout needs only a new profile."""

from collections.abc import Mapping
from dataclasses import dataclass

from courselake.operators.html import Selector


@dataclass(frozen=True)
class PageField:
    """A field extracted from the element match at ``position`` (0-based; negative from the end).

    Commas in its text are replaced with ``commas``.
    """

    element: str
    position: int = 0
    commas: str = ""


@dataclass(frozen=True)
class PageProfile:
    """The named element selectors for a page and the fields extracted from their matches.

    For the elements in ``skip_empty``, matches that are empty or contain only commas are ignored.
    """

    elements: Mapping[str, Selector]
    fields: Mapping[str, PageField]
    skip_empty: tuple[str, ...] = ()

    def matches_needed(self, element: str) -> int:
        """Return the minimum number of matches needed to extract all of the element's fields."""
        positions = (
            field.position for field in self.fields.values() if field.element == element
        )
        return max((max(position + 1, -position) for position in positions), default=0)


# The tags, classes and positions that the course site's pages use.
COURSE_PAGE = PageProfile(
    elements={
        "instructor_tag": Selector(
            "div", classes="ud-text-md instructor--instructor__job-title--3iHjg"
        ),
        "list_items": Selector("div", has_class="ud-block-list-item-content"),
        "latest_enroll": Selector("div", has_class="enrollment"),
        "images": Selector("img", attribute="src"),
        "course_rating": Selector(
            "span", classes="ud-heading-sm star-rating-module--rating-number--2xeHu"
        ),
        "spans": Selector("span"),
        "author_name": Selector(
            "a",
            classes="ud-btn ud-btn-large ud-btn-link ud-heading-md ud-text-sm ud-instructor-links",
        ),
        "last_modified": Selector("div", has_class="last-update-date"),
    },
    fields={
        "instructor_tag": PageField("instructor_tag", commas=" "),
        "written_rating": PageField("list_items", -3),
        "total_students_author": PageField("list_items", -2),
        "latest_enroll": PageField("latest_enroll"),
        "total_courses": PageField("list_items", -1),
        "instructor_rating": PageField("list_items", -4),
        "img_url": PageField("images", 1, commas=","),
        "course_rating": PageField("course_rating"),
        "written_course_rating": PageField("spans", 6),
        "author_name": PageField("author_name"),
        "last_modified": PageField("last_modified", commas=","),
    },
    skip_empty=("spans",),
)

# Default selectors for listing the elements of any stored page.
PAGE_OUTLINE = {
    "title": Selector("title"),
    "image": COURSE_PAGE.elements["images"],
    "related": Selector("a", has_class="related", attribute="href"),
    "item": COURSE_PAGE.elements["list_items"],
}
