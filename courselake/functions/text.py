"""Column expressions for strings and string arrays."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_WHITESPACE = " \t\n\v\f\r"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace, including line breaks."""
    return F.btrim(text, F.lit(_ASCII_WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_commas(text: Column | str, replacement: str = "") -> Column:
    """Remove all commas, or replace them with ``replacement``."""
    return F.replace(text, F.lit(","), F.lit(replacement))


def split_fields(text: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, preserving empty fields and whitespace."""
    return F.split(text, re.escape(separator))


def array_item(items: Column | str, index: int) -> Column:
    """Return the item at a zero-based index (from the end if negative); null if out of bounds."""
    if index >= 0:
        return F.get(items, index)
    return F.try_element_at(items, F.lit(index))


def drop_empty_items(items: Column | str) -> Column:
    """Strip commas from each item and drop empty results. Whitespace-only items are kept."""
    return F.array_remove(F.transform(items, lambda item: strip_commas(item)), "")


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def contains_pattern(text: Column | str, term: str, literal: bool = False) -> Column:
    """Check whether the lowercased text contains ``term``.

    By default the term is used as a LIKE pattern: ``%`` matches any sequence of characters, ``_``
    matches one, and uppercase letters never match. With ``literal``, the term is lowercased and
    wildcards are disabled.
    """
    if literal:
        return F.lower(text).contains(F.lower(F.lit(term)))
    return F.lower(text).like("%" + term.replace("\\", "\\\\") + "%")


def file_extension(path: Column | str) -> Column:
    """Return the lowercased extension after the file name's last dot; empty if there is no dot."""
    name = F.substring_index(path, "/", -1)
    return F.when(
        name.contains("."), F.lower(F.substring_index(name, ".", -1))
    ).otherwise("")
