"""Element extraction from a column of HTML pages.

Real pages are not well-formed XML and elements nest, so neither Spark's XPath nor its regular
expression functions can do this. Each page is scanned once, in Arrow batches, for all selectors.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from html import entities, unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from courselake.operators.arrow import map_small_batches
from courselake.operators.sizing import repartition_small_input

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The HTML elements that never have content or an end tag.
_VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?!(?i:script|style)[\s/>]) (/?[a-zA-Z]{_TAG_BODY}) >    # a tag; only these are captured
      | (?i:script|style) {_TAG_BODY} (?<=/) >
      | (?i:script)(?=[\s/>]) {_TAG_BODY} .*? </(?i:script)(?=[\s/>]) [^>]*+ >?
      | (?i:style)(?=[\s/>]) {_TAG_BODY} .*? </(?i:style)(?=[\s/>]) [^>]*+ >?
      | !-- .*? -->
      | (?:/?[a-zA-Z]|!--) .*    # any of the above, cut off by the end of the page
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"(/?)([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|\w++(?!=);?)", re.ASCII)
# Eight significant digits already exceed the Unicode range, so further digits can be dropped.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_OPENS, _CLOSES, _STANDS_ALONE = range(3)
# Pages and their matches use several times more memory as Python objects than in Arrow.
_CHUNK_BYTES = 2**19
_MAX_CACHED_CHARACTERS = 2**18
_MAX_CACHED_TAGS = 1024


@dataclass(frozen=True)
class Selector:
    """Specifies which elements to match and what to extract from them.

    An element matches on its lower-case ``tag`` and, if given, on having the class ``has_class``
    or exactly ``classes`` as its class attribute. Its text, including that of descendants, is
    extracted unless ``attribute`` is set.
    """

    tag: str
    has_class: str | None = None
    classes: str | None = None
    attribute: str | None = None

    def accepts(self, class_attribute: str) -> bool:
        """Return whether the class attribute satisfies this selector's class filters."""
        return self.classes in (None, class_attribute) and (
            self.has_class is None or self.has_class in class_attribute.split()
        )


def find_elements(
    pages: DataFrame, selectors: Mapping[str, Selector], column: str = "html"
) -> DataFrame:
    """Replace the HTML column with one array of matches per selector, in document order.

    Nested matches are all returned. Comments, scripts and styles are skipped. An unclosed element
    ends with its parent or the page, entities are decoded, a missing attribute yields a null
    item, and a null page has no matches. Malformed markup never fails the job.

    Regardless of page count, a task receives about 2.5 MB of pages per batch and processes them
    in 0.5 MB chunks. Larger pages are never split.
    """
    passthrough_schema = pages.drop(column).schema
    match_fields = [StructField(name, ArrayType(StringType())) for name in selectors]
    schema = StructType([*passthrough_schema, *match_fields])
    column_names = schema.names
    selector_list = list(selectors.values())

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_tag = _TagCache(selector_list).__getitem__
        for chunk in _chunk_batches(batches):
            *passthrough_cols, bodies = chunk.columns
            page_matches = [
                _scan_page(
                    (body or b"").decode(errors="replace"),
                    parse_tag,
                    len(selector_list),
                )
                for body in bodies.to_pylist()
            ]
            arrays = [
                pa.array(matches, pa.list_(pa.string()))
                for matches in zip(*page_matches)
            ]
            yield pa.record_batch([*passthrough_cols, *arrays], column_names)

    binary_pages = pages.select(*passthrough_schema.names, F.col(column).cast("binary"))
    return map_small_batches(
        repartition_small_input(binary_pages), column, scan_batches, schema
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with about ``_CHUNK_BYTES`` in the last column."""
    for batch in batches:
        start = chunk_bytes = 0
        for end, size in enumerate(pc.binary_length(batch.columns[-1]).to_pylist(), 1):
            chunk_bytes += size or 0
            if chunk_bytes >= _CHUNK_BYTES or end == len(batch):
                yield batch[start:end]
                start, chunk_bytes = end, 0


class _TagCache(dict):
    """Caches :func:`_parse_tag` results by tag source, since most tags repeat across pages.

    A single tag can embed an entire image, so both total length and entry count are capped.
    """

    def __init__(self, selectors: Sequence[Selector]):
        self._selectors, self._characters = selectors, 0

    def __missing__(self, source: str | None) -> tuple[int, str, list, list]:
        tag = _parse_tag(source, self._selectors)
        length = len(source or "")
        if length > _MAX_CACHED_CHARACTERS:
            return tag
        if (
            self._characters + length > _MAX_CACHED_CHARACTERS
            or len(self) == _MAX_CACHED_TAGS
        ):
            self.clear()
            self._characters = 0
        self[source] = tag
        self._characters += length
        return tag


def _parse_tag(
    source: str | None, selectors: Sequence[Selector]
) -> tuple[int, str, list, list]:
    """Return a tag's type and name, the indices of selectors that capture its element's text, and
    ``(index, value)`` pairs for selectors whose value is known from the tag alone."""
    if source is None:
        return _STANDS_ALONE, "", [], []
    name_match = _TAG_NAME.match(source)
    name = name_match[2].lower()
    if name_match[1]:
        return _CLOSES, name, [], []
    attributes, end = {}, name_match.end()
    for attr_match in _ATTRIBUTE.finditer(source, end):
        value = attr_match[2] or attr_match[3] or attr_match[4] or ""
        end = attr_match.end()
        if "&" in value:
            value = _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, value)
        attributes[attr_match[1].lower()] = value
    tag_type = (
        _STANDS_ALONE if name in _VOID_TAGS or source.endswith("/", end) else _OPENS
    )
    text_selectors, values = [], []
    for selector_idx, selector in enumerate(selectors):
        if selector.tag != name or not selector.accepts(attributes.get("class", "")):
            continue
        if selector.attribute:
            values.append((selector_idx, attributes.get(selector.attribute)))
        elif tag_type == _OPENS:
            text_selectors.append(selector_idx)
        else:
            values.append((selector_idx, ""))
    return tag_type, name, text_selectors, values


def _decode_entities(text: str) -> str:
    """Decode entities. ``unescape`` alone raises on a number with thousands of digits."""
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _decode_attribute_entity(found: re.Match) -> str:
    """Decode only complete entities in an attribute, so ``&copy=1`` in a URL stays intact."""
    return (
        _decode_entities(found[0])
        if found[1][0] == "#" or found[1] in entities.html5
        else found[0]
    )


def _scan_page(
    page: str, parse_tag: Callable, selector_count: int
) -> list[list[str | None]]:
    """Return each selector's matches in a single page."""
    tokens = _MARKUP.split(page)
    texts = [_decode_entities(text) if "&" in text else text for text in tokens[::2]]
    # Wrap the page in an unnamed root element whose end tag closes any elements left open.
    tags = [*map(parse_tag, tokens[1::2]), (_CLOSES, "", [], [])]
    open_tags = [""]
    open_counts = defaultdict(int, {"": 1})
    open_captures = []
    matches = [[] for _ in range(selector_count)]
    for position, (tag_type, name, text_selectors, values) in enumerate(tags, 1):
        if tag_type == _CLOSES:
            if not open_counts[name]:
                continue
            while (inner := open_tags.pop()) != name:
                open_counts[inner] -= 1
            open_counts[name] -= 1
            while open_captures and open_captures[-1][0] > len(open_tags):
                _, start, selector_matches, match_idx = open_captures.pop()
                selector_matches[match_idx] = "".join(texts[start:position])
            continue
        if tag_type == _OPENS:
            open_tags.append(name)
            open_counts[name] += 1
        if text_selectors:
            for selector_idx in text_selectors:
                selector_matches = matches[selector_idx]
                open_captures.append(
                    (len(open_tags), position, selector_matches, len(selector_matches))
                )
                selector_matches.append("")
        if values:
            for selector_idx, value in values:
                matches[selector_idx].append(value)
    return matches
