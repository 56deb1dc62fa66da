"""Tests for parsing HTML pages and CSV, JSON and XML lines. All malformed input is synthetic."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselake.operators import records
from courselake.operators.html import Selector, find_elements
from courselake.plans.bronze.ingest import infer_json_fields
from courselake.plans.pages.fields import parse_course_fields
from courselake.plans.pages.profile import PageField, PageProfile
from courselake.schemas import EXPORT_FIELDS
from tests import by_hand
from tests.support import values

HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<DIV Class='a  b'>",
        '<div class="ab">',
        "<div class=a>",
        "<div/>",
    ),
    *("<span>", "</span >", "<p>", "</p>", "<br>", "</img>", '<span\ntitle = "<div>">'),
    *(
        "<img>",
        "<img src>",
        "<img src=a/b/>",
        "<IMG alt='1 > 0' SRC='x&amp;y&lt &#65' />",
    ),
    *(
        "<!-- <div class=a> -->",
        "<script>'</div><span>'</script>",
        "<style>p>b{}</style>",
    ),
    "<script src='a.js'/>",
    *(
        "<!DOCTYPE html>",
        "<?php ?>",
        "<scripted>",
        "text",
        " ",
        "1 < 2",
        "&amp;lt;",
        "&#x27;é",
    ),
]
XML_FRAGMENTS = [
    *(
        "<Title>",
        "</Title>",
        "<Title>a</Title>",
        "<title>b</title>",
        "<Link> c </Link>",
        "<Link/>",
    ),
    *(
        "<Title>d<i>e</i> f</Title>",
        "<Stars><![CDATA[ <&> ]]></Stars>",
        "text",
        "&",
        "&lt;",
        " ",
    ),
    *("</course>", "<course>", "<!-- note -->"),
]


def given_batches(strategy):
    """Run a test on a few deterministic batches, so one Spark job covers many generated values."""

    def decorator(test_func):
        batch_settings = settings(
            max_examples=4,
            deadline=None,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        return batch_settings(
            given(texts=st.lists(strategy, min_size=120, unique=True))(test_func)
        )

    return decorator


def lines(spark, texts, column="raw_line"):
    return spark.createDataFrame([(text,) for text in texts], f"{column} string")


@given_batches(
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=4, max_size=14).map("".join)
)
def test_html_elements_match_stdlib_parser(spark, texts):
    selectors = {
        "carrying": Selector("div", has_class="a"),
        "exactly": Selector("div", classes="a"),
        "spans": Selector("span"),
        "images": Selector("img", attribute="src"),
    }
    pages_df = lines(spark, texts, "page").withColumn("html", F.col("page"))
    for row in find_elements(pages_df, selectors).collect():
        assert row.carrying == [e.text for e in by_hand.find(row.page, "div", "a")]
        assert row.exactly == [
            e.text for e in by_hand.find(row.page, "div") if e.classes == "a"
        ]
        assert row.spans == [e.text for e in by_hand.find(row.page, "span")]
        assert row.images == [
            e.attributes.get("src") for e in by_hand.find(row.page, "img")
        ]


def test_query_parameters_are_not_decoded_as_entities(spark):
    """This follows the HTML standard. Python's own parser does so only in recent versions."""
    pages_df = lines(spark, ["<img src='?a&amp;b&copy=1&region'>"], "html")
    elements_df = find_elements(pages_df, {"images": Selector("img", attribute="src")})
    assert values(elements_df, "images") == [["?a&b&copy=1&region"]]


def test_pathological_html_does_not_fail_or_hang(spark):
    suffixes = [
        "<img alt='a > b",
        "<!-- <span>",
        "<script><span>",
        "<![x[",
        "<a " * 50_000,
    ]
    suffixes += [
        "<!--" * 50_000,
        "<script>" * 50_000,
        "<b>" * 200_000 + "</i>" * 200_000,
    ]
    suffixes += ["</span>&#" + "9" * 5000]
    pages = [b"<span>ok" + suffix.encode() for suffix in suffixes] + [
        b"<span>ok</span>\xff\xfe"
    ]
    html_df = spark.createDataFrame([(page,) for page in pages], "html binary")
    elements_df = find_elements(
        html_df.select(F.col("html").cast("string")), {"spans": Selector("span")}
    )
    assert values(elements_df, "spans") == [["ok"]] * len(pages)


def test_numeric_entities_decode_by_value_regardless_of_zero_padding(spark):
    padded_pages = [
        f"<b>&#{'0' * zeros}65;&#1{'0' * zeros};" for zeros in (7, 200, 9000)
    ]
    pages_df = lines(spark, padded_pages, "html")
    assert (
        values(find_elements(pages_df, {"bold": Selector("b")}), "bold")
        == [["A\ufffd"]] * 3
    )


def test_custom_page_profile_parses_different_layout(spark):
    profile = PageProfile(
        {"cells": Selector("td")}, {"price": PageField("cells", -2, commas=".")}
    )
    pages_df = lines(
        spark, ["<td>x</td><td> 9,50 </td><td>EUR</td>", "<td>only</td>"], "html"
    )
    assert values(parse_course_fields(pages_df, profile)) == [
        (None, False),
        ("9.50", True),
    ]


CSV_FIELDS = st.one_of(
    st.text('a \\"é', max_size=4).filter(lambda field: not field.startswith('"')),
    st.text('a ,\\"', max_size=4).map(
        lambda field: '"' + field.replace('"', '""') + '"'
    ),
)
CSV_LINES = st.lists(CSV_FIELDS).map(",".join)


@given_batches(
    st.builds(lambda line, max_len: line[:max_len], CSV_LINES, st.integers(0, 30))
)
def test_csv_fields_match_stdlib_reader(spark, texts):
    line = F.col("raw_line")
    columns = [line, records.csv_fields(line), records.csv_field_count(line)]
    for text, fields, count in lines(spark, texts).select(columns).collect():
        assert fields == by_hand.parse_csv_line(text)
        assert count == len(fields)


XML_CONTENT = st.lists(st.sampled_from(XML_FRAGMENTS), max_size=4).map("".join)


@given_batches(XML_CONTENT.map("<course>{}</course>".format))
def test_xml_records_match_stdlib_parser(spark, texts):
    parsed_df = records.parse_xml(
        lines(spark, texts), "raw_line", "course", EXPORT_FIELDS
    )
    actual = {
        row.raw_line: by_hand.select_columns(row, *EXPORT_FIELDS)
        for row in parsed_df.collect()
    }
    assert actual == {
        text: record for text in texts if (record := by_hand.parse_xml_record(text))
    }


def test_parse_json_preserves_raw_value_text(spark):
    nested_json = '[{"k": ' * 50 + "1.50" + "}]" * 50
    raw_values = ["4.50", "1e3", "-0", "1E+400", "12345678901234567890123", "true"]
    raw_values += ['[1.50, {"b": "]"}]', "{ }", "[" * 40 + "]" * 40]
    expected = {f'{{"x":"\\"1", "a": {value}}}': value for value in raw_values} | {
        f'{{"x": {nested_json}, "a": 4.50, "y": 1}}': "4.50",
        f'{{"𝒳,:": {{"}}": {nested_json}}} , "a" :\t1e3 }}': "1e3",
        f'{{"a": {nested_json}, "x": []}}': nested_json,
        '{"a":1,"a":"last"}': "last",
        '{"a":1,"a":null}': None,
        '{"A":1}': None,
        ' { "x" : {"a": 1} , "\\u0061" : 2.0e0 } ': "2.0e0",
        '{"a":" [1] \\n"}': " [1] \n",
    }
    parsed_df = records.parse_json(lines(spark, expected), "raw_line", {"value": "a"})
    assert dict(values(parsed_df)) == expected


def test_parse_json_drops_lines_that_are_not_a_single_valid_object(spark):
    invalid = [
        '{"a":NaN}',
        '{"a":1,}',
        "{a:1}",
        '{"a":"\t"}',
        '{"a":1}] [{}',
        '{"a":1} {}',
        '"{}"',
    ]
    assert records.parse_json(
        lines(spark, invalid), "raw_line", {"value": "a"}
    ).isEmpty()


def test_infers_json_field_types(spark):
    texts = [
        '{"whole":1,"point":1.0,"exponent":1e2,"huge":9223372036854775808,"quoted":"1"}',
        '{"whole":-9223372036854775808,"twice":1,"twice":[],"none":null,"nested":{"a":1,"a":2}}',
        '{"Whole":true,"mixed":1,"":"true"}',
        '{"mixed":false}',
    ]
    assert values(infer_json_fields(lines(spark, texts))) == [
        ("", "string", 1),
        ("Whole", "boolean", 1),
        ("exponent", "double", 1),
        ("huge", "double", 1),
        ("mixed", "string", 2),
        ("nested", "struct", 1),
        ("none", "string", 0),
        ("point", "double", 1),
        ("quoted", "string", 1),
        ("twice", "array", 1),
        ("whole", "bigint", 2),
    ]
