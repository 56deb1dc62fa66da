"""Parse CSV, JSON and XML records from a string column with one record per line.

Parsing line by line keeps a malformed record from affecting adjacent ones, and preserves the raw
text for quarantine. Spark's parsers are too permissive for a bronze layer (for example, they accept
trailing text after a record), so each is paired with extra validation.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from courselake.functions.text import empty_as_null, trim_whitespace
from courselake.schemas import TEXT, build_schema

_CSV_FIELD = r',("(?:[^"]++|"")*+"?+[^,]*+|[^,]*+)'
_CSV_QUOTES = r'\A"((?:[^"]++|"")*+)"?'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_JSON_STRING = f'"{_JSON_CHARACTERS}"'
_FLAT_JSON_MEMBER = rf"\G\s*+[{{,]\s*+{_JSON_STRING}\s*+:\s*+({_JSON_STRING}|[\w.+-]++)"
_JSON_TOKEN = rf'{_JSON_STRING}|[\[\]{{}},:]|[^"\[\]{{}},:]++'

_EMPTY_XML_TAG_END = r"""(?:[^/>"']|"[^"]*+"|'[^']*+')*+/>"""


def csv_field_count(line: Column) -> Column:
    """Return the number of fields that :func:`csv_fields` produces."""
    return F.size(_raw_csv_fields(line))


def csv_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array.

    A double-quoted field may contain commas, a doubled quote inside it is an escaped quote, and an
    unclosed quote extends to the end of the line. Backslashes and other quotes are literal.
    """

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_replace(field, _CSV_QUOTES, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), content).otherwise(field)

    unquoted_fields = F.transform(_raw_csv_fields(line), unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _raw_csv_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one valid JSON object."""
    starts_with_object = _json_members(line).isNotNull()
    no_trailing_text = F.json_array_length(
        F.concat(F.lit("["), line, F.lit(",0]"))
    ).eqNullSafe(2)
    return trim_whitespace(line).endswith("}") & no_trailing_text & starts_with_object


def parse_json(
    lines_df: DataFrame, column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Filter to lines that are a single JSON object and extract ``fields`` as string columns.

    ``fields`` maps column names to top-level keys; duplicate keys use the last value. Strings are
    unescaped. Other values are extracted verbatim, because Spark's parser would turn ``4.50`` into
    ``4.5``.
    """
    line = F.col(column)

    def extract_value(key: str) -> Column:
        index = (F.size("_parsed") - F.array_position("_keys_from_end", key)).cast(
            "int"
        )
        parsed = F.get("_parsed", index)
        raw = F.get("_written", index)
        return F.when(~raw.startswith('"') & parsed.isNotNull(), raw).otherwise(parsed)

    temp_cols = {
        "_keys_from_end": F.reverse(F.map_keys("_members")),
        "_parsed": F.map_values("_members"),
        "_written": _raw_json_values(line, F.size("_members")),
    }
    return (
        lines_df.filter(is_json_object(line))
        .withColumn("_members", _json_members(line))
        .withColumns(temp_cols)
        .withColumns({name: extract_value(key) for name, key in fields.items()})
        .drop("_members", *temp_cols)
    )


def _json_members(text: Column) -> Column:
    """Parse a JSON object into a string map, keeping order and duplicate keys; null if invalid."""
    return F.from_json(text, MapType(TEXT, TEXT), _STRICT_JSON)


def _raw_json_values(line: Column, member_count: Column) -> Column:
    """Extract the raw text of each top-level value in a valid JSON object.

    Flat objects are handled by a regex. Others are scanned token by token while tracking nesting
    depth: a value spans from a top-level colon to the next top-level comma or closing brace.
    """

    def build_state(
        depth: Column, pos: Column, start: Column, values: Column
    ) -> Column:
        fields = {"depth": depth, "at": pos, "start": start, "values": values}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def consume_token(state: Column, token: Column) -> Column:
        depth, pos, start, values = (
            state[name] for name in ("depth", "at", "start", "values")
        )
        updated_values = F.array_append(
            values, trim_whitespace(F.substring(line, start, pos - start))
        )
        return build_state(
            depth + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int"),
            pos + F.length(token),
            F.when((depth == 1) & (token == ":"), pos + 1).otherwise(start),
            F.when((depth == 1) & token.isin(",", "}"), updated_values).otherwise(
                values
            ),
        )

    flat_values = F.regexp_extract_all(line, F.lit(_FLAT_JSON_MEMBER))
    initial_state = build_state(
        F.lit(0), F.lit(1), F.lit(1), F.array().cast("array<string>")
    )
    final_state = F.aggregate(
        F.regexp_extract_all(line, F.lit(_JSON_TOKEN), 0), initial_state, consume_token
    )
    return F.when(F.size(flat_values) == member_count, flat_values).otherwise(
        final_state["values"]
    )


def json_value_kinds(lines_df: DataFrame, column: str) -> DataFrame:
    """Return ``field_name`` and inferred type (``kind``) per top-level key of each JSON object.

    ``kind`` is string, struct, array, boolean, bigint or double, or null for a JSON null. Duplicate
    keys within an object use the last value. Lines that are not JSON objects are skipped.
    """
    line = F.col(column)
    # Prefix every string, including keys, with "s" to distinguish "12" from 12 after parsing.
    prefixed_line = F.regexp_replace(line, f'"({_JSON_CHARACTERS})"', '"s$1"')
    is_last = F.array_position("keys_from_end", F.col("key")) + F.col("pos") == F.col(
        "key_count"
    )
    members_df = (
        lines_df.filter(is_json_object(line))
        .select(_json_members(prefixed_line).alias("members"))
        .withColumn("keys_from_end", F.reverse(F.map_keys("members")))
        .select(
            "keys_from_end",
            F.size("members").alias("key_count"),
            F.posexplode("members"),
        )
        .filter(is_last)
    )
    value = F.col("value")
    inferred_type = (
        F.when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.rlike(r"\A-?[0-9]+\z") & value.try_cast("long").isNotNull(), "bigint"
        )
        .when(value.isNotNull(), "double")
    )
    return members_df.select(
        F.substr("key", F.lit(2)).alias("field_name"), inferred_type.alias("kind")
    )


def _xml_children(line: Column, tag: str, children: list[str]) -> Column:
    """Parse the line into a single-element array holding the text values of ``children``.

    Returns null unless the line is exactly one well-formed ``tag`` element. Spark's parser stops
    after the first element, so the line is wrapped in an outer element with a trailing sentinel
    child that confirms the whole line was parsed.
    """
    record_schema = build_schema(**dict.fromkeys(children, ArrayType(TEXT)))
    wrapped = F.concat(
        F.lit("<whole-line>"), line, F.lit("<line-end>1</line-end></whole-line>")
    )
    schema = build_schema(
        **{tag: ArrayType(record_schema), "line-end": TEXT, "_corrupt_record": TEXT}
    )
    escaped_tag = re.escape(tag)
    has_root_tag = line.rlike(
        rf"(?s)\A\s*<{escaped_tag}(?=[\s/>])(?:.*</{escaped_tag}\s*>|{_EMPTY_XML_TAG_END})\s*\z"
    )
    # Filter a single-element array so that all three checks share one parse.
    valid_records = F.filter(
        F.array(F.from_xml(wrapped, schema)),
        lambda parsed: parsed["_corrupt_record"].isNull()
        & parsed["line-end"].isNotNull()
        & (F.size(parsed[tag]) == 1),
    )
    return F.when(has_root_tag, F.get(valid_records, 0)[tag])


def is_xml_element(line: Column, tag: str) -> Column:
    """Check whether the line is exactly one well-formed XML element named ``tag``."""
    return _xml_children(line, tag, ["any"]).isNotNull()


def parse_xml(
    lines_df: DataFrame, column: str, tag: str, fields: Mapping[str, str]
) -> DataFrame:
    """Filter to lines that are a single ``tag`` element and extract ``fields`` as string columns.

    ``fields`` maps column names to child elements. Each value is the trimmed text of the first
    matching child, or null if empty. Spark's XML parser matches names case-insensitively and keeps
    nested markup in values, so the few affected lines fall back to the slower XPath.
    """
    line = F.col(column)
    children = list(fields.values())
    child_pattern = "|".join(map(re.escape, children))
    has_ambiguous_tag = line.rlike(
        rf"<(?!(?:{child_pattern})[\s/>])(?:[\w.-]+:)?(?i:{child_pattern})[\s/>]"
    )

    def extract_value(child: str) -> Column:
        text = F.get(F.col("_record")[child], 0)
        xpath_text = F.xpath_string(line, F.lit(f"/{tag}/{child}"))
        return F.when(
            F.col("_has_lookalike") | text.contains("<"), xpath_text
        ).otherwise(text)

    return (
        lines_df.withColumn("_record", F.explode(_xml_children(line, tag, children)))
        .withColumn("_has_lookalike", has_ambiguous_tag)
        .withColumns(
            {
                name: trim_whitespace(extract_value(child))
                for name, child in fields.items()
            }
        )
        .withColumns({name: empty_as_null(name) for name in fields})
        .drop("_record", "_has_lookalike")
    )
