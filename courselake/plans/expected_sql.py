"""DuckDB SQL fragments shared by the ``expected_sql`` modules."""

_NUMBER_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"


def as_int(expr: str) -> str:
    """Return SQL that parses a string as a 32-bit integer."""
    integer_part = f"TRY_CAST(split_part(trim({expr}, ' '), '.', 1) AS INTEGER)"
    return f"CASE WHEN regexp_full_match({expr}, {_NUMBER_PATTERN}) THEN {integer_part} END"


def as_double(expr: str) -> str:
    """Return SQL that parses a string as a double."""
    return f"CASE WHEN regexp_full_match({expr}, {_NUMBER_PATTERN}) THEN TRY_CAST({expr} AS DOUBLE) END"


def lower(expr: str) -> str:
    """Return SQL that lowercases a string.

    Preserves the dot of a dotted capital I (U+0130), as Unicode specifies; DuckDB would drop it.
    """
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields."""
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: CASE WHEN f[1] = '"'
            THEN replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"') ELSE f END)"""


def header_names(line: str) -> str:
    """Return SQL that parses a CSV header into a list of lowercase names."""
    fields = csv_fields(f"regexp_replace({line}, '^\\x{{FEFF}}', '')")
    return f"list_transform({fields}, lambda n: lower(trim(n, ' ')))"


IS_JSON_OBJECT = (
    "CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' ELSE false END"
)

IS_COMPLETE = f"""(course_index IS NOT NULL AND title IS NOT NULL AND summary IS NOT NULL
    AND stars IS NOT NULL AND rating IS NOT NULL AND link IS NOT NULL
    AND {as_int("enrollment")} IS NOT NULL)"""

NEWEST_LOAD_FIRST = "ORDER BY exported_at DESC, record_id DESC"
NEWEST_CHANGE_FIRST = "ORDER BY changed_at DESC, change_id DESC"
IS_VALID_CHANGE = "link IS NOT NULL AND change_type IN ('insert', 'update', 'delete')"

LATEST_VALID_CHANGES = f"""
SELECT * FROM course_changes WHERE {IS_VALID_CHANGE}
QUALIFY row_number() OVER (PARTITION BY link {NEWEST_CHANGE_FIRST}) = 1
"""
