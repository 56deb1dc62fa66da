"""Row-level data quality rules, and validations that fail a job before it publishes bad data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.functions.text import matching_condition_names
from courselake.operators.relational import apply_schema

Rules = Mapping[str, Column]
"""Named conditions that a valid row must satisfy. A null result counts as a failure."""


class ValidationError(ValueError):
    """Raised when data fails validation and must not be processed or published."""


def _failure_conditions(rules: Rules) -> dict[str, Column]:
    return {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` and add a ``violations`` column, without dropping any rows.

    ``NAME:null`` marks a null in a non-nullable column, and ``NAME:type`` marks a failed cast.
    Raises :class:`ValidationError` if a declared column is missing from the input.
    """
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValidationError(
            f"the input lacks the declared columns {', '.join(missing)}"
        )
    flagged_df = df.withColumn(
        "_was_null", F.struct(*(F.isnull(n).alias(n) for n in schema.names))
    )
    violations = {}
    for field in schema:
        was_null = F.col("_was_null")[field.name]
        if not field.nullable:
            violations[f"{field.name}:null"] = was_null
        violations[f"{field.name}:type"] = ~was_null & F.isnull(field.name)
    typed_df = apply_schema(
        flagged_df, {field.name: field.dataType for field in schema}
    )
    return typed_df.withColumn("violations", matching_condition_names(violations)).drop(
        "_was_null"
    )


def count_failures(df: DataFrame, rules: Rules, key: Sequence[str] = ()) -> DataFrame:
    """Return ``checked_rows``, ``failed_rows`` and ``passed`` for each rule, in a single scan.

    If ``key`` is given, an extra ``key_unique`` rule fails every row with a duplicated key.
    """
    count_cols = {name: f"_failed_{i}" for i, name in enumerate(rules)}
    counts_df = df.groupBy(*key).agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(cond).alias(count_cols[name])
            for name, cond in _failure_conditions(rules).items()
        ),
    )
    failure_counts = {name: F.sum(count_col) for name, count_col in count_cols.items()}
    if key:
        failure_counts["key_unique"] = F.sum(F.when(F.col("_rows") > 1, F.col("_rows")))
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked_rows"),
            F.coalesce(failure_count, F.lit(0)).alias("failed_rows"),
        )
        for name, failure_count in failure_counts.items()
    ]
    return (
        counts_df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def quarantine(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Rejected rows list their failed rules in ``reasons``."""
    checked_df = df.withColumn(
        "reasons", matching_condition_names(_failure_conditions(rules))
    )
    is_valid = F.col("reasons") == ""
    return checked_df.filter(is_valid).drop("reasons"), checked_df.filter(~is_valid)


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the keys that occur more than once, with ``row_count`` and ``distinct_rows``.

    ``extra_aggs`` adds aggregates over each key's distinct rows. Nulls are treated as equal.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .filter(F.col("row_count") > 1)
    )


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Profile string columns per group: null, blank and exact distinct counts, max length, mode."""
    unpivoted_df = df.unpivot(group_col, list(columns), "column_name", "value")
    counts_df = unpivoted_df.groupBy(group_col, "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return counts_df.groupBy(group_col, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def require_none(offenders: DataFrame, problem: str) -> None:
    """Raise :class:`ValidationError` with a sample row if ``offenders`` is not empty."""
    sample_row = offenders.first()
    if sample_row is not None:
        raise ValidationError(f"{problem}, for example {sample_row.asDict()}")


def require_unique(df: DataFrame, key: Sequence[str], subject: str) -> None:
    """Raise :class:`ValidationError` if ``key`` is not unique."""
    duplicates_df = df.groupBy(*key).count().filter(F.col("count") > 1)
    require_none(duplicates_df, f"{subject} repeats its key")


def require_same_rows(expected: DataFrame, actual: DataFrame, subject: str) -> None:
    """Raise :class:`ValidationError` unless both inputs have the same rows, counting duplicates.

    Compares row counts and sums of row hashes, which takes one scan of each input and no shuffle.
    """
    hashes_df = _signed_hashes(expected, actual)
    diff_df = hashes_df.agg(
        F.sum("sign"), F.sum(F.col("hash").cast("decimal(19)") * F.col("sign"))
    )
    if any(diff_df.first()):
        raise ValidationError(f"{subject} does not hold the rows it was written from")


def require_contained(expected: DataFrame, actual: DataFrame, subject: str) -> None:
    """Raise :class:`ValidationError` if ``actual`` is missing expected rows, counting duplicates.

    Only row hashes are shuffled.
    """
    diff_df = (
        _signed_hashes(expected, actual)
        .groupBy("hash")
        .agg(F.sum("sign").alias("missing"))
    )
    require_none(diff_df.filter(F.col("missing") > 0), f"{subject} lacks rows")


def _signed_hashes(expected: DataFrame, actual: DataFrame) -> DataFrame:
    # Spark's hash functions skip nulls, so add null flags to distinguish (x, null) from (null, x).
    row_hash = F.xxhash64(
        *expected.columns, *(F.isnull(name) for name in expected.columns)
    )
    return expected.select(row_hash.alias("hash"), F.lit(1).alias("sign")).union(
        actual.select(row_hash, F.lit(-1))
    )
