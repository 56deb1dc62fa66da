"""General-purpose DataFrame transformations."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from courselake.functions.numbers import lenient_cast


def union_all(dfs: Iterable[DataFrame], by_name: bool = True) -> DataFrame:
    """Union DataFrames by column name or position, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b) if by_name else a.union(b), dfs)


def apply_schema(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast the given columns in a single projection; invalid values become null."""
    source_schema = df.schema
    return df.withColumns(
        {
            name: (
                lenient_cast(F.col(name), dtype)
                if source_schema[name].dataType == StringType()
                else F.col(name).try_cast(dtype)
            )
            for name, dtype in column_types.items()
            if source_schema[name].dataType != dtype
        }
    )


def add_created_timestamp(
    df: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Add a constant ``created_timestamp`` column: ``created_at`` if given, else the query time."""
    return df.withColumn(
        "created_timestamp", F.lit(created_at) if created_at else F.current_timestamp()
    )


def add_audit_columns(
    df: DataFrame, load_date: date, process_id: str, loaded_at: datetime
) -> DataFrame:
    """Add the ``load_date``, ``process_id`` and ``loaded_at`` audit columns."""
    return df.withColumns(
        {
            "load_date": F.lit(load_date),
            "process_id": F.lit(process_id),
            "loaded_at": F.lit(loaded_at),
        }
    )


def get_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's sorted distinct dates. Low cardinality makes them safe to collect."""
    return sorted(df.agg(F.collect_set(column)).first()[0])
