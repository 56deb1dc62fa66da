"""Parquet tables in the Spark catalog, supporting append, overwrite and partition overwrite."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from courselake.sources.files import Folder
from courselake.sources.versions import VersionedFolder

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)
_VIEW_COMMENT = "The published version of a lake table"


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"a catalog name may hold only letters, digits and underscores: {name!r}"
        )
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """A catalog database with an explicit storage location."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.location = location
        self._created = False
        self._tables = {}

    def create(self) -> None:
        """Create the database if it is missing; raise if it exists at a different location."""
        if self._created:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_literal(self.location)}"
        )
        actual_path = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        if (
            Folder(self.spark, actual_path).path
            != Folder(self.spark, self.location).path
        ):
            raise ValueError(
                f"database {self.name} lies at {actual_path}, not at {self.location}"
            )
        self._created = True

    def table(self, name: str) -> "Table":
        """Return a handle to the named table, which need not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(self, name)
        return self._tables[name]

    def stored_tables(self) -> list["Table"]:
        """List the tables at the database location, including any not registered in the catalog."""
        names = filter(
            _IDENTIFIER_PATTERN.fullmatch, Folder(self.spark, self.location).names()
        )
        return [table for table in map(self.table, names) if table.exists()]


@dataclass(frozen=True)
class TableFiles:
    """One version of a table: a folder of Parquet files, its schema and custom metadata."""

    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    notes: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version's files directly, whether or not it is published."""
        return self.as_written(spark.read.schema(self.schema).parquet(self.path))

    def partition_path(self, partition_spec: dict) -> str:
        """Return the path of a partition. Partition values must be dates or integers."""
        return "/".join(
            [self.path, *(f"{name}={value}" for name, value in partition_spec.items())]
        )

    def as_written(self, df: DataFrame) -> DataFrame:
        """Restore the column order and any empty-string partition values read back as null."""
        if not self.partition_by:
            return df
        restored = {
            name: F.coalesce(name, F.lit(""))
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        }
        return df.withColumns(restored).select(self.schema.names)


class Table:
    """An external Parquet table with a single writer.

    A full overwrite writes a new folder and then points the catalog to it, so a job can read the
    table it is overwriting, and a failed job leaves the previous version readable. The version
    pointer is also stored alongside the data, so a session with an empty catalog can recover the
    table. Partition columns must not contain nulls.

    ``name`` is a view over a backing catalog table. A version with a different schema or
    partitions gets a new backing table, so readers switch over in a single statement.
    """

    def __init__(self, database: Database, name: str):
        self.spark = database.spark
        self.name = f"{database.name}.{_validate_identifier(name)}"
        self.versions = VersionedFolder(self.spark, f"{database.location}/{name}")
        self._database = database
        self._registered_path = None

    def files(self) -> TableFiles | None:
        """Return the published version, or None if the table has never been written."""
        current = self.versions.current()
        if current is None:
            return None
        return TableFiles(
            **(current | {"schema": StructType.fromJson(current["schema"])})
        )

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self.files() is not None

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        files = self._published_files()
        if files.path != self._registered_path:
            self._register(files)
        return files.as_written(self.spark.table(self._description(files)))

    def refresh(self) -> None:
        """Refresh this session's catalog entry to pick up writes from other sessions."""
        self._registered_path = None
        self._register(self._published_files())

    def size_in_bytes(self, **partition_spec) -> int:
        """Return the size of the published version, or of one partition if specified."""
        return Folder(
            self.spark, self._published_files().partition_path(partition_spec)
        ).size_in_bytes()

    def rows_filling(self, file_bytes: int) -> float:
        """Estimate the number of rows per file for a target file size of ``file_bytes``."""
        return max(file_bytes * self.read().count() / max(self.size_in_bytes(), 1), 1.0)

    def partition_values(self) -> list[str]:
        """List the values of the first partition column as they appear in folder names."""
        files = self.files()
        names = Folder(self.spark, files.path).names() if files else []
        return [name.partition("=")[2] for name in names if "=" in name]

    def stage(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> TableFiles:
        """Write ``df`` as a new, unpublished version without repartitioning it."""
        files = TableFiles(
            self.versions.new_path(), df.schema, list(partition_by), notes
        )
        df.write.partitionBy(*partition_by).parquet(files.path)
        return files

    def publish(self, files: TableFiles) -> None:
        """Make ``files`` the current version and register it in the catalog."""
        self._database.create()
        self.versions.publish(
            files.path,
            schema=files.schema.jsonValue(),
            partition_by=list(files.partition_by),
            notes=files.notes,
        )
        self._register(files)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored rows."""
        files = self.stage(
            _cluster_by_partition(df, partition_by), partition_by, **notes
        )
        self.publish(files)
        return files.as_written(self.spark.table(self._description(files)))

    def adopt(self, path: str, schema: StructType) -> None:
        """Publish external Parquet files in place. They are never copied or modified."""
        self.publish(TableFiles(Folder(self.spark, path).path, schema))

    def append(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> None:
        """Append ``df`` without repartitioning it. ``options`` are passed to the Parquet writer."""
        files = self._writable_files(df.schema, partition_by)
        df.write.partitionBy(*partition_by).options(**options).mode("append").parquet(
            files.path
        )
        self._register(files)

    def replace_partitions(
        self, df: DataFrame, partition_by: Sequence[str], values: Iterable = ()
    ) -> None:
        """Dynamically overwrite only the date or integer partitions present in ``df``.

        ``values`` lists partitions of the first column to truncate if ``df`` has no rows for them.
        """
        files = self._writable_files(df.schema, partition_by)
        partition_col = partition_by[0]
        existing_values = self.partition_values()
        stale_values = {value for value in values if str(value) in existing_values}
        output_df = _cluster_by_partition(df, partition_by)
        observation = Observation()
        if stale_values:
            output_df = output_df.observe(
                observation, F.collect_set(partition_col).alias("values")
            )
        writer = output_df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(files.path)
        if stale_values:
            for value in stale_values - set(observation.get["values"]):
                _write_partition(
                    df.drop(partition_col).limit(0), files, {partition_col: value}
                )
        self._register(files)

    def replace_partition(self, df: DataFrame, **partition_spec) -> None:
        """Overwrite a single partition with ``df``. Partition values must be dates or integers."""
        full_df = df.withColumns(
            {name: F.lit(value) for name, value in partition_spec.items()}
        )
        files = self._writable_files(full_df.schema, list(partition_spec))
        _write_partition(df.drop(*partition_spec), files, partition_spec)
        self._register(files, partition_spec)

    def _published_files(self) -> TableFiles:
        files = self.files()
        if files is None:
            raise FileNotFoundError(f"table {self.name} has not been written yet")
        return files

    def _writable_files(
        self, schema: StructType, partition_by: Sequence[str]
    ) -> TableFiles:
        """Get or create the published version and validate that it can accept this write."""
        files = self.files()
        if files is None:
            files = TableFiles(self.versions.new_path(), schema, list(partition_by))
            Folder(self.spark, files.path).create()
            self.publish(files)
        if not files.path.startswith(f"{self.versions.location}/"):
            raise ValueError(
                f"table {self.name} has adopted files and can only be replaced whole"
            )
        schemas_match = sorted(_get_column_types(files.schema)) == sorted(
            _get_column_types(schema)
        )
        if not schemas_match or files.partition_by != list(partition_by):
            raise ValueError(
                f"table {self.name} holds {files.schema.simpleString()} partitioned by "
                f"{files.partition_by}, not {schema.simpleString()} by {list(partition_by)}"
            )
        return files

    def _register(self, files: TableFiles, new_partition: dict | None = None) -> None:
        """Register ``files`` in the catalog and invalidate Spark's cache for the table."""
        backing_table = self._description(files)
        is_new = files.path != self._registered_path
        if is_new:
            self._describe(files)
        if new_partition and not is_new:
            spec = ", ".join(
                f"{name} = '{value}'" for name, value in new_partition.items()
            )
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS PARTITION ({spec})"
            )
        elif files.partition_by:
            self.spark.catalog.recoverPartitions(backing_table)
        self.spark.catalog.refreshTable(backing_table)
        if is_new:
            self._point_view_at(backing_table)
            self._registered_path = files.path

    def _description(self, files: TableFiles) -> str:
        """Return the backing table name, shared by unpartitioned versions with the same schema."""
        signature = repr(
            [
                _get_column_types(files.schema),
                files.path if files.partition_by else None,
            ]
        )
        return f"{self.name}__{hashlib.sha256(signature.encode()).hexdigest()[:12]}"

    def _describe(self, files: TableFiles) -> None:
        self._database.create()
        backing_table = self._description(files)
        location = _quote_literal(files.path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(files.partition_by)})"
            if files.partition_by
            else ""
        )
        if not self.spark.catalog.tableExists(backing_table):
            self.spark.sql(
                f"CREATE TABLE {backing_table} ({files.schema.toNullable().toDDL()}) "
                f"USING parquet {partition_clause} LOCATION {location}"
            )
        elif not files.partition_by:
            self.spark.sql(f"ALTER TABLE {backing_table} SET LOCATION {location}")

    def _point_view_at(self, backing_table: str) -> None:
        catalog = self.spark.catalog
        query = f"SELECT * FROM {backing_table}"
        if not catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE VIEW {self.name} COMMENT {_quote_literal(_VIEW_COMMENT)} AS {query}"
            )
        elif catalog.getTable(self.name).description == _VIEW_COMMENT:
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
        else:
            raise ValueError(f"{self.name} exists and is not one of the lake's tables")


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in schema]


def _cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; Spark splits skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _write_partition(df: DataFrame, files: TableFiles, partition_spec: dict) -> None:
    df.write.mode("overwrite").parquet(files.partition_path(partition_spec))
