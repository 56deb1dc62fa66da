"""Course catalogue input tables, stored as one Parquet file or folder each in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from courselake.schemas import INPUT_TABLES
from courselake.sources.files import BATCH_BYTES, file_stream_reader
from courselake.sources.tables import Table


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def init_table_from_input(table: Table, data_dir: str, name: str) -> None:
    """Initialize a missing lake table by registering an input table's files, read-only."""
    if not table.exists():
        table.adopt(input_path(data_dir, name), INPUT_TABLES[name])


def copy_input(table: Table, data_dir: str, name: str) -> None:
    """Like :func:`init_table_from_input`, but copy the data so that the table supports appends."""
    if not table.exists():
        table.replace(read_input(table.spark, data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an input table's files in micro-batches of up to roughly ``batch_bytes``."""
    reader = file_stream_reader(spark, batch_bytes).schema(INPUT_TABLES[name])
    # File streams need a folder or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))
