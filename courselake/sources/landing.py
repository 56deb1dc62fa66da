"""Landing zone readers for raw files in the formats delivered by the source systems."""

from collections.abc import Callable, Iterator
from copy import copy

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.dates import utc_from_micros
from courselake.functions.text import file_extension
from courselake.operators.arrow import map_small_batches
from courselake.operators.sizing import with_accurate_size_stats
from courselake.sources.files import Folder, file_stream_reader
from courselake.sources.scratch import materialize

FILE_COLUMNS = ["file_name", "source_name", "file_format", "arrived_at"]

Layout = Callable[[Column, Column], dict[str, Column]]
"""Derives ``FILE_COLUMNS`` from a path relative to the landing root and a UTC modification time."""


def folder_per_source(path: Column, modified_at: Column) -> dict[str, Column]:
    """Parse the default ``SOURCE/.../NAME.FORMAT`` layout, with ``modified_at`` as arrival time."""
    return {
        "file_name": path,
        "source_name": F.substring_index(path, "/", 1),
        "file_format": file_extension(path),
        "arrived_at": modified_at,
    }


class Landing:
    """Reads a landing folder recursively. Every reader adds ``FILE_COLUMNS`` to its rows.

    Filters on those columns are pushed down to the file listing, so pruned files are never opened.
    Spark ignores names that start with a dot or an underscore; sources should write each file
    under such a name and rename it when it is complete.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout = folder_per_source
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._layout = layout
        self._listed = {}

    def snapshot(self) -> "Landing":
        """Return a copy with the current file listing cached, to avoid listing files repeatedly."""
        snapshot = copy(self)
        # List with the text reader last, so that it covers every file returned by ``raw_files``.
        snapshot._listed = {fmt: self._read(fmt) for fmt in ("binaryFile", "text")}
        return snapshot

    def raw_files(self) -> DataFrame:
        """Return one row per non-empty file of any type, with ``size_bytes`` and ``content``.

        Files are opened only if ``content`` is selected.
        """
        files = self._read("binaryFile").filter(F.col("length") > 0)
        return files.select(
            *FILE_COLUMNS, F.col("length").alias("size_bytes"), "content"
        )

    def lines(self) -> DataFrame:
        """Return one row per line as ``raw_line``, with each file's byte-order mark stripped."""
        lines = self._read("text")
        return lines.select(*FILE_COLUMNS, F.col("value").alias("raw_line"))

    def numbered_lines(self, file_filter: Column | None = None) -> DataFrame:
        """Read lines from files matching ``file_filter`` and add a 1-based ``line_no``.

        Large files are read as multiple splits. Lines are numbered within each split and then
        offset by the line counts of the preceding splits, so no task has to hold a whole file.
        """
        text_df = self._read("text")
        lines = materialize(
            (text_df if file_filter is None else text_df.filter(file_filter)).select(
                *FILE_COLUMNS,
                F.col("value").alias("raw_line"),
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("position"),
            )
        )
        splits = lines.groupBy("path", "split").agg(
            F.count("*").alias("lines"), F.max("position").alias("last_position")
        )
        last_line_no = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
        offsets = splits.withColumn("shift", last_line_no - F.col("last_position"))
        return lines.join(with_accurate_size_stats(offsets), ["path", "split"]).select(
            *FILE_COLUMNS,
            (F.col("position") + F.col("shift")).alias("line_no"),
            "raw_line",
        )

    def headed_lines(self, file_filter: Column) -> DataFrame:
        """Read lines from files matching ``file_filter``, flagging first lines as ``is_header``.

        Runs in a single pass, without materializing or shuffling the lines.
        """
        return _mark_headers(self._read("text").filter(file_filter))

    def stream_headed_lines(self, file_filter: Column, batch_bytes: int) -> DataFrame:
        """Stream files as they arrive, with the same output as :meth:`headed_lines`."""
        reader = (
            file_stream_reader(self.spark, batch_bytes)
            .format("text")
            .schema("value string")
        )
        return _mark_headers(self._load(reader).filter(file_filter))

    def _read(self, fmt: str) -> DataFrame:
        if fmt in self._listed:
            return self._listed[fmt]
        return self._load(self.spark.read.format(fmt))

    def _load(self, reader) -> DataFrame:
        # This runs for every row, so strip the root prefix by bytes rather than by characters.
        prefix_bytes = len(f"{self._folder.uri.rstrip('/')}/".encode())
        uri = F.col("_metadata.file_path").cast("binary")
        escaped = F.substr(uri, F.lit(prefix_bytes + 1)).cast("string")
        unescaped = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
        modified_at = utc_from_micros(F.unix_micros("_metadata.file_modification_time"))
        return (
            reader.option("recursiveFileLookup", True)
            .load(self._folder.path)
            .withColumn(
                "_path", F.when(escaped.contains("%"), unescaped).otherwise(escaped)
            )
            .withColumns(self._layout(F.col("_path"), modified_at))
        )


def _mark_headers(text_df: DataFrame) -> DataFrame:
    """Flag the first row of each file's first split as a header. Built-in functions need a shuffle
    to access the previous row, so adjacent rows are compared in Arrow without being parsed.
    """

    def add_header_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = ""
        for batch in batches:
            paths = batch["started"]
            previous_paths = pa.concat_arrays(
                [pa.array([last_path], paths.type), paths[:-1]]
            )
            is_header = pc.and_(
                pc.not_equal(paths, previous_paths), pc.not_equal(paths, "")
            )
            last_path = paths[-1].as_py()
            yield batch.drop_columns("started").append_column("is_header", is_header)

    is_first_split = F.col("_metadata.file_block_start") == 0
    first_split_path = (
        F.when(is_first_split, F.col("_path")).otherwise("").alias("started")
    )
    lines = text_df.select(
        *FILE_COLUMNS, F.col("value").alias("raw_line"), first_split_path
    )
    schema = lines.drop("started").schema.toNullable().add("is_header", "boolean")
    return map_small_batches(lines, "raw_line", add_header_flag, schema)


def read_parquet_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet files with differing schemas into one DataFrame, matching columns by name.

    The schema is merged from the file footers. ``column=value`` folders become partition columns.
    """
    return spark.read.option("mergeSchema", True).parquet(folder)
