"""CSV exports for downstream systems, in a format that round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.sources.files import CSV_QUOTING
from courselake.sources.versions import VersionedFolder

_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv_export(
    df: DataFrame, location: str, folder_by: str, rows_per_file: int = 500_000
) -> str:
    """Publish a new version of the export at ``location`` and return its path.

    The output is partitioned by ``folder_by``, and each file has a header and all columns. Nulls
    are written as empty fields and empty strings as ``""``. Values may contain line breaks, which
    makes the files non-splittable, so each is capped at ``rows_per_file`` rows.
    """
    export = VersionedFolder(df.sparkSession, location)
    path = export.new_path()
    partition_col = f"{folder_by}_folder"
    output_df = df.hint("rebalance", folder_by).withColumn(
        partition_col, F.col(folder_by)
    )
    output_df.write.partitionBy(partition_col).options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(path)
    export.publish(path)
    return path


def read_csv_export(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the current export at ``location`` using the exported table's schema."""
    # Use a null marker that matches no real value, so only unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    path = VersionedFolder(spark, location).current_path()
    return reader.option("recursiveFileLookup", True).csv(path)
