"""Size-limited Arrow batching to bound Python worker memory for variable-length rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BYTES_PER_ROW = 256


def map_small_batches(
    df: DataFrame,
    column: str,
    function: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on batches holding about 2.5 MB of the string or binary ``column``.

    Row order is preserved, oversized values are never split, and empty batches are skipped.
    """
    column_names = df.columns

    def drop_padding(batch: pa.RecordBatch) -> pa.RecordBatch:
        *columns, padding_index = batch.columns
        return pa.record_batch(columns, column_names).filter(pc.equal(padding_index, 0))

    return _pad_with_null_rows(df, column).mapInArrow(
        lambda batches: function(filter(len, map(drop_padding, batches))), schema
    )


def _pad_with_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Insert one null row per ``_BYTES_PER_ROW`` bytes of ``column`` after each input row.

    A trailing index column is 0 on the original rows. Padding turns Spark's default limit of
    10,000 rows per Arrow batch into a byte limit. Spark's own byte limit is a session-wide
    setting and cannot be scoped to a lazily evaluated DataFrame.
    """
    padding_count = F.floor(F.zeroifnull(F.octet_length(column)) / _BYTES_PER_ROW).cast(
        "int"
    )
    padded_rows = F.arrays_zip(
        *map(F.array, df.columns), F.sequence(F.lit(0), padding_count)
    )
    return df.select(F.inline(padded_rows))
