"""Extend duplicate spans to include adjacent words that are also duplicated.

A copied passage rarely starts and ends with a long sentence. Once part of it matches an earlier
occurrence, comparing the context around both occurrences finds the rest.

A *place* locates a span: a struct of ``doc_id``, ``row_key`` and byte offsets ``start``, ``end``.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm.corpus import checkpoint
from courselake.operators.joins import lookup_join

_ROW_KEYS = ["doc_id", "row_key"]


def extend_duplicate_spans(
    duplicates: DataFrame,
    texts: DataFrame,
    margin_bytes: int,
    min_words: int,
    is_fixed: Column,
) -> DataFrame:
    """Extend each duplicate span over the adjacent words it shares with its first occurrence.

    ``duplicates`` has the fields of a place, plus ``first``, the place of the first occurrence.
    ``texts`` has each row's ``text`` as bytes. Each side extends by at most ``margin_bytes``, and
    only if at least ``min_words`` words match, since shorter matches occur by chance. Duplicates
    of text in the same row are not extended, so they never grow into their first occurrence.
    Spans matching ``is_fixed`` are not extended either, but others can extend across them. The
    returned spans do not overlap.
    """
    window = Window.partitionBy(*_ROW_KEYS, is_fixed).orderBy("start", "end")
    adjoins_prev = F.lag("end", 1, 0).over(window) == F.col("start")
    adjoins_next = F.lead("start", 1, -1).over(window) == F.col("end")
    can_extend = ~(adjoins_prev & adjoins_next) & (
        F.col("first.row_key") != F.col("row_key")
    )
    flagged = checkpoint(
        duplicates.distinct().withColumn("may_grow", can_extend & ~is_fixed)
    )

    extendable = flagged.filter("may_grow").withColumn(
        "place", F.struct(*_ROW_KEYS, "start", "end")
    )
    spans = extendable.select(F.inline(F.array("place", "first")))
    margins = _extract_margins(texts, spans, margin_bytes)
    paired = lookup_join(extendable, margins.toDF("first", "kept"), ["first"], "inner")
    shared_lengths = _shared_margin_lengths(
        F.col("margins"), F.col("kept"), margin_bytes, min_words
    )
    extended = (
        paired.join(margins, "place")
        .withColumn("growth", shared_lengths)
        .withColumn("start", F.col("start") - F.col("growth")[0])
        .withColumn("end", F.col("end") + F.col("growth")[1])
    )
    unchanged = flagged.filter("NOT may_grow").select(duplicates.columns)
    return _trim_overlaps(unchanged.union(extended.select(duplicates.columns)))


def _extract_margins(
    texts: DataFrame, spans: DataFrame, margin_bytes: int
) -> DataFrame:
    """Return each distinct ``place`` and its ``margins`` (bytes before and after), checkpointed."""

    def slice_margins(span: Column) -> Column:
        before_length = F.least(span["start"], F.lit(margin_bytes))
        before = F.substring("text", span["start"] - before_length + 1, before_length)
        after = F.substring("text", span["end"] + 1, margin_bytes)
        place = F.struct(
            *_ROW_KEYS, span["start"].alias("start"), span["end"].alias("end")
        )
        return F.struct(place.alias("place"), F.array(before, after).alias("margins"))

    row_spans = spans.groupBy(*_ROW_KEYS).agg(
        F.collect_set(F.struct("start", "end")).alias("wanted")
    )
    margins = texts.join(checkpoint(row_spans), _ROW_KEYS).select(
        F.inline(F.transform("wanted", slice_margins))
    )
    return checkpoint(margins.distinct())


def _shared_margin_lengths(
    duplicate: Column, original: Column, margin_bytes: int, min_words: int
) -> Column:
    """Return the number of matching bytes before and after a duplicate and its original."""

    def match_length(*margins: bytes) -> int:
        # A margin shorter than margin_bytes ends at a text boundary, which is also a word boundary.
        normalised = [
            margin.replace(b"\n", b" ") + b" " * (len(margin) < margin_bytes)
            for margin in margins
        ]
        prefix = commonprefix(normalised).rpartition(b" ")[0].rstrip()
        return len(prefix) if len(prefix.split()) >= min_words else 0

    def compare_margins(duplicate: list[bytes], original: list[bytes]) -> list[int]:
        before = match_length(duplicate[0][::-1], original[0][::-1])
        after = match_length(duplicate[1], original[1])
        return [before, after + (after > 0 and duplicate[1].startswith(b" ", after))]

    def compare_batch(duplicate: pa.Array, original: pa.Array) -> pa.Array:
        return pa.array(
            map(compare_margins, duplicate.to_pylist(), original.to_pylist()),
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(compare_batch, "array<int>")(duplicate, original)


def _trim_overlaps(spans: DataFrame) -> DataFrame:
    """Remove overlaps by assigning each byte to the span that starts first."""
    window = Window.partitionBy(*_ROW_KEYS).orderBy("start", F.desc("end"), "first")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("start", F.greatest("start", max_prev_end)).filter(
        "start < end"
    )
