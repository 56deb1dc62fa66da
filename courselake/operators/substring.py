"""Substring matching of many terms against many texts without a cross join."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import lookup_join
from courselake.operators.sizing import fits_broadcast, repartition_small_input
from courselake.sources.scratch import materialize

_NGRAM_BYTES = 4


class SubstringIndex:
    """N-gram index for matching terms against the string ``column`` of ``texts``.

    A text that contains a term also contains all of the term's four-byte n-grams. Each term is
    therefore joined to texts on its rarest n-gram, then verified with a full substring check.
    Shorter terms are joined on every n-gram they are a prefix of. The result is exact.

    ``persist_fn`` persists the n-gram counts, or returns previously persisted counts.
    """

    def __init__(
        self,
        texts: DataFrame,
        column: str,
        persist_fn: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self._texts, self._column = texts, column
        self._vocabulary = persist_fn(
            self._postings(repartition_small_input(texts)).groupBy("gram").count()
        )

    def matches(
        self, terms_df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return each text row paired with every non-empty ``term`` that it contains.

        The result may contain duplicate pairs. If ``predicate`` is given, only rows that satisfy it
        are searched, and they are not repartitioned first.
        """
        texts = (
            repartition_small_input(self._texts)
            if predicate is None
            else self._texts.filter(predicate)
        )
        postings_df = self._postings(texts)
        term_ngrams_df = self._anchors(terms_df)
        if not fits_broadcast(term_ngrams_df):
            # Many terms share an n-gram, so the distinct n-grams may still fit a broadcast semi join.
            ngrams_df = materialize(term_ngrams_df.select("gram").distinct())
            if fits_broadcast(ngrams_df):
                postings_df = lookup_join(postings_df, ngrams_df, ["gram"], "semi")
        candidates_df = lookup_join(
            postings_df, term_ngrams_df, ["gram"], "inner", key_counts=self._vocabulary
        )
        return candidates_df.filter(F.col(self._column).contains(F.col("term"))).drop(
            "gram"
        )

    def _postings(self, texts: DataFrame) -> DataFrame:
        # Include the shorter trailing n-grams so that one starts at every byte offset.
        return _explode_ngrams(texts, self._column, shortest=1)

    def _anchors(self, terms_df: DataFrame) -> DataFrame:
        """Return the ``gram`` join keys for each ``term``, omitting keys that occur in no text."""
        terms_df = terms_df.select("term")
        is_short = F.octet_length("term") < _NGRAM_BYTES
        rarest_ngrams_df = (
            _explode_ngrams(terms_df.filter(~is_short), "term", shortest=_NGRAM_BYTES)
            .transform(lookup_join, self._vocabulary, ["gram"])
            .groupBy("term")
            .agg(F.min(F.struct("count", "gram")).alias("rarest"))
            .filter(F.isnotnull("rarest.count"))
            .select("term", "rarest.gram")
        )
        prefixes = F.array(
            *(F.substring("gram", 1, length) for length in range(1, _NGRAM_BYTES))
        )
        prefix_matches_df = lookup_join(
            self._vocabulary.withColumn("start", F.explode(F.array_distinct(prefixes))),
            terms_df.filter(is_short).withColumn("start", F.col("term").cast("binary")),
            ["start"],
            "inner",
        )
        return materialize(
            rarest_ngrams_df.unionByName(prefix_matches_df.select("term", "gram"))
        )


def _explode_ngrams(df: DataFrame, column: str, shortest: int) -> DataFrame:
    """Explode text into one row per ``gram``. Uses bytes, as character offsets require a scan."""
    last_start = F.greatest(F.length("_bytes") - shortest + 1, F.lit(1))
    return (
        df.withColumn("_bytes", F.col(column).cast("binary"))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            *df.columns, F.substring("_bytes", "_start", _NGRAM_BYTES).alias("gram")
        )
    )
