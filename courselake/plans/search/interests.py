"""Suggest courses by fuzzy phrase matching, even for searches with no exact title match.

Searches and courses are tokenized into *phrases*: unigrams and bigrams, after lowercasing, accent
folding and stop word removal. Search tokens are first spell-corrected against the catalogue's
vocabulary. A course is scored on its best matching phrase: the phrase's inverse document frequency
(IDF) times the correction confidence and the field weight, which is higher for the title than for
the summary. Enrollment breaks ties.

Since only the best phrase counts, a search's top courses are among its phrases' top courses. The
ranking is therefore exact without joining searches to the long posting lists of common words.
"""

import string
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.joins import lookup_join
from courselake.operators.ranking import top_n_per_group
from courselake.operators.sizing import repartition_small_input
from courselake.plans.search.matching import normalize_searches
from courselake.sources.scratch import materialize

# English stop words.
_FILLER_WORDS = "a an and do for how i in is of on the to with".split()
# Relevance weight of each field in which a phrase can occur.
_FIELD_WEIGHTS = {"title": 2, "summary": 1}
# Correction confidence is the normalized edit similarity raised to this power, so a corrected
# short word in a title counts less than a correctly spelled word in a summary.
_CORRECTION_PENALTY = 3

_COURSE_COLUMNS = ["link", "title", "category", "latest_enroll"]
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def suggest(searches: DataFrame, courses: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most relevant courses per distinct term, each with its matched phrase.

    A term with no match in the catalogue gets a single row with rank 0.
    """
    terms = materialize(normalize_searches(searches).select("term").distinct())
    listings = materialize(_prepare_listings(courses))
    phrase_index = _build_phrase_index(listings)
    doc_frequencies = phrase_index.groupBy("phrase").count()
    idf = F.log1p(listings.count() / F.col("count"))
    vocabulary = materialize(doc_frequencies.withColumn("rarity", idf))
    term_phrases = materialize(_match_term_phrases(terms, vocabulary))

    query_phrases = term_phrases.select("phrase").distinct()
    postings = lookup_join(
        phrase_index, query_phrases, ["phrase"], "semi", key_counts=vocabulary
    )
    candidates = materialize(
        top_n_per_group(postings, ["phrase"], _relevance_order("emphasis"), n)
    )
    score = F.col("weight") * F.col("emphasis")
    scored_phrase = F.struct(
        score.alias("score"), F.col("phrase").alias("understood_as")
    )
    scored = (
        lookup_join(term_phrases, candidates, ["phrase"], "inner")
        .groupBy("term", *_COURSE_COLUMNS)
        .agg(F.max(scored_phrase).alias("fit"))
        .select("term", *_COURSE_COLUMNS, "fit.*")
    )
    return (
        terms.join(
            top_n_per_group(scored, ["term"], _relevance_order("score"), n),
            "term",
            "left",
        )
        .fillna({"rank": 0})
        .select("term", "rank", "understood_as", *_COURSE_COLUMNS, "score")
    )


def _relevance_order(score_column: str) -> list[Column]:
    return [F.desc(score_column), F.desc_nulls_last("latest_enroll"), F.asc("link")]


def _tokenize(column: str) -> Column:
    normalized = F.regexp_replace(
        F.lower(F.coalesce(column, F.lit(""))), r"[\x{300}-\x{36F}]", ""
    )
    folded = F.translate(
        normalized, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    tokens = F.regexp_extract_all(folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.filter(tokens, lambda token: ~token.isin(_FILLER_WORDS))


def _extract_phrases(tokens: str) -> Column:
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(
        tokens, next_tokens, lambda left, right: F.concat_ws(" ", left, right)
    )
    return F.array_union(tokens, bigrams)


def _prepare_listings(courses: DataFrame) -> DataFrame:
    """Keep each link's highest-enrollment row and add ``in_title`` and ``in_summary`` phrases."""
    top_row = F.max(F.struct("latest_enroll", "title", "category", "summary"))
    return (
        repartition_small_input(
            courses.groupBy("link").agg(top_row.alias("best")).select("link", "best.*")
        )
        .withColumns({f"in_{field}": _tokenize(field) for field in _FIELD_WEIGHTS})
        .withColumns(
            {f"in_{field}": _extract_phrases(f"in_{field}") for field in _FIELD_WEIGHTS}
        )
        .drop("summary")
    )


def _build_phrase_index(listings: DataFrame) -> DataFrame:
    """Build an inverted index: one row per course and phrase, with its weight in ``emphasis``."""
    field_weight = sum(
        F.array_contains(f"in_{field}", F.col("phrase")).cast("int") * weight
        for field, weight in _FIELD_WEIGHTS.items()
    )
    phrase = F.explode(F.array_union("in_title", "in_summary"))
    postings = listings.withColumn("phrase", phrase)
    return postings.select("phrase", field_weight.alias("emphasis"), *_COURSE_COLUMNS)


def _match_term_phrases(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the vocabulary phrases in each spell-corrected term, with their ``weight``."""
    tokens = terms.select(
        "term", F.posexplode(_tokenize("term")).alias("place", "typed")
    )
    corrections = materialize(
        _find_spelling_corrections(tokens.select("typed").distinct(), vocabulary)
    )
    term_window = Window.partitionBy("term").orderBy("place")
    unigram = F.struct(F.col("word").alias("phrase"), "trust")
    # A bigram found in the vocabulary confirms the weaker correction, so use the higher confidence.
    bigram = F.struct(
        F.concat("word", F.lit(" "), F.lead("word").over(term_window)).alias("phrase"),
        F.greatest("trust", F.lead("trust").over(term_window)).alias("trust"),
    )
    phrases = (
        lookup_join(tokens, corrections, ["typed"], "inner")
        .select("term", F.array(unigram, bigram).alias("readings"))
        .select("term", F.inline("readings"))
    )
    return lookup_join(phrases, vocabulary, ["phrase"], "inner").select(
        "term", "phrase", (F.col("trust") * F.col("rarity")).alias("weight")
    )


def _find_spelling_corrections(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each ``typed`` token to the closest, then most frequent, vocabulary ``word``, if any.

    Uses symmetric delete matching: two words match if deleting at most one character from each
    makes them equal. This covers a deletion, insertion, substitution or adjacent transposition
    with an equi-join. A bigram also matches when typed without its space.
    """
    word = F.col("word")
    unspaced_hash = F.array(F.xxhash64(F.replace(word, F.lit(" "))))
    vocabulary_variants = vocabulary.withColumnRenamed("phrase", "word").withColumn(
        "variant",
        F.explode(
            F.when(word.contains(" "), unspaced_hash).otherwise(
                _deletion_variant_hashes("word")
            )
        ),
    )
    token_variants = materialize(
        tokens.withColumn("variant", F.explode(_deletion_variant_hashes("typed")))
    )
    nearest = F.min(
        F.struct(F.levenshtein("typed", word).alias("edits"), "rarity", word)
    )
    similarity = 1 - F.col("nearest.edits") / F.greatest(
        F.length("typed"), F.length("nearest.word")
    )
    return (
        lookup_join(vocabulary_variants, token_variants, ["variant"], "inner")
        .groupBy("typed")
        .agg(nearest.alias("nearest"))
        .filter(similarity > 0)
        .select(
            "typed",
            "nearest.word",
            F.pow(similarity, _CORRECTION_PENALTY).alias("trust"),
        )
    )


def _deletion_variant_hashes(word: str) -> Column:
    """Return the hashes of the word and each of its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(word) + 1)
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(word, F.lit(""), pos, 1))
    )
    return F.array_distinct(hashes)
