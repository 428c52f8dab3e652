"""Detect benchmark text in training documents with a positional inverted index, using only native Spark expressions.

The corpus is indexed once as (term, document, position) postings, and each benchmark item is split into n-gram
phrases. A search intersects the postings of a phrase's two rarest terms, offset by the distance between them, so the
long posting lists of common words are never shuffled. The few remaining candidates are verified against the document
text, so the result is exact.

Words are sequences of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from staylens.llm.arrays import let
from staylens.operators.joins import size_aware_join
from staylens.storage import stage, temporary_tables

# Java regex uses a lookup table for explicitly listed characters, which is twice as fast as testing ranges.
_WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words within exact matches), ``items`` (the sorted distinct
    ids of items matched exactly) and ``near_items`` (those matched only with up to ``slop`` intervening words).

    Null text counts as zero words. Duplicate rows produce duplicate results, and a null ``doc_id`` never matches.
    An item with a null id counts towards ``n_hit`` but is not listed.
    """
    is_exact = col("gaps") == 0
    matched_positions = flatten(
        collect_set(when(is_exact, sequence("start", col("end") - 1)))
    )
    match_stats = (
        find_benchmark_text(documents, benchmark, ngram_size, slop)
        .groupBy("doc_id")
        .agg(
            size(array_distinct(matched_positions)).alias("n_hit"),
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("items"),
            sort_array(collect_set("item_id")).alias("all_items"),
        )
    )
    word_counts = documents.select(
        "doc_id", size(_raw_words(col("text"))).cast("bigint").alias("n_words")
    )
    return word_counts.join(match_stats, "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        coalesce(array_except("all_items", "items"), array()).alias("near_items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram. Rows with a null ``doc_id`` are always kept."""
    matches = find_benchmark_text(documents, benchmark, ngram_size, slop)
    return documents.join(
        stage(matches.select("doc_id").distinct()), "doc_id", "left_anti"
    )


def build_postings(documents: DataFrame) -> DataFrame:
    """Build the inverted index of ``term``, ``doc_id`` and ``position``. Materialise it to reuse it across searches.

    A term is the hash of a word. Hash collisions only add false-positive candidates, which verification removes.
    """
    tokens = documents.select(
        "doc_id", posexplode(_raw_words(col("text"))).alias("position", "word")
    )
    return tokens.select(
        F.hash(_lowercase_ascii(col("word"))).alias("term"), "doc_id", "position"
    )


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 0,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Find every occurrence of ``ngram_size`` consecutive words from a benchmark item (``item_id``, ``text``).

    A shorter item is matched as a single phrase, and an item with no words matches nothing. A match may contain up
    to ``slop`` intervening words. Each row has ``doc_id``, ``item_id``, the word positions ``start`` and ``end``
    (exclusive), and the number of ``gaps``, which is 0 for an exact match. ``postings`` is a materialised index of
    the documents; if omitted, one is built for this search.
    """
    if ngram_size < 1 or slop < 0:
        raise ValueError(
            "The window needs at least one word, and the slop cannot be negative."
        )
    with temporary_tables(documents.sparkSession) as materialise:
        postings = (
            materialise(build_postings(documents)) if postings is None else postings
        )
        ngrams = materialise(_benchmark_ngrams(benchmark, ngram_size))
        phrases = materialise(
            ngrams.select("phrase")
            .distinct()
            .withColumn("phrase_id", monotonically_increasing_id())
        )
        probe_terms = materialise(_rarest_terms(phrases, postings))
        candidates = materialise(_intersect_postings(postings, probe_terms, slop))
        matches = materialise(
            _verify_phrase_matches(
                documents, size_aware_join(candidates, phrases, ["phrase_id"]), slop
            )
        )
        phrase_items = ngrams.join(phrases, "phrase").select("phrase_id", "item_id")
        item_matches = size_aware_join(matches, phrase_items, ["phrase_id"])
        return stage(item_matches.select("doc_id", "item_id", "start", "end", "gaps"))


def _raw_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def _lowercase_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate`` but also changes non-ASCII letters."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def _tokenise(text: Column) -> Column:
    return transform(_raw_words(text), _lowercase_ascii)


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - ngram_size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, ngram_size))

    ngrams = benchmark.select(
        "item_id", explode(let(_tokenise(col("text")), build_ngrams)).alias("phrase")
    )
    return ngrams.filter(size("phrase") > 0).distinct()


def _rarest_terms(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each phrase's rarest ``term``, its index ``place``, the second rarest ``next_term`` and its ``distance``.

    Phrases containing a term that is absent from the corpus cannot match and are dropped.
    """
    terms = phrases.select("phrase_id", posexplode("phrase").alias("place", "word"))
    terms = terms.select("phrase_id", "place", F.hash("word").alias("term"))
    occurrences = size_aware_join(
        postings.select("term"), terms.select("term").distinct(), ["term"]
    )
    return (
        terms.join(
            occurrences.groupBy("term").agg(count("*").alias("frequency")),
            "term",
            "left",
        )
        .groupBy("phrase_id")
        .agg(
            sort_array(collect_list(struct("frequency", "place", "term"))).alias(
                "ranked"
            )
        )
        .selectExpr(
            "phrase_id",
            "ranked[0] AS first",
            "coalesce(get(ranked, 1), ranked[0]) AS second",
        )
        .filter("first.frequency IS NOT NULL")
        .selectExpr(
            "phrase_id",
            "first.term",
            "first.place",
            "second.term AS next_term",
            "second.place - first.place AS distance",
        )
    )


def _intersect_postings(
    postings: DataFrame, probe_terms: DataFrame, slop: int
) -> DataFrame:
    """Return the rarest-term postings whose ``next_term`` occurs at the expected distance or up to ``slop`` further."""
    distances = expr(f"sequence(distance, distance + int(sign(distance)) * {slop})")
    expected_positions = (
        size_aware_join(postings, probe_terms, ["term"])
        .withColumn("step", explode(distances))
        .selectExpr(
            "doc_id",
            "next_term",
            "position + step AS next_position",
            "phrase_id",
            "place",
            "position",
        )
    )
    renamed_postings = postings.selectExpr(
        "doc_id", "term AS next_term", "position AS next_position"
    )
    next_term_postings = size_aware_join(
        renamed_postings, probe_terms.select("next_term").distinct(), ["next_term"]
    )
    candidates = expected_positions.join(
        next_term_postings, ["doc_id", "next_position", "next_term"], "left_semi"
    )
    return candidates.select("doc_id", "phrase_id", "place", "position")


def _verify_phrase_matches(
    documents: DataFrame, candidates: DataFrame, slop: int
) -> DataFrame:
    """Greedily match each candidate phrase outwards from its rarest word, allowing at most ``slop`` gaps."""

    def find_span(words: Column, candidate: Column) -> Column:
        def extend_match(expected_words: Column, direction: int) -> Column:
            def advance(current_position: Column, word: Column) -> Column:
                next_positions = [
                    current_position + direction * step for step in range(1, slop + 2)
                ]
                return coalesce(
                    *(
                        when(get(words, position) == word, position)
                        for position in next_positions
                    )
                )

            return aggregate(expected_words, candidate.position, advance)

        return struct(
            candidate.phrase_id.alias("phrase_id"),
            extend_match(
                reverse(F.slice(candidate.phrase, 1, candidate.place)), -1
            ).alias("start"),
            (
                extend_match(
                    F.slice(
                        candidate.phrase, candidate.place + 2, size(candidate.phrase)
                    ),
                    1,
                )
                + 1
            ).alias("end"),
            size(candidate.phrase).alias("length"),
        )

    candidates_by_doc = candidates.groupBy("doc_id").agg(
        collect_list(struct("phrase_id", "phrase", "place", "position")).alias("places")
    )
    spans = let(
        _tokenise(col("text")),
        lambda words: transform("places", lambda x: find_span(words, x)),
    )
    return (
        documents.select("doc_id", "text")
        .join(candidates_by_doc, "doc_id")
        .select("doc_id", inline(spans))
        .selectExpr(
            "doc_id", "phrase_id", "start", "`end`", "`end` - start - length AS gaps"
        )
        .filter(col("gaps") <= slop)
        .distinct()
    )
