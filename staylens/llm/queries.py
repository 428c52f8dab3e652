"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    row_number,
    sha2,
    size,
    transform,
)

from staylens.llm.chat import render_speaker_perspectives
from staylens.llm.decontamination import contamination_report
from staylens.llm.mixing import allocate_mix
from staylens.llm.paragraph_dedup import ParagraphRules, remove_repeated_paragraphs
from staylens.llm.pii import find_personal_data
from staylens.llm.quality import classify_quality
from staylens.llm.simhash import near_duplicate_groups
from staylens.llm.suffix_dedup import remove_repeated_strings
from staylens.llm.vector_search import nearest_by_inner_product
from staylens.session import task_count
from staylens.sources.tables import load, table_path
from staylens.storage import size_in_bytes

SIMHASH = {"shingle_words": 4, "radius": 4}
BENCHMARK_WINDOW = 10
MIX = {"budget": 1.5, "max_epochs": 2.0}

_BASE_PII_TYPES = ("email", "ip", "card", "phone")
_BYTES_PER_CORE = 4 << 20


def load_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a table with expensive per-row processing, repartitioning it if the scan is too small to use all cores."""
    df = load(spark, sf_dir, name)
    num_cores = task_count(spark)
    is_small = (
        size_in_bytes(spark, table_path(sf_dir, name)) < num_cores * _BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "labels").filter(~is_held_out())


def source_weight() -> Column:
    """Assign the weights 5, 2, 1 cyclically to sources ordered by name, nulls last."""
    position = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([5, 2, 1])[position % 3]


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        load_corpus_table(spark, sf_dir, "documents"), **SIMHASH
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the held-out labels."""
    scored = classify_quality(
        load_corpus_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir),
        pass_mark=0.3,
    )
    predicted = col("passes").cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "strength"
    )


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates a 100-byte substring from earlier in the corpus."""
    return remove_repeated_strings(
        load_corpus_table(spark, sf_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.`end` - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, searching all embeddings."""
    embeddings = load(spark, sf_dir, "embeddings")
    return nearest_by_inner_product(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the four base types, and spans for all types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(load_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*_BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate paragraphs and long duplicate passages, keeping the first occurrence."""
    rules = ParagraphRules(threshold=0.8, shingle_words=5)
    return remove_repeated_paragraphs(
        load_corpus_table(spark, sf_dir, "documents"), rules
    ).selectExpr(
        "doc_id",
        "bigint(size(removed) + size(passages)) AS n_removed",
        "removed",
        "passages",
        "text",
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation as a training example from each speaker's perspective."""
    return render_speaker_perspectives(
        load(spark, sf_dir, "conversations"), speaker="role"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and the matched items."""
    documents = load_corpus_table(spark, sf_dir, "documents")
    benchmark = load(spark, sf_dir, "benchmark")
    return contamination_report(documents, benchmark, BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the corpus size."""
    allocated = allocate_mix(
        load_corpus_table(spark, sf_dir, "documents"), source_weight(), **MIX
    )
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "inclusion",
        "copies",
    )


def sql_definition(name: str) -> str:
    """Return the equivalent DuckDB SQL for the query ``name``, written against views named after the tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
