"""From raw documents to a training mix: filter by quality, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other input tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staylens.llm.decontamination import drop_contaminated
from staylens.llm.mixing import mix_sources
from staylens.llm.pii import redact_personal_data
from staylens.llm.quality import drop_low_quality
from staylens.llm.queries import (
    BENCHMARK_WINDOW,
    MIX,
    SIMHASH,
    load_corpus_table,
    source_weight,
    training_labels,
)
from staylens.llm.simhash import drop_near_duplicates
from staylens.session import get_session
from staylens.sources.tables import load, write_table
from staylens.storage import stage, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs, **SIMHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark text."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight; ``epoch`` numbers a document's copies."""
    return mix_sources(docs, source_weight(), **MIX)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    with temporary_tables(spark) as materialise:
        for _, transform in intermediate_stages:
            docs = materialise(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder in which to publish the mix")
    args = parser.parse_args()
    with get_session() as spark:
        write_table(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
