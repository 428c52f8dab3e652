"""Stateful streaming jobs that track a value per key in Spark's state store and upsert changes into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.cleaning import EXPORT_ORDER, ParsedLines
from staylens.operators.columns import drop_missing
from staylens.operators.evaluation import confusion_counts
from staylens.operators.joins import latest_per_key
from staylens.schema import EXPORT_SCHEMA, KEY, LABEL, SCORE_SCHEMA
from staylens.storage import materialise
from staylens.streaming.keyed_table import KeyedTable
from staylens.streaming.runner import Pace, read_stream, start


def customer_table(output: str) -> KeyedTable:
    return KeyedTable(f"{output}/customers", [KEY])


def quarantine_table(output: str) -> KeyedTable:
    return KeyedTable(f"{output}/quarantine", ["line_id"])


def latest_score_table(output: str) -> KeyedTable:
    return KeyedTable(output, [KEY, "model_name"])


def daily_confusion_table(output: str) -> KeyedTable:
    return KeyedTable(output, ["model_name", "score_date"])


def track_customers(
    spark: SparkSession, source: str, output: str, progress: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Clean and upsert each customer's latest valid export line into ``customers``.

    Invalid lines go to ``quarantine``.
    """
    parsed_stream = ParsedLines(read_stream(spark, source, EXPORT_SCHEMA, pace))
    # Invalid lines bypass the state store, so they neither overwrite valid records nor add to the state.
    invalid_df = parsed_stream.lines.filter(~parsed_stream.is_sound())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_batch = ParsedLines(materialise(batch_df))
        quarantine_table(output).upsert(
            parsed_batch.rejected().dropDuplicates(["line_id"]), batch_id
        )
        customer_table(output).upsert(
            parsed_batch.accepted(keep=EXPORT_ORDER), batch_id
        )

    return start(
        latest_per_key(parsed_stream.sound(), [KEY], EXPORT_ORDER).unionByName(
            invalid_df
        ),
        write_batch,
        progress,
        pace,
    )


def track_latest_scores(
    spark: SparkSession, source: str, output: str, progress: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the latest probability and the score count for each customer and model."""
    latest_df = (
        drop_missing(
            read_stream(spark, source, SCORE_SCHEMA, pace), [KEY, "probability"]
        )
        .groupBy(KEY, "model_name")
        .agg(
            expr("max(struct(scored_at, score_id, probability)) AS newest"),
            count("*").alias("times_scored"),
        )
        .select(
            KEY, "model_name", "newest.score_id", "newest.probability", "times_scored"
        )
    )
    return start(latest_df, latest_score_table(output).upsert, progress, pace)


def track_daily_confusion(
    spark: SparkSession, source: str, output: str, progress: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain confusion matrix counts per model and UTC day from a stream of labelled scores."""
    counts_df = (
        drop_missing(
            read_stream(spark, source, SCORE_SCHEMA, pace), ["probability", LABEL]
        )
        .groupBy("model_name", to_date("scored_at").alias("score_date"))
        .agg(*confusion_counts("probability", LABEL))
    )
    return start(counts_df, daily_confusion_table(output).upsert, progress, pace)
