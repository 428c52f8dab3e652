"""Build per-speaker training examples from multi-party dialogues using only native Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from staylens.llm.arrays import let, cumulative_sums
from staylens.operators.joins import size_aware_join
from staylens.storage import stage

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A message is rendered as ``opener``, role, newline, text, ``closer``, newline."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape delimiters in ``text`` by inserting a space, so that message content cannot inject a turn."""
        for delimiter in (self.opener, self.closer):
            text = replace(text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}"))
        return text


def render_speaker_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1_000,
) -> DataFrame:
    """Render each dialogue once per speaker, with that speaker as the assistant and the others as named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``. Turns by ``system_speakers``
    are rendered as system messages. Those speakers get no perspective, so a system-only dialogue produces no rows.
    The result has ``conv_id``, ``perspective``, ``part``, ``n_turns``, the rendered ``text``, and the loss ``mask``:
    one span per assistant message, covering its text and closer, as zero-based, end-exclusive code point offsets.

    Dialogues longer than ``part_turns`` turns are split into parts of that size, numbered from 0, whose texts
    concatenate to the full rendering. This keeps very long dialogues out of a single task without dropping turns.

    Turns are ordered by turn number (nulls first), then by speaker and text. Duplicate rows are kept. Null text is
    treated as empty, a null speaker becomes ``unknown``, and rows with a null ``conv_id`` form one dialogue.
    """
    message = struct(
        "turn",
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    messages = turns.select(
        struct("conv_id").alias("dialogue"), message.alias("message")
    )
    long_dialogues = stage(
        messages.groupBy("dialogue").count().filter(col("count") > part_turns)
    )
    with_counts = size_aware_join(messages, long_dialogues, ["dialogue"], "left")

    short_dialogues = _collect_messages(
        with_counts.filter("count IS NULL").withColumn("part", lit(0))
    )
    perspectives = short_dialogues.withColumn(
        "perspective", explode(array_distinct("messages.speaker"))
    )
    if not long_dialogues.isEmpty():
        with_parts = _assign_parts(with_counts.filter("count IS NOT NULL"), part_turns)
        speakers = stage(
            with_parts.select(
                "dialogue", col("message.speaker").alias("perspective")
            ).distinct()
        )
        perspectives = perspectives.unionByName(
            size_aware_join(_collect_messages(with_parts), speakers, ["dialogue"])
        )
    return _render_examples(
        perspectives.filter(~col("perspective").isin(list(system_speakers))),
        system_speakers,
        template,
    )


def _collect_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy("dialogue", "part").agg(
        sort_array(collect_list("message")).alias("messages")
    )


def _assign_parts(messages: DataFrame, part_turns: int) -> DataFrame:
    """Add each message's ``part``. Range partitions are numbered in parallel; the window runs only on their counts."""
    numbered = stage(
        messages.repartitionByRange("dialogue", "message")
        .sortWithinPartitions("dialogue", "message")
        .selectExpr(
            "dialogue",
            "message",
            "spark_partition_id() AS run",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats = numbered.groupBy("dialogue", "run").agg(
        count("*").alias("turns"), F.max("serial").alias("last")
    )
    cumulative_turns = F.sum("turns").over(
        Window.partitionBy("dialogue").orderBy("run")
    )
    offsets = stage(
        partition_stats.select(
            "dialogue", "run", (cumulative_turns - 1 - col("last")).alias("shift")
        )
    )
    with_offsets = size_aware_join(numbered, offsets, ["dialogue", "run"])
    return with_offsets.selectExpr(
        "dialogue", "message", f"int((serial + shift) div {part_turns}) AS part"
    )


def _render_examples(
    perspectives: DataFrame, system_speakers: Sequence[str], template: ChatTemplate
) -> DataFrame:
    def render_message(message: Column) -> Column:
        is_assistant = message.speaker == col("perspective")
        name = regexp_replace(template.defused(message.speaker), r"\s", "_")
        role = (
            when(is_assistant, "assistant")
            .when(message.speaker.isin(list(system_speakers)), "system")
            .otherwise(concat(lit("user name="), name))
        )
        body = concat(template.defused(message.text), lit(template.closer))
        return struct(
            concat(lit(template.opener), role, lit("\n"), body, lit("\n")).alias(
                "text"
            ),
            when(is_assistant, F.length(body)).alias("trained"),
        )

    def build_example(rendered: Column) -> Column:
        def build_span(length: Column, end: Column) -> Column:
            return when(
                length.isNotNull(),
                struct((end - 1 - length).alias("start"), (end - 1).alias("end")),
            )

        end_offsets = cumulative_sums(
            transform(rendered.text, lambda text: F.length(text))
        )
        mask = array_compact(zip_with(rendered.trained, end_offsets, build_span))
        return array(
            struct(array_join(rendered.text, "").alias("text"), mask.alias("mask"))
        )

    return perspectives.select(
        "dialogue.conv_id",
        "perspective",
        "part",
        size("messages").alias("n_turns"),
        inline(let(transform("messages", render_message), build_example)),
    )
