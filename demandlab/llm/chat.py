"""Render conversations from each speaker's perspective using only built-in Spark functions."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from demandlab.llm.corpus import text_or_empty
from demandlab.llm.scratch import materialize_table
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import with_positions

_UNKNOWN_SPEAKER = "unknown"
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


class ChatTemplate(NamedTuple):
    """Markers that delimit a message. A header line with the role and name follows ``start``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per speaker, with them as assistant and others as named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``speaker_col`` identifies the
    speaker. Turns with the role 'system' have no speaker and remain system messages. The result has
    ``conv_id``, ``speaker``, ``part``, ``n_turns``, the rendered ``text``, and the loss ``mask``:
    the code point ranges, ``start`` to ``end``, to train on. They cover that speaker's message text
    and its end marker.

    Conversations longer than ``part_turns`` turns are split into parts, numbered from 0, whose
    texts concatenate to the full conversation. Duplicate rows and rows with a null ``conv_id`` are
    dropped. Null turn numbers sort last, and ties are broken by speaker and text. Null text is
    treated as empty and a null speaker as 'unknown'. To prevent turn spoofing, markers inside a
    text are escaped with a zero-width space and names are percent-encoded.
    """
    if part_turns < 1 or min(map(len, template)) < 2:
        raise ValueError(
            "part_turns must be positive, and markers at least two characters long"
        )
    speaker_name = coalesce(col(speaker_col).cast("string"), lit(_UNKNOWN_SPEAKER))
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        when(~col("role").eqNullSafe("system"), speaker_name).alias("speaker"),
        text_or_empty().alias("text"),
    )
    messages = turns.where(isnotnull("conv_id")).select(
        "conv_id", message.alias("message")
    )
    speaker_views = _build_speaker_views(messages, part_turns)

    rendered = transform(
        "messages", lambda msg: _render_message(msg, col("speaker"), template)
    )
    texts = transform(
        "rendered", lambda msg: concat(msg["head"], msg["body"], lit("\n"))
    )
    return speaker_views.withColumn("rendered", rendered).select(
        "conv_id",
        "speaker",
        "part",
        size("rendered").alias("n_turns"),
        array_join(texts, "").alias("text"),
        _build_loss_mask(col("rendered")).alias("mask"),
    )


def _build_speaker_views(messages: DataFrame, part_turns: int) -> DataFrame:
    """Group messages into parts of at most ``part_turns`` turns, one row per part and speaker."""

    def collect_messages(df: DataFrame) -> DataFrame:
        sorted_messages = sort_array(collect_set("message")).alias("messages")
        return df.groupBy("conv_id", "part").agg(sorted_messages)

    def build_single_part_views(short_df: DataFrame) -> DataFrame:
        speakers = array_distinct(array_compact("messages.speaker"))
        parts = collect_messages(short_df.withColumn("part", lit(0).cast("bigint")))
        return parts.withColumn("speaker", explode(speakers))

    turn_counts = messages.groupBy("conv_id").count()
    long_ids = materialize_table(
        turn_counts.where(col("count") > part_turns).select("conv_id")
    )
    if long_ids.isEmpty():
        return build_single_part_views(messages)
    short_df, long_df = (
        lookup_join(messages, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    long_df = materialize_table(long_df.distinct())
    numbered_df = with_positions(long_df, ["conv_id"], ["message"])
    parts = collect_messages(
        numbered_df.withColumn("part", expr(f"position div {part_turns}"))
    )
    speakers = long_df.select("conv_id", "message.speaker").dropna().distinct()
    return build_single_part_views(short_df).unionByName(
        lookup_join(parts, speakers, ["conv_id"])
    )


def _render_message(
    message: Column, assistant: Column, template: ChatTemplate
) -> Column:
    is_assistant = message["speaker"].eqNullSafe(assistant)
    header = (
        when(is_assistant, "assistant")
        .when(message["speaker"].isNull(), "system")
        .otherwise(concat(lit("user name="), url_encode(message["speaker"])))
    )
    escape_pattern = "|".join(
        f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in template
    )
    content = regexp_replace(message["text"], escape_pattern, _ZERO_WIDTH_SPACE)
    return struct(
        concat(lit(template.start), header, lit("\n")).alias("head"),
        concat(content, lit(template.end)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _build_loss_mask(rendered: Column) -> Column:
    def update_mask(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["head"])
        end = start + length(message["body"])
        extended_mask = array_append(
            acc["mask"], struct(start.alias("start"), end.alias("end"))
        )
        mask = when(message["is_own"], extended_mask).otherwise(acc["mask"])
        return struct((end + 1).alias("length"), mask.alias("mask"))

    empty_mask = array().cast("array<struct<start: int, end: int>>").alias("mask")
    return aggregate(rendered, struct(lit(0).alias("length"), empty_mask), update_mask)[
        "mask"
    ]
