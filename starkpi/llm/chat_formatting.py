"""Render each dialogue as ChatML once per participant, with that participant as the assistant.

A regular dialogue's text is shuffled only once, and its participants are derived from the collected turns. Long
dialogues are split into parts with a bounded number of turns, so no task has to hold a whole one in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from starkpi.llm.storage import store
from starkpi.llm.text import with_non_inlined_columns
from starkpi.operators.ordering import with_row_number

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNNAMED = "system", "unknown"

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "text"]


def rotate_perspectives(
    conversations: DataFrame, speaker_col: str = "role", turns_per_part: int = 256
) -> DataFrame:
    """Render `conversations` (`conv_id`, `turn`, `speaker_col`, `text`) as one row per dialogue, participant and part.

    In each row's `text`, the participant named in `assistant` has the assistant role and the others are named
    users. The 'system' speaker keeps its role and is not a participant. `loss_spans` holds the 0-based,
    half-open character ranges to train on: the assistant's messages and their end tokens. A dialogue longer
    than `turns_per_part` turns spans several rows; concatenate their texts in `part` order to reconstruct it.

    A null or blank speaker becomes 'unknown', and null text becomes an empty string. Null turn numbers sort last,
    ties are broken by speaker and text, and duplicate rows are all rendered. Special tokens in a text or name are
    escaped so they cannot inject turns. A dialogue with no participants has a null `assistant`. Rows with a
    null `conv_id` are grouped into one dialogue.
    """
    speaker_name = trim(
        regexp_replace(
            _escape_special_tokens(col(speaker_col).cast("string")), r"\s+", " "
        )
    )
    turns = conversations.select(
        struct("conv_id").alias("dialogue"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(nullif(speaker_name, lit("")), lit(UNNAMED)).alias("speaker"),
        _escape_special_tokens(coalesce("text", lit(""))).alias("text"),
    )
    long_dialogues = store(
        turns.groupBy("dialogue")
        .count()
        .filter(col("count") > turns_per_part)
        .select("dialogue")
    )
    perspectives = _build_dialogue_perspectives(
        long_dialogues.exclude_from(turns, "dialogue")
    )
    if long_dialogues.rows:
        perspectives = perspectives.unionByName(
            _build_chunked_perspectives(
                turns.join(long_dialogues.side, "dialogue", "left_semi"), turns_per_part
            )
        )
    perspectives = with_non_inlined_columns(
        perspectives, messages=transform("turns", _render_message)
    )
    return perspectives.select(
        "dialogue.conv_id",
        "assistant",
        "part",
        size("messages").alias("n_turns"),
        array_join(
            transform("messages", lambda m: concat(m.header, m.body, lit("\n"))), ""
        ).alias("text"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\|(?=\w+\|>)", "< |")


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    return turns.groupBy("dialogue", part.cast("long").alias("part")).agg(
        sorted_turns.alias("turns")
    )


def _build_dialogue_perspectives(turns: DataFrame) -> DataFrame:
    """Collect each dialogue's `turns` into a single `part` and emit one row per `assistant`."""
    participants = array_remove(array_distinct("turns.speaker"), SYSTEM)
    return _collect_turns(turns, lit(0)).withColumn(
        "assistant", explode_outer(participants)
    )


def _build_chunked_perspectives(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long dialogues into ordered parts. Every participant gets every part, even those where they have no turn."""
    # Identical rows can be numbered in any order. The row id only allows a partition boundary to fall between them.
    turns_with_id = turns.withColumn("row", monotonically_increasing_id())
    numbered_turns = with_row_number(
        turns_with_id, ["dialogue", *_TURN_SORT_COLUMNS, "row"], "number"
    )
    dialogue_offsets = store(
        numbered_turns.groupBy("dialogue").agg(F.min("number").alias("first"))
    )
    parts = _collect_turns(
        dialogue_offsets.attach_to(numbered_turns, "dialogue"),
        expr(f"(number - first) div {int(turns_per_part)}"),
    )
    participants = turns.filter(col("speaker") != SYSTEM).select(
        "dialogue", col("speaker").alias("assistant")
    )
    return store(participants.distinct()).attach_to(parts, "dialogue", "left")


def _render_message(turn: Column) -> Column:
    is_assistant = turn.speaker.eqNullSafe(col("assistant"))
    role = (
        when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), turn.speaker))
    )
    return struct(
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        concat(turn.text, lit(TURN_END)).alias("body"),
        is_assistant.alias("trained"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.offset + length(message.header)
        end = start + length(message.body)
        extended_spans = concat(
            acc.spans, array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(message.trained, extended_spans).otherwise(acc.spans)
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    return aggregate(
        messages,
        struct(lit(0).alias("offset"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
