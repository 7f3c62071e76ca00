"""Render each conversation once per participant, with that participant as the assistant.

Implemented entirely in Spark SQL. Turns are shuffled once, before exploding by participant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.joins import with_join_hint
from recallgap.frames.ranking import add_global_position

# ChatML message delimiters.
START, END = "<|im_start|>", "<|im_end|>"
_UNKNOWN_SPEAKER = "unknown"
_TURN_ORDER = ["unnumbered", "turn", "speaker", "text"]
_BLOCK_SIZE = 128


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")


def _group_whole_conversations(turns_df: DataFrame) -> DataFrame:
    speakers = F.array_distinct("turns.speaker")
    return (
        turns_df.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .withColumns(
            {"part": F.lit(0).cast("long"), "perspective": F.explode(speakers)}
        )
        .withColumn("context", F.slice("turns", 1, 0))
    )


def _split_conversations(
    turns_df: DataFrame, system_roles: Sequence[str], max_turns: int
) -> DataFrame:
    """Split conversations into parts of at most `max_turns` turns.

    Turns are numbered by a range-partitioned sort, so even one huge conversation uses all tasks.
    """
    numbered_df = add_global_position(
        turns_df, [F.col(name) for name in ("conv_id", *_TURN_ORDER)]
    )
    starts_df = numbered_df.groupBy("conv_id").agg(F.min("position").alias("beginning"))
    part = F.expr(f"(position - beginning) DIV {max_turns}")
    with_part_df = numbered_df.join(with_join_hint(starts_df), "conv_id").withColumn(
        "part", part
    )
    system_prompts_df = (
        with_part_df.where((F.col("part") == 0) & F.col("speaker").isin(*system_roles))
        .groupBy("conv_id")
        .agg(_collect_sorted_turns().alias("opening"))
    )
    parts_df = with_part_df.groupBy("conv_id", "part").agg(_collect_sorted_turns())
    previous_df = parts_df.selectExpr(
        "conv_id", "part + 1 AS part", "turns AS previous"
    )
    empty_turns = F.slice("turns", 1, 0)
    # Part 1 already gets the system prompt from the turns of part 0.
    system_prompt = F.coalesce(F.when(F.col("part") > 1, F.col("opening")), empty_turns)
    return (
        parts_df.join(previous_df.hint("merge"), ["conv_id", "part"], "left")
        .join(with_join_hint(system_prompts_df), "conv_id", "left")
        .withColumn(
            "context", F.concat(system_prompt, F.coalesce("previous", empty_turns))
        )
        .withColumn("perspective", F.explode(F.array_distinct("turns.speaker")))
        .drop("opening", "previous")
    )


def _escape_special_tokens(text: Column) -> Column:
    """Escape substrings that could be parsed as ChatML delimiters."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _render_message(
    turn: Column, system_roles: Sequence[str], trainable: bool
) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(F.col("perspective"))
    name = F.regexp_replace(
        F.coalesce(turn["speaker"], F.lit(_UNKNOWN_SPEAKER)), r"\s", "_"
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"].isin(*system_roles), "system")
        .otherwise(F.concat(F.lit("user name="), _escape_special_tokens(name)))
    )
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        F.concat(_escape_special_tokens(turn["text"]), F.lit(END)).alias("body"),
        (is_assistant & F.lit(trainable)).alias("trained"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    """Return the character ranges of the message bodies that contribute to the loss."""

    def prefix_sums(lengths: Column, initial: Column) -> Column:
        def append_sum(acc: Column, length: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + length)

        return F.aggregate(lengths, F.array(initial), append_sum)

    def message_lengths(block: Column) -> Column:
        return F.transform(
            block, lambda msg: F.length(msg["head"]) + F.length(msg["body"]) + 1
        )

    def message_span(message: Column, offset: Column) -> Column:
        start = offset + F.length(message["head"])
        end = start + F.length(message["body"])
        return F.when(
            message["trained"], F.struct(start.alias("start"), end.alias("end"))
        )

    def block_spans(block: Column, offset: Column) -> Column:
        return F.zip_with(
            block, prefix_sums(message_lengths(block), offset), message_span
        )

    # `array_append` copies the array, so compute prefix sums within blocks and then across them.
    block_starts = F.sequence(F.lit(1), F.size(messages), F.lit(_BLOCK_SIZE))
    blocks = F.transform(
        block_starts, lambda start: F.slice(messages, start, _BLOCK_SIZE)
    )
    totals = F.transform(
        blocks,
        lambda block: F.element_at(prefix_sums(message_lengths(block), F.lit(0)), -1),
    )
    spans_by_block = F.array_compact(
        F.zip_with(blocks, prefix_sums(totals, F.lit(0)), block_spans)
    )
    return F.array_compact(F.flatten(spans_by_block))


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    system_roles: Sequence[str] = ("system",),
    max_turns: int | None = None,
) -> DataFrame:
    """Build training examples from rows with `conv_id`, `turn`, `text` and `speaker_col`.

    Returns one row per `conv_id`, `part` and `perspective`. Its `text` is ChatML in which that
    participant is the assistant, other participants are named users, and `system_roles` remain
    system messages. `turn_mask` flags the assistant messages to train on, and `loss_spans` holds
    their half-open character ranges, including the end delimiter.

    By default, each conversation is rendered in full as part 0 and, like any document, must fit in
    a single task. Text is never truncated. Setting `max_turns` bounds the group size by splitting
    conversations into parts of that many turns, each rendered once per speaker in that part.
    Later parts are prefixed with context that is excluded from the loss: the system messages of
    the first part and the entire previous part. `turn_mask` has entries for these context
    messages, but `n_turns` does not count them.

    Turns are ordered by `turn` (nulls last), with ties broken by speaker and text. Duplicate rows
    produce duplicate messages. Null text is treated as empty. A null speaker is rendered as the
    user "unknown" and gets no perspective, so a conversation with only null and system speakers
    produces no examples. Rows with a null `conv_id` are dropped. Other columns are ignored, and
    empty input produces empty output.
    """
    turns_df = turns_df.dropna(subset="conv_id").select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    if max_turns is None:
        conversations_df = _group_whole_conversations(turns_df)
    else:
        conversations_df = _split_conversations(turns_df, system_roles, max_turns)

    perspective = F.col("perspective")
    messages = F.col("messages")
    lines = F.transform(
        messages, lambda msg: F.concat(msg["head"], msg["body"], F.lit("\n"))
    )
    context_messages = F.transform(
        "context", lambda turn: _render_message(turn, system_roles, trainable=False)
    )
    turn_messages = F.transform(
        "turns", lambda turn: _render_message(turn, system_roles, trainable=True)
    )
    return (
        conversations_df.where(
            perspective.isNotNull() & ~perspective.isin(*system_roles)
        )
        .withColumn("messages", F.concat(context_messages, turn_messages))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.size("turns").alias("n_turns"),
            F.array_join(lines, "").alias("text"),
            messages["trained"].alias("turn_mask"),
            _compute_loss_spans(messages).alias("loss_spans"),
        )
    )
