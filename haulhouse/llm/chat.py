"""Render multi-party conversations from each participant's perspective, with loss masks.

The participant takes the assistant role, and every other participant becomes a named user:

    <|im_start|>user name=ana
    Who drives today?<|im_end|>
    <|im_start|>assistant
    I do.<|im_end|>

Conversations are split into bounded parts, so no task collects a long one in full. Text is shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    floor,
    isnull,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from haulhouse.llm.documents import eval_once, text
from haulhouse.operators.joins import broadcast_if_small, lookup_join
from haulhouse.operators.lineage import materialise_and_measure

# The ChatML special tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
TURNS_PER_PART = 512


def render_perspectives(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render `turns_df` (`conv_id`, `turn`, `role`, `text`) once per participant (every role except system).

    Returns one row per conversation, participant and part:

    conv_id, participant, first_turn, slice: the row key. Order by the last two, nulls last, to reconstruct the
        conversation. Turn numbers in [0, `turns_per_part`) form one part, and so on.
    n_turns, text: the turn count and rendered text.
    turn_mask: whether each turn belongs to the participant.
    loss_spans: the character ranges [`start`, `end`) to train on, covering the participant's text and end tokens.

    Exact duplicate rows are dropped. Ties on turn number are broken by a content hash, and null turn numbers
    sort last. If ties make a part too large, each of its turn numbers becomes a separate part, split into
    slices. Null text is treated as empty, a null or blank role becomes "unknown", and rows with a null id form
    one conversation. A conversation with only system turns is rendered with a null participant.
    Special tokens in the text have their pipes removed so that they cannot end a turn. Text is never truncated.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    speaker = when(text("role").rlike(r"\S"), text("role")).otherwise(UNKNOWN_SPEAKER)
    normalised_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long").alias("turn"),
        speaker.alias("speaker"),
        text().alias("text"),
    )
    assigned_df = _with_parts(
        normalised_df.withColumn("draw", xxhash64("speaker", "text")), turns_per_part
    )
    sortable_turn = struct(
        isnull("turn").alias("unnumbered"), "turn", "draw", "speaker", "text"
    )
    parts_df = assigned_df.groupBy("conversation", "part").agg(
        sort_array(collect_set(sortable_turn)).alias("turns")
    )

    participants_df = normalised_df.filter(col("speaker") != SYSTEM).selectExpr(
        "conversation", "speaker AS participant"
    )
    perspectives_df = lookup_join(
        assigned_df.select("conversation", "part").distinct(),
        participants_df.distinct(),
        "conversation",
    )
    messages_df = parts_df.join(perspectives_df, ["conversation", "part"]).withColumn(
        "messages", eval_once(transform("turns", _render_message))
    )
    rendered_turns = transform(
        "messages", lambda message: concat(message["head"], message["body"], lit("\n"))
    )
    return messages_df.select(
        "conversation.conv_id",
        "participant",
        col("turns")[0]["turn"].alias("first_turn"),
        "part.slice",
        size("messages").alias("n_turns"),
        array_join(rendered_turns, "").alias("text"),
        col("messages.own").alias("turn_mask"),
        _loss_spans(col("messages")).alias("loss_spans"),
    )


def _with_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    if turns_per_part < 1:
        raise ValueError("A part needs a turn.")
    block_start = col("turn") - pmod("turn", lit(turns_per_part))
    bucketed_df = turns_df.withColumn("block", struct(block_start.alias("lowest_turn")))
    block_sizes_df = bucketed_df.groupBy("conversation", "block").agg(
        count_distinct(struct("turn", "draw")).alias("size")
    )
    oversized_df = block_sizes_df.filter(col("size") > turns_per_part)
    joined_df = lookup_join(
        bucketed_df,
        broadcast_if_small(*materialise_and_measure(oversized_df, count("*"))),
        block_sizes_df.columns[:2],
    )
    # Slices are ranges of the tie-breaking hash, so they preserve the sort order.
    hash_fraction = shiftright("draw", 32) / 2**32 + 0.5
    part_key = struct(
        when(isnull("size"), col("block.lowest_turn"))
        .otherwise(col("turn"))
        .alias("turn"),
        coalesce(
            floor(hash_fraction * ceil(col("size") / turns_per_part)), lit(0)
        ).alias("slice"),
    )
    return joined_df.withColumn("part", part_key)


def _render_message(turn: Column) -> Column:
    is_participant = turn["speaker"].eqNullSafe(col("participant"))
    named_user = concat(
        lit("user name="),
        regexp_replace(_escape_special_tokens(turn["speaker"]), r"\s+", "_"),
    )
    role = (
        when(is_participant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(named_user)
    )
    return struct(
        concat(lit(TURN_START), role, lit("\n")).alias("head"),
        concat(_escape_special_tokens(turn["text"]), lit(TURN_END)).alias("body"),
        is_participant.alias("own"),
    )


def _escape_special_tokens(value: Column) -> Column:
    for token in (TURN_START, TURN_END):
        value = replace(value, lit(token), lit(token.replace("|", "")))
    return value


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(message["head"])
        end = start + length(message["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("at"),
            when(message["own"], updated_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial_acc = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(messages, initial_acc, accumulate_spans, lambda acc: acc["spans"])
