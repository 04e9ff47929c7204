"""Convert conversations with any number of speakers into training examples, one per speaker.

From a speaker's perspective, their own turns have the assistant role and contribute to the loss, and
all other speakers are named users. Turns are rendered as ChatML::

    <|im_start|>user name=ada
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, literal, aliased_columns
from holdfast.operators.joins import salted_join
from holdfast.session import spill

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM = "system"
# Fallback name for a null speaker.
ANONYMOUS = "anonymous"
# Sentinel that sorts turns with a null turn number last.
MAX_TURN = (1 << 63) - 1
PART_KEYS = ["conv_id", "part"]


def render_perspectives(
    turns: DataFrame, speaker_col: str = "role", turns_per_part: int = 512
) -> DataFrame:
    """Render each conversation (``conv_id``, ``turn``, ``speaker_col``, ``text``) once per participant.

    Returns ``conv_id``, ``perspective``, ``first_turn``, ``split``, ``n_turns``, ``text``, ``loss_spans``
    and ``loss_chars``. Each span is a zero-based ``[start, end)`` range of code points in ``text`` that
    covers one of the participant's turns, including its end marker.

    Conversations are split into parts of ``turns_per_part`` turn numbers to avoid collecting a long one
    into a single row. Parts oversized by duplicate turn numbers are split further. Concatenating the parts
    in ``first_turn``, ``split`` order gives the full conversation; a typical one fits in a single part.

    System turns keep their role in every view. Null speakers are rendered as the user ``anonymous``.
    Neither gets a perspective, so a conversation with only such turns produces no rows. Null text is
    treated as empty, and ChatML markers in the text are escaped by inserting a space. Null turn numbers
    sort last, ties are broken by speaker and text, and rows are deduplicated on all three. Rows with a
    null ``conv_id`` are dropped, other columns are ignored, and empty input produces an empty result.
    """
    df = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {MAX_TURN}) AS turn",
        f"string(`{speaker_col}`) AS speaker",
        "coalesce(string(text), '') AS text",
    )
    # Use a struct key: as a separate column, a constant ``split`` would be optimised out of the join keys
    # but not the grouping keys, and the texts would be shuffled twice.
    df = with_columns(
        _split_into_parts(df, turns_per_part), part="struct(first_turn, split)"
    )
    participants = df.where(f"speaker <> {literal(SYSTEM)}").selectExpr(
        "conv_id", "speaker AS perspective"
    )
    views = salted_join(
        df.select(*PART_KEYS).distinct(), participants.distinct(), ["conv_id"], "part"
    )
    parts = df.groupBy(*PART_KEYS).agg(
        *aliased_columns(turns="sort_array(collect_set(struct(turn, speaker, text)))")
    )
    return _render_views(parts.join(views, PART_KEYS))


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``first_turn`` and ``split``, subdividing oversized parts by turn number and a hash."""
    df = with_columns(df, first_turn=f"turn - pmod(turn, {turns_per_part})", split="0L")
    oversized_parts = spill(
        df.groupBy("conv_id", "first_turn")
        .count()
        .where(f"count > {2 * turns_per_part}")
    )
    if oversized_parts.isEmpty():
        return df
    turn_counts = df.groupBy("conv_id", "first_turn", "turn").count()
    turn_counts = turn_counts.join(
        oversized_parts, ["conv_id", "first_turn"], "left_semi"
    ).drop("first_turn")
    return with_columns(
        salted_join(
            df.distinct(), turn_counts, ["conv_id", "turn"], "speaker, text", "left"
        ),
        first_turn="if(count IS NULL, first_turn, turn)",
        split=f"coalesce(pmod(xxhash64(text, speaker), ceil(count / {turns_per_part})), 0)",
    )


def _render_views(views: DataFrame) -> DataFrame:
    safe_name = f"regexp_replace(coalesce(turn.speaker, '{ANONYMOUS}'), {literal(r'(?U)[\s<|>]')}, '_')"
    role = (
        f"CASE turn.speaker WHEN perspective THEN 'assistant' WHEN '{SYSTEM}' THEN '{SYSTEM}' "
        f"ELSE 'user name=' || {safe_name} END"
    )
    safe_text = (
        f"regexp_replace(turn.text, {literal(r'<(?=\|im_(start|end)\|>)')}, '< ')"
    )
    message = (
        f"named_struct('head', '{TURN_START}' || {role} || '\\n', 'body', {safe_text} || '{TURN_END}', "
        "'own', turn.speaker <=> perspective)"
    )
    span = "named_struct('start', so_far.length + size.head, 'end', so_far.length + size.head + size.body)"
    spans = f"""aggregate(
        transform(messages, m -> named_struct('head', length(m.head), 'body', length(m.body), 'own', m.own)),
        named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start: long, end: long>>)),
        (so_far, size) -> named_struct(
            'length', so_far.length + size.head + size.body + 1,
            'spans', if(size.own, array_append(so_far.spans, {span}), so_far.spans)),
        so_far -> so_far.spans)"""
    views = with_columns(views, messages=f"transform(turns, turn -> {message})")
    return with_columns(views, loss_spans=spans).selectExpr(
        "conv_id",
        "perspective",
        "part.*",
        "size(messages) AS n_turns",
        "array_join(transform(messages, m -> m.head || m.body || '\\n'), '') AS text",
        "loss_spans",
        "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start) AS loss_chars",
    )
