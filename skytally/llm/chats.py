"""Convert chat logs to training text using only DataFrame functions.

Chat services log the full history with every request, so most logged conversations are prefixes of a longer one.
These are deduplicated before rendering to avoid training on early turns repeatedly.

The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are sorted by ``turn``,
nulls first, and only their relative order matters. Ties are broken by role (system, then user, then others), then
by content hash. Duplicate rows count once, null roles become ``unknown``, null text is treated as empty, and rows
with a null ``conv_id`` are dropped. Empty input produces empty output.

Conversations are split into parts of ``part_turns`` turn numbers to spread very long logs across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.numbering import with_group_row_number
from skytally.llm.spans import span
from skytally.llm.tables import checkpoint_and_clean_shuffles, text_or_empty
from skytally.operators.joins import join_lookup
from skytally.sources.folders import scratch_folder

_ORDER = ["turn", "precedence", "digest"]
_HASH = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``start``, role, newline, text, ``end``, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Deduplicate conversations and render them with the chat template.

    Returns ``conv_id``, ``part``, ``n_copies``, ``n_turns``, ``text`` and ``loss_spans``. Concatenate the parts in
    order to get a conversation's full text; all but the longest conversations have only part 0. ``loss_spans``
    holds the character ranges (``start``, ``stop``) written by the trained role, including the end marker.
    Markers inside a role or text are escaped with a space after their first character to prevent turn injection.
    """

    def escape_markers(value: Column) -> Column:
        for marker in (template.start, template.end):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return value

    turn_struct = F.struct(
        *_ORDER,
        F.concat(
            F.lit(template.start), escape_markers(F.col("role")), F.lit("\n")
        ).alias("header"),
        F.concat(escape_markers(F.col("text")), F.lit(template.end)).alias("body"),
        (F.col("role") == template.trained_role).alias("is_trained"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["body"], F.lit("\n"))
    )
    return (
        join_lookup(
            _normalize_turns(turns, part_turns),
            maximal_conversations(turns, part_turns),
            ["conv_id"],
        )
        .groupBy("conv_id", "part", "n_copies")
        .agg(F.sort_array(F.collect_set(turn_struct)).alias("turns"))
        .withColumns(
            {
                "n_turns": F.size("turns"),
                "text": F.array_join(lines, ""),
                "loss_spans": _loss_spans(),
            }
        )
        .drop("turns")
    )


def maximal_conversations(turns: DataFrame, part_turns: int = 1024) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for each conversation that is not a prefix of a longer one.

    Among exact duplicates, the smallest ``conv_id`` is kept.
    """
    with scratch_folder(turns.sparkSession) as scratch:
        prefixes = checkpoint_and_clean_shuffles(
            _prefix_hashes(_normalize_turns(turns, part_turns)), scratch
        )
        conversations = (
            prefixes.filter("is_whole")
            .groupBy(*_HASH)
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        )
        proper_prefixes = prefixes.filter(~F.col("is_whole")).select(*_HASH).distinct()
        return checkpoint_and_clean_shuffles(
            conversations.join(proper_prefixes, _HASH, "anti").drop(*_HASH)
        )


def _loss_spans() -> Column:
    """Return the character spans of the trained role's turn bodies in the rendered text."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        stop = start + F.length(turn["body"])
        spans = F.when(
            turn["is_trained"], F.array_append(acc["spans"], span(start, stop))
        )
        return F.struct(
            (stop + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, stop: int>>>"
    )
    return F.aggregate("turns", initial, add_turn)["spans"]


def _normalize_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Drop null ``conv_id`` rows, fill null roles and text, and add ``part``, sort keys and a content ``digest``."""
    role = F.coalesce("role", F.lit("unknown"))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"),
        "turn",
        F.when(role == "system", 0)
        .when(role == "user", 1)
        .otherwise(2)
        .alias("precedence"),
        F.sha2(F.concat_ws(" ", F.length(role), role, text_or_empty()), 224).alias(
            "digest"
        ),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix ending at each turn; ``is_whole`` marks the last turn.

    The hash is a cumulative XOR of per-turn hashes of position, role and text. It is computed within each part,
    then combined with the XOR of all preceding parts. The text itself is never shuffled.
    """
    numbered = with_group_row_number(
        turns.select("conv_id", "part", *_ORDER).distinct(),
        "conv_id",
        "part",
        _ORDER,
        "position",
    )
    hash_columns = (
        F.xxhash64(F.lit(name), "position", "digest").alias(name) for name in _HASH
    )
    turn_hashes = numbered.select("conv_id", "part", "position", *hash_columns)

    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    part_hashes = turn_hashes.groupBy("conv_id", "part").agg(
        F.max("position").alias("position"),
        *(F.bit_xor(name).alias(name) for name in _HASH),
    )
    carry_hashes = part_hashes.select(
        "conv_id",
        "part",
        F.max("position").over(Window.partitionBy("conv_id")).alias("last_position"),
        F.struct(
            *(
                F.zeroifnull(F.bit_xor(name).over(preceding_window)).alias(name)
                for name in _HASH
            )
        ).alias("carry"),
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return turn_hashes.join(carry_hashes, ["conv_id", "part"]).select(
        "conv_id",
        (F.col("position") == F.col("last_position")).alias("is_whole"),
        *(
            F.bit_xor(name)
            .over(running_window)
            .bitwiseXOR(F.col("carry")[name])
            .alias(name)
            for name in _HASH
        ),
    )
