"""Render chat logs for training, dropping conversations that are prefixes of longer ones.

A chat service logs the full history with every request, so a conversation of n exchanges is
logged as n growing snapshots. Training on all of them would duplicate the early turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframe.plans.joins import LookupTable
from modelframe.plans.workspace import materialize

# A prefix hash consists of two independent 64-bit halves.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, role, newline, text, ``end`` and a trailing newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def render(self, turn: Column) -> Column:
        role = self._disarm(turn["role"])
        text = self._disarm(turn["text"])
        return F.concat(
            F.lit(self.start), role, F.lit("\n"), text, F.lit(self.end + "\n")
        )

    def _disarm(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so that a message cannot inject a turn."""
        for marker in filter(None, (self.start, self.end)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame, template: ChatTemplate | None = None, turns_per_part: int = 1024
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows, dropping chats that are prefixes of others.

    The result has ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``text``. A part covers
    ``turns_per_part`` turn numbers, so a typical conversation is one row and a very long one is
    split across tasks. Identical conversations are deduplicated to the smallest id and counted
    in ``n_copies``.

    Turns are compared by order, role and text, not by turn number. Duplicate rows count once.
    Ties on turn number are broken by role and text, and null turn numbers sort first.
    Null text defaults to an empty string and a null role to ``unknown``. Rows with a null
    ``conv_id`` are dropped.
    """
    template = template or ChatTemplate()
    parts = materialize(_group_turns_into_parts(turns, turns_per_part))
    prefixes = materialize(_prefix_hashes(parts))
    distinct_chats = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_HALVES)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(*_HASH_HALVES).distinct()
    maximal_chats = materialize(
        distinct_chats.join(proper_prefixes, list(_HASH_HALVES), "left_anti").drop(
            *_HASH_HALVES
        )
    )
    return (
        LookupTable(maximal_chats, "conv_id")
        .attach(parts, "inner")
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            "n_copies",
            F.array_join(F.transform("turns", template.render), "").alias("text"),
        )
    )


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_part)
    return (
        turns.filter("conv_id IS NOT NULL")
        .select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
    )


def _prefix_hashes(parts: DataFrame) -> DataFrame:
    """Hash the conversation prefix ending at each turn, and flag the full conversation.

    The hash is a cumulative XOR of per-turn hashes of position, role and text. Each part
    therefore needs only the total length and hash of the preceding parts, and no window
    partition holds turns from more than one part.
    """
    part_keys = ["conv_id", "part"]
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    digests = F.transform(
        "turns", lambda turn: F.md5(F.to_json(turn.dropFields("turn")))
    )
    hashed_parts = materialize(parts.select(*part_keys, digests.alias("digests")))
    part_offsets = hashed_parts.select(
        *part_keys, F.size("digests").alias("size")
    ).select(
        *part_keys,
        F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias("first"),
        F.when(F.lead("part").over(conv_window).isNull(), F.col("size") - 1).alias(
            "last_at"
        ),
    )
    turn_hashes = (
        hashed_parts.join(part_offsets.hint("merge"), part_keys)
        .select(
            *part_keys,
            "first",
            "last_at",
            F.posexplode("digests").alias("at", "digest"),
        )
        .withColumn("position", F.col("first") + F.col("at"))
        .withColumns(
            {
                half: F.xxhash64(F.lit(half), "position", "digest")
                for half in _HASH_HALVES
            }
        )
    )
    preceding_hashes = turn_hashes.groupBy(*part_keys).agg(
        *(
            F.bit_xor(F.bit_xor(half)).over(preceding_window).alias(f"earlier_{half}")
            for half in _HASH_HALVES
        )
    )

    def build_prefix_hash(half: str) -> Column:
        local_hash = F.bit_xor(half).over(Window.partitionBy(*part_keys).orderBy("at"))
        return local_hash.bitwiseXOR(F.coalesce(f"earlier_{half}", F.lit(0))).alias(
            half
        )

    is_last_turn = F.col("at").eqNullSafe(F.col("last_at")).alias("is_whole")
    joined = turn_hashes.join(preceding_hashes.hint("merge"), part_keys)
    return joined.select("conv_id", *map(build_prefix_hash, _HASH_HALVES), is_last_turn)
