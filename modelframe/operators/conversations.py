"""Validate, assemble, split and export conversations as training data.

A conversation is valid for fine-tuning if, after one optional system message, user and assistant
messages alternate, the last message is from the assistant, and no message is blank.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.arrays import size_or_zero
from modelframe.functions.messages import last_message_content
from modelframe.functions.text import is_blank
from modelframe.operators.classification import split_of
from modelframe.plans.joins import LookupTable
from modelframe.plans.ordering import with_position
from modelframe.plans.workspace import materialize
from modelframe.sources.store import Store

ROLES = ("system", "user", "assistant")


class ValidationResult(NamedTuple):
    verdicts: DataFrame
    valid: DataFrame
    quarantine: DataFrame


def chat_verdict(
    messages_col: str, allowed_answers: Sequence[str] | None = None
) -> Column:
    """Validate a message list, returning bad_role, empty_content, bad_order, no_answer or valid.

    If ``allowed_answers`` is given, any other final answer is reported as unknown_label.
    """
    last = F.try_element_at(messages_col, F.lit(-1))
    is_allowed = (
        F.lit(True)
        if allowed_answers is None
        else last["content"].isin(*allowed_answers)
    )
    roles = F.col(messages_col)["role"]
    has_valid_roles = F.forall(
        roles, lambda role: F.coalesce(role.isin(*ROLES), F.lit(False))
    )
    offset = F.get(roles, 0).eqNullSafe("system").cast("int")
    misordered_roles = F.filter(
        roles,
        lambda role, i: (i >= offset)
        & (role != F.when((i - offset) % 2 == 0, "user").otherwise("assistant")),
    )
    return (
        F.when(~has_valid_roles, "bad_role")
        .when(F.exists(F.col(messages_col)["content"], is_blank), "empty_content")
        .when(size_or_zero(misordered_roles) > 0, "bad_order")
        .when(~last["role"].eqNullSafe("assistant"), "no_answer")
        .when(~is_allowed, "unknown_label")
        .otherwise("valid")
    )


def prepare_chats(
    chats: DataFrame, allowed_answers: Sequence[str] | None = None
) -> DataFrame:
    """Add each conversation's ``verdict``, ``split``, last ``question`` and ``label``."""
    return chats.withColumns(
        {
            "verdict": chat_verdict("messages", allowed_answers),
            "question": last_message_content("messages"),
            "label": last_message_content("messages", "assistant"),
        }
    ).withColumn("split", split_of("question"))


def export_chats(chats: DataFrame, key: str, path: str) -> DataFrame:
    """Export the output of ``prepare_chats`` as JSON Lines partitioned by split, and read it back.

    Atomically replaces any previous export in the store at ``path``. Training jobs can find the
    files through the store's ``locations("export")``. Invalid conversations are quarantined in
    the ``set_aside`` table with their verdict.
    """
    store = Store(chats.sparkSession, path)
    is_valid = F.col("verdict") == "valid"
    store.replace(
        "set_aside", chats.filter(~is_valid).select(key, "messages", "verdict")
    )
    exported = store.replace(
        "export",
        chats.filter(is_valid).select(key, "messages", "split"),
        partition_by=["split"],
        file_format="json",
    )
    store.commit()
    return exported


def validate_turns(
    turns: DataFrame, messages_per_row: int = 10_000
) -> ValidationResult:
    """Validate conversations given as rows of conv_id, turn, role and text.

    Uses the verdicts of ``chat_verdict``, plus bad_turn for a null or duplicate turn number.
    A conversation need not fit in one task: turns are numbered globally, and roles alternate
    if and only if all user turns have one parity and all assistant turns the other.
    Valid conversations longer than ``messages_per_row`` are split into rows numbered by ``part``.
    """
    deduplicated = turns.select("conv_id", "turn", "role", "text").distinct()
    ordered, _ = with_position(
        deduplicated, "conv_id", "turn", F.xxhash64("role", "text")
    )
    role, position = F.col("role"), F.col("position")
    non_system_position = F.when(role != "system", position)
    parity = (non_system_position + (role == "assistant").cast("int")) % 2
    is_misordered = (
        (F.max(F.when(role == "system", position)) > F.min(position))
        | (F.min(parity) != F.max(parity))
        | (F.min(parity) != F.min(non_system_position) % 2)
    )
    verdict = (
        F.when(F.count_distinct("turn") < F.count("*"), "bad_turn")
        .when(F.count_if(role.isin(*ROLES)) < F.count("*"), "bad_role")
        .when(F.bool_or(is_blank("text")), "empty_content")
        .when(is_misordered, "bad_order")
        .when(F.max(F.when(role == "assistant", position)) == F.max(position), "valid")
        .otherwise("no_answer")
    )
    verdicts = materialize(
        ordered.groupBy("conv_id").agg(
            F.count("*").alias("turns"),
            verdict.alias("verdict"),
            F.min(position).alias("start"),
        )
    )
    validated = LookupTable(verdicts.drop("turns"), "conv_id").attach(ordered)
    part = F.floor((position - F.col("start")) / messages_per_row).alias("part")
    valid_groups = validated.filter(F.col("verdict") == "valid").groupBy(
        "conv_id", part
    )
    return ValidationResult(
        verdicts.drop("start"),
        valid_groups.agg(_turns_to_messages(F.collect_list(_turn())).alias("messages")),
        validated.filter(F.col("verdict") != "valid").select(
            *deduplicated.columns, "verdict"
        ),
    )


def assemble_requests(turns: DataFrame) -> DataFrame:
    """Return each conversation's ``messages`` through the last user turn, and ``logged_answer``.

    The last user turn is computed first, so the aggregation collects only the turns that belong
    to the request. Rows with nulls are dropped.
    """
    non_null = turns.select("conv_id", "turn", "role", "text").dropna()
    last_user_turns = materialize(
        non_null.filter(F.col("role") == "user")
        .groupBy("conv_id")
        .agg(F.max(_turn()).alias("last"))
    )
    in_request = _turn() <= F.col("last")
    next_turn = F.min(F.when(~in_request, _turn()))
    return (
        LookupTable(last_user_turns, "conv_id")
        .attach(non_null, "inner")
        .groupBy("conv_id")
        .agg(
            _turns_to_messages(F.collect_set(F.when(in_request, _turn()))).alias(
                "messages"
            ),
            F.when(next_turn["role"] == "assistant", next_turn["text"]).alias(
                "logged_answer"
            ),
        )
    )


def _turn() -> Column:
    return F.struct("turn", "role", "text")


def _turns_to_messages(turns: Column) -> Column:
    return F.transform(
        F.sort_array(turns),
        lambda turn: F.struct(
            turn["role"].alias("role"), turn["text"].alias("content")
        ),
    )
