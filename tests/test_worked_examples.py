"""Tests for report jobs on small tables with hand-computed expected results.

All chat turns, addresses and malformed requests are synthetic test data.
"""

import json
from datetime import datetime

import pytest

from modelframe.jobs import (
    agents,
    call_log,
    classification,
    evaluation,
    indexing,
    translation,
)
from modelframe.sources.tables import MESSAGES_TYPE
from tests.fakes import make_scripted_chat_model
from tests.support import rows, write_table

AGENT_CONFIGS_SCHEMA = (
    "agent_id long, llm_endpoint string, agent_prompt string, tool_names array<string>"
)
ZERO_VECTOR = [0.0] * 1024


def records(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def at(hour: int) -> datetime:
    return datetime(2024, 3, 1, hour)


def make_chat_request(text: str, **fields) -> str:
    return json.dumps({"messages": [{"role": "user", "content": text}], **fields})


def test_backlog_reports_latest_attempt_per_failed_request(spark, tmp_path):
    calls = records(
        "call_id origin_id called_at status_code",
        *[(1, 1, at(1), 500), (2, 1, at(2), 200)],
        *[(3, 3, at(5), 400), (4, 3, at(4), 503), (4, 3, at(4), 503)],
        *[(5, 5, at(1), 404), (6, 5, at(1), None)],
        (7, 7, at(1), 429),
    )
    backlog_df = call_log.failed_call_backlog(
        spark, write_table(spark, tmp_path, "model_calls", calls)
    )
    assert rows(backlog_df, "origin_id", "attempts", "last_status", "retryable") == [
        (3, 2, 400, False),
        (5, 2, None, True),
        (7, 1, 429, True),
    ]


def test_replay_preserves_response_format_max_tokens_and_user(spark, tmp_path, log):
    response_format = {
        "type": "json_schema",
        "json_schema": {"name": "n", "schema": {"type": "integer"}},
    }
    requests = [
        make_chat_request(
            "good",
            response_format=response_format,
            max_tokens=7,
            custom_inputs={"user_email": "a@b"},
        ),
        make_chat_request("bad", response_format=response_format),
        make_chat_request("free", response_format={"type": "text"}),
        make_chat_request("down", response_format=response_format),
        '{"messages": [',
    ]
    calls = records(
        "call_id origin_id request", *((n, n, text) for n, text in enumerate(requests))
    )
    model = make_scripted_chat_model(
        log, {"good": "5", "down": OSError("down")}, default='"five"'
    )
    data_dir = write_table(spark, tmp_path, "model_calls", calls)
    replayed_df = call_log.failed_call_replay(spark, data_dir, model=model)
    assert rows(replayed_df, "origin_id", "status", "verdict") == [
        (0, "ok", "valid"),
        (1, "bad_reply", "mismatch"),
        (2, "ok", None),
        (3, "failed", None),
        (4, "malformed", None),
    ]
    calls_by_prompt = {call["messages"][0]["content"]: call for call in log.entries()}
    assert [
        calls_by_prompt[text]["options"]["max_tokens"] for text in ("good", "bad")
    ] == [7, None]
    assert calls_by_prompt["good"]["options"]["response_format"]["schema"] == {
        "type": "integer"
    }
    assert calls_by_prompt["good"]["other_values"] == {
        "custom_inputs": {"user_email": "a@b"}
    }
    assert calls_by_prompt["free"]["other_values"] == {
        "response_format": {"type": "text"}
    }


def test_signature_inference_counts_fields_by_type(spark, tmp_path):
    requests = [
        (1, '{"a":1,"b":null}'),
        (1, '{"a":1,"b":null}'),
        (2, '{"a":"x","b":[]}'),
        (3, "[]"),
    ]
    calls = records("call_id request endpoint", *((*row, "chat") for row in requests))
    signatures_df = call_log.signature_inference(
        spark, write_table(spark, tmp_path, "model_calls", calls)
    )
    assert rows(signatures_df.drop("endpoint")) == [
        ("a", "number", 1, 0.5, True),
        ("a", "string", 1, 0.5, True),
        ("b", "array", 1, 0.5, False),
        ("b", "null", 1, 0.5, False),
    ]


def test_index_reports_show_upsert_status_and_source_mismatches(spark, tmp_path):
    index_records = records(
        "record_seq batch_id id content text_vector",
        *[
            (1, 1, 1, "old", ZERO_VECTOR),
            (2, 1, 1, "same", ZERO_VECTOR),
            (2, 1, 1, "same", ZERO_VECTOR),
        ],
        *[
            (3, 2, 2, "old", ZERO_VECTOR),
            (4, 2, 3, "gone", ZERO_VECTOR),
            (5, 2, None, "", ZERO_VECTOR),
        ],
        (6, 3, 4, "lost", [1.0]),
    )
    emails = records(
        "id version content deleted",
        *[(1, 1, "same", False), (2, 1, "old", False), (2, 2, "new", False)],
        *[
            (3, 1, "gone", False),
            (3, 2, None, True),
            (4, 1, "lost", False),
            (5, 1, None, False),
        ],
    )
    write_table(spark, tmp_path, "emails", emails)
    data_dir = write_table(spark, tmp_path, "index_records", index_records)
    assert rows(indexing.index_upsert_report(spark, data_dir)) == [
        (1, 1, 1, 0, "success"),
        (2, 2, 0, 1, "partial"),
        (3, 0, 0, 1, "failure"),
    ]
    assert rows(indexing.index_source_audit(spark, data_dir)) == [
        (2, "stale", 2, 3),
        (3, "orphan", None, 4),
        (4, "missing", 1, None),
    ]


def test_request_ends_with_last_user_turn(spark, tmp_path):
    turns = records(
        "conv_id turn role text",
        *[
            (1, 9, "assistant", "d"),
            (1, 1, "user", "a"),
            (1, 2, "assistant", "b"),
            (1, 5, "user", "c"),
        ],
        *[
            (2, 0, "user", "e"),
            (2, 0, "user", "e"),
            (2, 1, "system", "f"),
            (2, 2, "assistant", "g"),
        ],
        *[(3, 0, "user", None), (3, 1, "assistant", "h")],
    )
    schema = "conv_id long, turn long, role string, text string"
    data_dir = write_table(spark, tmp_path, "conversations", turns, schema)
    assert rows(agents.requests_from_turns(spark, data_dir)) == [
        (1, [("user", "a"), ("assistant", "b"), ("user", "c")], "d"),
        (2, [("user", "e")], None),
    ]


def test_tool_audit_lists_declared_or_used_tools(spark, tmp_path):
    catalog = records(
        "full_name catalog_name schema_name", ("c.s.a", "c", "s"), ("c.s.b", "c", "s")
    )
    schema = "full_name string, catalog_name string, schema_name string"
    write_table(spark, tmp_path, "tool_catalog", catalog, schema)
    configs = records("agent_id tool_names", (1, ["c.s.x*", "c.*", "c.s.a"]))
    write_table(spark, tmp_path, "agent_configs", configs, AGENT_CONFIGS_SCHEMA)
    spans = records(
        "kind name", ("tool", "c.s.a"), ("tool", "c.s.a"), ("tool", "z"), ("llm", "m")
    )
    calls = records("call_id agent_id response", *[(1, 1, {"trace": spans})] * 2)
    data_dir = write_table(spark, tmp_path, "model_calls", calls)
    assert rows(agents.tool_use_audit(spark, data_dir)) == [
        (1, "c.s.a", True, 2),
        (1, "c.s.b", True, 0),
        (1, "z", False, 1),
    ]


def test_confusion_matrix_counts_held_out_questions(spark, tmp_path):
    # The MD5 of "a" starts with 0 and that of "h" with 2, so only these two are held out.
    labelled_questions = [
        ("a x", "Sports"),
        ("h x", "Music"),
        ("a", "Sports"),
        ("a", "News"),
        ("h", "Music"),
    ]
    prompts = records(
        "prompt_id question tagged_category",
        *((n, *row) for n, row in enumerate(labelled_questions)),
    )
    data_dir = write_table(spark, tmp_path, "tagged_prompts", prompts)
    confusion_matrix = rows(classification.classifier_confusion(spark, data_dir))
    assert (
        len(confusion_matrix) == 16
        and ("Politics", "Politics", 0, None, None) in confusion_matrix
    )
    assert [cell for cell in confusion_matrix if cell[2]] == [
        ("Music", "Music", 1, 1, 1),
        ("News", "Sports", 1, 1, 0.5),
        ("Sports", "Sports", 1, 1, 0.5),
    ]


def test_round_trip_counts_untranslated_and_recovered_words(spark, tmp_path):
    lexicon = records(
        "src_lang tgt_lang src_token tgt_token weight",
        ("eng_Latn", "ita_Latn", "cat", "gatto", 1),
        ("eng_Latn", "ita_Latn", "kitten", "gatto", 1),
        ("ita_Latn", "eng_Latn", "gatto", "cat", 1),
    )
    schema = "src_lang string, tgt_lang string, src_token string, tgt_token string, weight int"
    write_table(spark, tmp_path, "lexicon", lexicon, schema)
    requests = records("request_id text", (1, "Cat and kitten"), (2, "42"), (3, None))
    data_dir = write_table(spark, tmp_path, "translation_requests", requests)
    assert rows(
        translation.translation_round_trip(spark, data_dir, via=["ita_Latn"])
    ) == [
        (1, "ita_Latn", 3, 1, 2, pytest.approx(2 / 3)),
        (2, "ita_Latn", 0, 0, 0, None),
    ]


@pytest.fixture(scope="module")
def exam(spark, tmp_path_factory) -> str:
    """Write a small evaluation dataset and return its directory.

    The relevant passage ranks first for case 1 and second for case 2. Case 3 has none.
    """
    data_dir = tmp_path_factory.mktemp("exam")
    qa_rows = [
        (1, "salt price", "Five"),
        (2, "tea weight", "nine"),
        (3, None, "x"),
        (4, "salt", "?"),
    ]
    cases = [
        (n, {"messages": [{"role": "user", "content": q}]}, answer)
        for n, q, answer in qa_rows
    ]
    schema = f"case_id long, inputs struct<messages:{MESSAGES_TYPE}>, expected_response string"
    write_table(
        spark,
        data_dir,
        "eval_cases",
        records("case_id inputs expected_response", *cases),
        schema,
    )
    passages = records(
        "passage_id tool_name text",
        *[(1, "a", "salt price five"), (2, "a", "tea weight"), (3, "b", "tea nine")],
    )
    schema = "passage_id long, tool_name string, text string"
    write_table(spark, data_dir, "report_passages", passages, schema)
    configs = records("agent_id tool_names", (1, ["a", "b"]), (2, ["b"]), (3, None))
    write_table(spark, data_dir, "agent_configs", configs, AGENT_CONFIGS_SCHEMA)
    responses = [(1, 1, "five!"), (1, 2, "eight"), (3, 2, "seven"), (3, 2, "NINE")]
    calls = [
        (call_id, at(1), run_no, case_id, {"choices": [{"message": {"content": text}}]})
        for call_id, (run_no, case_id, text) in enumerate(responses)
    ]
    return write_table(
        spark,
        data_dir,
        "model_calls",
        records("call_id called_at run_no case_id response", *calls),
    )


def test_regression_report_compares_with_previous_run(spark, exam):
    assert rows(evaluation.eval_run_regressions(spark, exam)) == [
        (3, 1, 1, "broken", "five!", None),
        (3, 2, 1, "fixed", "eight", "NINE"),
    ]


def test_retrieval_recall_and_mrr_at_k(spark, exam):
    assert rows(evaluation.eval_retrieval_recall(spark, exam, counts=[1, 2])) == [
        (1, 3, 1, pytest.approx(1 / 3), pytest.approx(1 / 3)),
        (2, 3, 2, pytest.approx(2 / 3), pytest.approx(1 / 2)),
    ]


def test_configs_with_equal_pass_counts_share_rank(spark, exam):
    assert rows(evaluation.eval_config_comparison(spark, exam)) == [
        (1, 3, 2, 1, 1),
        (2, 3, 1, 1, 1),
        (3, 3, 0, 0, 3),
    ]
