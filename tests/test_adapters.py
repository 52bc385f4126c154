"""Tests for the model adapters, using a minimal ONNX model and mocked responses.

The chat messages, service URL and API key are dummy test values.
"""

import io
import json
import sys
import urllib.error
import urllib.request
from unittest.mock import MagicMock

import numpy as np
import pytest

from modelframe.models.adapters import (
    load_chat_service,
    load_embedding_service,
    load_onnx_encoder,
    load_seq2seq_translator,
)
from modelframe.models.backend import Backend, PermanentError
from modelframe.models.chat import ChatOptions, ChatRequest, ClientChatModel
from modelframe.models.embedding import Embedder
from modelframe.operators.extraction import ADDRESS_FORMAT
from tests.support import evaluate_expression


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def make_onnx_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build an ONNX model that maps each ID in ``input_ids`` to its row of ``embeddings``."""
    float_type, int64_type = 1, 7

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    dim_fields = [(1, dim) for dim in embeddings.shape]
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (
            5,
            encode_protobuf(
                *dim_fields,
                (2, float_type),
                (8, "table"),
                (9, embeddings.astype("<f4").tobytes()),
            ),
        ),
        (11, encode_value_info("input_ids", int64_type)),
        (11, encode_value_info("attention_mask", int64_type)),
        (12, encode_value_info("states", float_type)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 17))))


def test_onnx_encoder_embeds_full_texts_on_executors(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    files = {
        "model_file": f"{tmp_path}/model.onnx",
        "tokenizer_file": f"{tmp_path}/tokenizer.json",
    }
    tokenizer.save(files["tokenizer_file"])
    (tmp_path / "model.onnx").write_bytes(make_onnx_lookup_model(np.eye(3)))

    model = Embedder(Backend(load_onnx_encoder, files | {"max_tokens": 4}), dimension=3)
    samples = ["a", "a " * 30 + "b " * 40, ""]
    expected = [[0, 1, 0], [0, 0.6, 0.8], [0, 0, 0]]
    assert np.allclose(
        evaluate_expression(spark, model("t"), "t string", [(s,) for s in samples]),
        expected,
    )
    assert np.allclose(model.backend.load()(samples), expected)


@pytest.fixture
def service(monkeypatch):
    monkeypatch.setenv("TEST_CHAT_KEY", "made-up-key")
    monkeypatch.setattr(urllib.request, "urlopen", MagicMock())
    settings = {"base_url": "https://chat.example/v1/", "key_variable": "TEST_CHAT_KEY"}
    model = ClientChatModel(Backend(load_chat_service, settings, backoff_seconds=0))
    return model, urllib.request.urlopen


def test_converts_tool_calls_to_and_from_wire_format(service):
    model, urlopen = service
    tool_call = {"name": "c.s.find", "arguments": "{}"}
    wire_call = {
        "id": "call_1_0",
        "type": "function",
        "function": tool_call | {"name": "c__s__find"},
    }
    urlopen.return_value = io.StringIO(
        json.dumps({"choices": [{"message": {"tool_calls": [wire_call]}}]})
    )
    messages = [
        {"role": "user", "content": "salt?"},
        {"role": "assistant", "content": None, "tool_calls": [tool_call]},
        {"role": "tool", "content": "nothing", "name": "c.s.find"},
    ]
    request = ChatRequest(
        messages, ChatOptions(ADDRESS_FORMAT, 9), [{"name": "c.s.find"}], "small"
    )
    (result,) = model.send([request])

    assert result.value["choices"][0]["message"]["tool_calls"] == [tool_call]
    (http_request,) = urlopen.call_args.args
    body = json.loads(http_request.data)
    assert http_request.full_url == "https://chat.example/v1/chat/completions"
    assert http_request.headers["Authorization"] == "Bearer made-up-key"
    assert (body["model"], body["max_tokens"]) == ("small", 9)
    assert body["response_format"] == ADDRESS_FORMAT.envelope()
    assert body["messages"][1]["tool_calls"] == [wire_call]
    assert body["messages"][2]["tool_call_id"] == wire_call["id"]


@pytest.mark.parametrize(
    ("status", "attempts"), [(400, 1), (401, 1), (429, 3), (503, 3)]
)
def test_retries_only_transient_errors(service, status, attempts):
    model, urlopen = service
    urlopen.side_effect = urllib.error.HTTPError("url", status, "refused", {}, None)
    (result,) = model.send([ChatRequest([{"role": "user", "content": "hi"}])])
    assert result.attempts == urlopen.call_count == attempts
    assert str(status) in result.error


def test_embedding_service_preserves_input_order(service):
    _, urlopen = service
    items = [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]
    urlopen.return_value = io.StringIO(json.dumps({"data": items}))
    assert load_embedding_service("https://chat.example", "small")(["a", "b"]) == [
        [1.0],
        [2.0],
    ]
    assert json.loads(urlopen.call_args.args[0].data) == {
        "model": "small",
        "input": ["a", "b"],
    }


def test_seq2seq_translator_sets_source_and_target_languages(monkeypatch):
    mock_transformers = MagicMock()
    monkeypatch.setitem(sys.modules, "transformers", mock_transformers)
    tokenizer = mock_transformers.AutoTokenizer.from_pretrained()
    tokenizer.convert_tokens_to_ids = {"fra_Latn": 7}.get
    tokenizer.batch_decode.return_value = ["salut"]

    assert load_seq2seq_translator("weights")(["hi"], "eng_Latn", "fra_Latn") == [
        "salut"
    ]
    generate = mock_transformers.AutoModelForSeq2SeqLM.from_pretrained().to().generate
    assert (tokenizer.src_lang, generate.call_args.kwargs["forced_bos_token_id"]) == (
        "eng_Latn",
        7,
    )

    tokenizer.eos_token_id = 2
    generate.return_value.tolist.return_value = [[2, 7, 5, 2], [2, 7, 5, 5]]
    with pytest.raises(PermanentError, match="cut short"):
        load_seq2seq_translator("weights")(["hi", "ho"], "eng_Latn", "fra_Latn")
