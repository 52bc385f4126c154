"""``Backend`` factories for real models: hosted services, an ONNX encoder and a translator.

Each runs once per worker. Model files must be readable there, and optional packages are
imported only when their factory runs.
"""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np

from modelframe.models.backend import PermanentError
from modelframe.models.chat import ChatRequest

_RETRYABLE_STATUS = {408, 409, 429}


def load_chat_service(
    base_url: str,
    model: str | None = None,
    key_variable: str | None = None,
    timeout: float = 120,
) -> Callable[[ChatRequest], dict]:
    """A client for a service that speaks the common ``/chat/completions`` protocol.

    Without ``model``, each request goes to its own endpoint. The access key is read from the
    executors' environment variable ``key_variable``, so it is never saved with a model.
    """
    post = _make_post_function(
        f"{base_url.rstrip('/')}/chat/completions", key_variable, timeout
    )
    return lambda request: _deserialize_response(
        post(_serialize_request(request, model)), request
    )


def load_embedding_service(
    base_url: str, model: str, key_variable: str | None = None, timeout: float = 120
) -> Callable:
    """A client for a service that speaks the common ``/embeddings`` protocol."""
    post = _make_post_function(
        f"{base_url.rstrip('/')}/embeddings", key_variable, timeout
    )

    def embed(texts: Sequence[str]) -> list[list[float]]:
        items = post({"model": model, "input": list(texts)})["data"]
        return [
            item["embedding"] for item in sorted(items, key=lambda item: item["index"])
        ]

    return embed


def load_onnx_encoder(
    model_file: str, tokenizer_file: str, max_tokens: int = 512
) -> Callable:
    """An embedding model from an exported transformer encoder and its ``tokenizer.json``.

    A text of any length is encoded in windows of ``max_tokens``. Its vector is the mean over
    all its tokens, scaled to unit length.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
    session = onnxruntime.InferenceSession(model_file, options)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens)

    def token_sums(windows: Sequence[list[int]]) -> np.ndarray:
        mask = np.arange(max(1, *map(len, windows))) < np.array(
            [[len(ids)] for ids in windows]
        )
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        known = {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
        feed = {
            put.name: known.get(put.name, np.zeros_like(ids))
            for put in session.get_inputs()
        }
        return np.where(mask[:, :, None], session.run(None, feed)[0], 0).sum(axis=1)

    def encode(texts: Sequence[str]) -> np.ndarray:
        owners, windows = [], []
        for row, encoding in enumerate(tokenizer.encode_batch(list(texts))):
            for window in (encoding, *encoding.overflowing):
                owners.append(row)
                windows.append(window.ids)
        starts = range(0, len(windows), len(texts))
        sums = np.vstack(
            [token_sums(windows[start : start + len(texts)]) for start in starts]
        )
        vectors = np.add.reduceat(sums, np.searchsorted(owners, range(len(texts))))
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    return encode


def load_seq2seq_translator(
    model_path: str, device: str = "cpu", max_growth: int = 3
) -> Callable:
    """A multilingual ``transformers`` model whose target language is its first output token.

    A translation that is unfinished at ``max_growth`` times its text's length is a failure.
    """
    from transformers import AutoModelForSeq2SeqLM, AutoTokenizer

    tokenizer = AutoTokenizer.from_pretrained(model_path)
    network = AutoModelForSeq2SeqLM.from_pretrained(model_path).to(device)

    def translate(texts: Sequence[str], src_lang: str, tgt_lang: str) -> list[str]:
        tokenizer.src_lang = src_lang
        encoded = tokenizer(list(texts), return_tensors="pt", padding=True).to(device)
        generated = network.generate(
            **encoded,
            forced_bos_token_id=tokenizer.convert_tokens_to_ids(tgt_lang),
            max_new_tokens=max_growth * encoded["input_ids"].shape[1] + 16,
        )
        if any(tokenizer.eos_token_id not in ids[1:] for ids in generated.tolist()):
            raise PermanentError("the translation was cut short; raise max_growth")
        return tokenizer.batch_decode(generated, skip_special_tokens=True)

    return translate


def _make_post_function(
    url: str, key_variable: str | None, timeout: float
) -> Callable[[dict], dict]:
    headers = {"Content-Type": "application/json"}
    if key_variable:
        headers["Authorization"] = f"Bearer {os.environ[key_variable]}"

    def post(body: dict) -> dict:
        posting = urllib.request.Request(url, json.dumps(body).encode(), headers)
        try:
            with urllib.request.urlopen(posting, timeout=timeout) as answer:
                return json.load(answer)
        except urllib.error.HTTPError as refusal:
            if refusal.code < 500 and refusal.code not in _RETRYABLE_STATUS:
                raise PermanentError(
                    f"HTTP {refusal.code} {refusal.reason}"
                ) from refusal
            raise

    return post


def _encode_tool_name(tool_name: str) -> str:
    """The protocol allows no dots in a function's name."""
    return tool_name.replace(".", "__")


def _serialize_request(request: ChatRequest, model: str | None) -> dict[str, Any]:
    messages, unanswered = [], []
    for number, turn in enumerate(request.messages):
        sent = {"role": turn["role"], "content": turn["content"]}
        if turn.get("tool_calls"):
            functions = [
                call | {"name": _encode_tool_name(call["name"])}
                for call in turn["tool_calls"]
            ]
            sent["tool_calls"] = [
                {
                    "id": f"call_{number}_{place}",
                    "type": "function",
                    "function": function,
                }
                for place, function in enumerate(functions)
            ]
            unanswered = [call["id"] for call in sent["tool_calls"]]
        elif turn.get("name") is not None:
            sent["tool_call_id"] = unanswered.pop(0)
        messages.append(sent)
    body = {
        **request.other_values,
        "model": model or request.endpoint,
        "messages": messages,
    }
    if request.tools:
        schemas = {
            _encode_tool_name(tool["name"]): tool.get("parameters")
            for tool in request.tools
        }
        functions = [
            {"name": name, "parameters": json.loads(schema or '{"type": "object"}')}
            for name, schema in schemas.items()
        ]
        body["tools"] = [
            {"type": "function", "function": function} for function in functions
        ]
    if request.options.max_tokens is not None:
        body["max_tokens"] = request.options.max_tokens
    if request.options.response_format:
        body["response_format"] = request.options.response_format.envelope()
    return body


def _deserialize_response(
    response: dict[str, Any], request: ChatRequest
) -> dict[str, Any]:
    names = {_encode_tool_name(tool["name"]): tool["name"] for tool in request.tools}
    for choice in response["choices"]:
        functions = [
            call["function"] for call in choice["message"].get("tool_calls") or []
        ]
        calls = [
            call | {"name": names.get(call["name"], call["name"])} for call in functions
        ]
        choice["message"]["tool_calls"] = calls or None
    return response
