"""Fake models for the tests. Requests are logged to a file, one line per call."""

import json
import sys
from dataclasses import asdict
from pathlib import Path

import numpy as np
from pyspark import cloudpickle

from modelframe.models.backend import Backend
from modelframe.models.chat import ClientChatModel
from modelframe.models.embedding import Embedder
from modelframe.models.translation import BatchTranslator

# Workers cannot import the tests package, so pickle this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CallLog:
    def __init__(self, folder: Path):
        self.file = folder / "calls.jsonl"

    def add(self, entry) -> None:
        with self.file.open("ab", buffering=0) as log:
            log.write(json.dumps(entry).encode() + b"\n")

    def entries(self) -> list:
        lines = self.file.read_text().splitlines() if self.file.exists() else []
        return [json.loads(line) for line in lines]


def make_scripted_chat_model(
    log: CallLog, responses: dict, default="{}", **options
) -> ClientChatModel:
    """Build a model with ``responses`` keyed by last message. A list gives one per attempt."""

    def reply(request):
        log.add(asdict(request))
        response = responses.get(request.messages[-1]["content"], default)
        response = (
            response[request.attempt - 1] if isinstance(response, list) else response
        )
        if isinstance(response, Exception):
            raise response
        return response

    return ClientChatModel(Backend(lambda: reply, backoff_seconds=0), **options)


def make_failing_chat_model(error: Exception) -> ClientChatModel:
    return ClientChatModel(Backend(_make_failing_client_factory(error), max_attempts=1))


def make_failing_translator(error: Exception, languages: list[str]) -> BatchTranslator:
    return BatchTranslator(
        Backend(_make_failing_client_factory(error), max_attempts=1),
        languages,
        batch_size=1,
    )


def _make_failing_client_factory(error: Exception):
    def fail(*_):
        raise error

    return lambda: fail


def make_tool_call_response(*calls: tuple[str, str]) -> dict:
    """Build a response with one tool call per ``(name, query)`` pair."""
    tool_calls = [
        {"name": name, "arguments": json.dumps({"query": query})}
        for name, query in calls
    ]
    return {"choices": [{"message": {"role": "assistant", "tool_calls": tool_calls}}]}


def make_length_embedder(log: CallLog, **options) -> Embedder:
    """Build an embedder that returns ``[len(text), 1]`` and raises on the text "poison"."""

    def embed(texts):
        if "poison" in texts:
            raise ValueError("cannot embed that")
        for text in texts:
            log.add(text)
        return np.array([[len(text), 1] for text in texts])

    return Embedder(Backend(lambda: embed, backoff_seconds=0), dimension=2, **options)


def make_uppercase_translator(
    log: CallLog, languages: list[str], **options
) -> BatchTranslator:
    """Build a translator that uppercases its input and raises on any text containing "poison"."""

    def translate(texts, source, target):
        if any("poison" in text for text in texts):
            raise ValueError("cannot translate that")
        log.add([source, target, texts])
        return [text.upper() for text in texts]

    return BatchTranslator(
        Backend(lambda: translate, backoff_seconds=0), languages, **options
    )
