"""Calling the user's Python model inside a task: loading, batching, concurrency and retries."""

import hashlib
import json
import logging
import random
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import chain
from typing import Any, NamedTuple

import numpy as np

_log = logging.getLogger(__name__)

# Models that this worker process has loaded, least recently used first.
_model_cache: dict[str, Callable] = {}
_MAX_CACHED_MODELS = 4

# How the error of a call begins if trying again later would not help.
PERMANENT_ERROR_PREFIX = "PermanentError: "

BatchCall = Callable[[Sequence[Any], int], Sequence[Any]]


class PermanentError(Exception):
    """Raised by a model for a failure that another attempt cannot cure."""


class CallResult(NamedTuple):
    value: Any
    attempts: int
    error: str | None


@dataclass(frozen=True)
class Backend:
    """How workers obtain a model and how hard they try to get an answer from it.

    ``factory(**settings)`` returns the model as a callable. It runs once per worker process,
    so weights are never serialised with a task. ``concurrency`` is the number of calls that
    each task keeps in flight.
    """

    factory: Callable[..., Callable]
    settings: Mapping[str, Any] = field(default_factory=dict)
    max_attempts: int = 3
    backoff_seconds: float = 0.5
    concurrency: int = 1
    _identity: str = field(
        default_factory=lambda: uuid.uuid4().hex, init=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.concurrency < 1:
            raise ValueError("max_attempts and concurrency must be at least 1")

    def describe(self) -> str:
        """Names the model: its factory and a checksum of its settings, the same in every run."""
        settings = json.dumps(
            dict(self.settings), sort_keys=True, default=_serialize_setting
        )
        name = getattr(self.factory, "__qualname__", type(self.factory).__qualname__)
        return f"{name}:{hashlib.sha256(settings.encode()).hexdigest()[:16]}"

    def load(self) -> Callable:
        model = _model_cache.pop(self._identity, None) or self.factory(**self.settings)
        _model_cache[self._identity] = model
        if len(_model_cache) > _MAX_CACHED_MODELS:
            del _model_cache[next(iter(_model_cache))]
        return model

    def run(
        self, call: BatchCall, items: Sequence[Any], batch_size: int, raise_errors: bool
    ) -> list[CallResult]:
        """Pass ``items`` in batches to ``call(batch, attempt)``; one outcome per item, in order.

        With ``raise_errors``, the first item to run out of attempts ends the task.
        """

        def answer(batch: Sequence[Any]) -> list[CallResult]:
            outcomes = []
            for outcome in self._call_batch(call, batch):
                if outcome.error and raise_errors:
                    raise RuntimeError(
                        f"gave up after attempt {outcome.attempts}: {outcome.error}"
                    )
                outcomes.append(outcome)
            return outcomes

        batches = [
            items[start : start + batch_size]
            for start in range(0, len(items), batch_size)
        ]
        if self.concurrency == 1:
            return list(chain.from_iterable(map(answer, batches)))
        with ThreadPoolExecutor(self.concurrency) as pool:
            return list(chain.from_iterable(pool.map(answer, batches)))

    def _call_batch(
        self, call: BatchCall, batch: Sequence[Any]
    ) -> Iterable[CallResult]:
        """A failed batch is tried again item by item, so no item pays for another's fault."""
        if len(batch) > 1:
            try:
                values = call(batch, 1)
                return [
                    CallResult(value, 1, None)
                    for _, value in zip(batch, values, strict=True)
                ]
            except Exception as problem:
                _log.warning("a batch failed and is retried item by item: %r", problem)
        return (self._call_alone(call, item) for item in batch)

    def _call_alone(self, call: BatchCall, item: Any) -> CallResult:
        attempt = 1
        while True:
            try:
                (value,) = call([item], attempt)
                return CallResult(value, attempt, None)
            except PermanentError as problem:
                return CallResult(None, attempt, f"{PERMANENT_ERROR_PREFIX}{problem}")
            except Exception as problem:
                if attempt == self.max_attempts:
                    return CallResult(
                        None, attempt, f"{type(problem).__name__}: {problem}"
                    )
            if self.backoff_seconds:
                time.sleep(
                    self.backoff_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
                )
            attempt += 1


def _serialize_setting(setting: object) -> str:
    if isinstance(setting, np.ndarray):
        return hashlib.sha256(setting.tobytes()).hexdigest()
    return str(setting)
