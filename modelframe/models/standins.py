"""Offline stub models that let every job run without model weights or network access.

They exercise the data flow and produce predictable results, but are not representative of a
real language model's quality. Pass your own model to a job to replace them.
"""

import hashlib
import json
import random
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframe.functions.arrays import evaluate_once, size_or_zero
from modelframe.functions.messages import REQUEST_TIME_PREFIX, USER_CONTEXT_PREFIX
from modelframe.functions.text import token_set, tokens
from modelframe.models.backend import Backend, PermanentError
from modelframe.models.chat import (
    ChatOptions,
    ChatRequest,
    ClientChatModel,
    ExpressionChatModel,
)
from modelframe.models.chunks import split_tokens, token_hasher
from modelframe.models.embedding import Embedder

# Email patterns. Matching starts only where an address can begin, to keep the search linear-time.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_ADDRESS = rf"({_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
_ANY_ADDRESS = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_ADDRESS}"
_FIRST_ADDRESS = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_ADDRESS}")

# Maps each field name to a regex whose first capture group is the value.
FIELD_PATTERNS = {
    "email": _ANY_ADDRESS,
    "addresses": _ANY_ADDRESS,
    "ticket": "TKT-([0-9]{6})",
    "amount": r"EUR ([0-9]{1,9}\.[0-9]{2})",
    "due": "Due ([0-9]{4}-[0-9]{2}-[0-9]{2})",
}

_SPARK_TYPES = {"integer": "bigint", "number": "decimal(38,6)", "boolean": "boolean"}


@dataclass(frozen=True)
class PatternExtractor(ExpressionChatModel):
    """Extracts each property of the response schema from the question using its regex."""

    patterns: Mapping[str, str] = field(default_factory=FIELD_PATTERNS.copy)

    def reply(self, question: Column, options: ChatOptions) -> Column:
        properties = _schema(options).get("properties", {})
        fields = [
            self._find(question, name, schema).alias(name)
            for name, schema in properties.items()
            if name in self.patterns
        ]
        reply = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
        return F.when(F.isnotnull(question), reply)

    def _find(self, question: Column, name: str, schema: Mapping) -> Column:
        if self.patterns[name] == _ANY_ADDRESS:
            # Dropping words without an @ first is several times faster than searching the full text.
            question = F.regexp_replace(question, " [^@]* ", " ")
        matches = F.regexp_extract_all(question, F.lit(self.patterns[name]), 1)
        if schema.get("type") == "array":
            return matches
        return F.get(matches, 0).try_cast(
            _SPARK_TYPES.get(str(schema.get("type")), "string")
        )


@dataclass(frozen=True)
class PaymentExtractor(ExpressionChatModel):
    """Extracts the first sentence (as a summary) and first payment amount after ``instruction``."""

    instruction: str

    def reply(self, question: Column, options: ChatOptions) -> Column:
        text = F.substr(question, F.lit(len(self.instruction) + 1))
        summary = F.regexp_extract(text, r"\A[^.?!]*", 0).alias("summary")

        def parse_payment(raw: Column) -> Column:
            amount = F.substr(raw, F.lit(5)).cast("decimal(11,2)").alias("amount")
            return F.when(
                raw != "", F.struct(F.left(raw, F.lit(3)).alias("currency"), amount)
            )

        payment = evaluate_once(
            F.regexp_extract(text, r"[A-Z]{3} [0-9]{1,9}\.[0-9]{2}", 0), parse_payment
        )
        reply = F.to_json(
            F.struct(summary, payment.alias("payment")), {"ignoreNullFields": "false"}
        )
        return F.when(F.isnotnull(question), reply)


@dataclass(frozen=True)
class EchoModel(ExpressionChatModel):
    """Echoes the question with whitespace normalised."""

    def reply(self, question: Column, options: ChatOptions) -> Column:
        return F.trim(F.regexp_replace(question, r"[ \t\r\n]+", " "))


@dataclass(frozen=True)
class KeywordClassifier(ExpressionChatModel):
    """Returns the response schema's class that appears first in the question, or ``default``."""

    default: str = "News"

    def reply(self, question: Column, options: ChatOptions) -> Column:
        classes = _schema(options)["enum"]
        replies = {label.lower(): json.dumps(label) for label in classes}
        keywords = F.lit(list(replies))
        first_match = F.get(F.array_intersect(tokens(question), keywords), 0)
        reply_by_keyword = F.map_from_arrays(keywords, F.lit(list(replies.values())))
        default_reply = F.when(F.isnotnull(question), json.dumps(self.default))
        return F.coalesce(
            F.try_element_at(reply_by_keyword, first_match), default_reply
        )


@dataclass(frozen=True)
class RetrievalModel(ExpressionChatModel):
    """An agent model that queries every tool with the question and returns the top result.

    Questions containing "my email" are answered from the system message without a tool call.
    """

    fallback: str | None = "I do not know."

    def tool_calls(self, question: Column) -> Column:
        tool_names = F.array_distinct(F.array_compact("tools.name"))
        arguments = F.to_json(F.named_struct(F.lit("query"), question))
        calls = F.transform(
            tool_names,
            lambda name: F.struct(name.alias("name"), arguments.alias("arguments")),
        )
        needs_search = F.isnotnull(question) & F.isnull(self._own_address(question))
        can_search = (size_or_zero(tool_names) > 0) & (
            size_or_zero(_tool_results()) == 0
        )
        return F.when(needs_search & can_search, calls)

    def reply(self, question: Column, options: ChatOptions) -> Column:
        results = _tool_results()
        results_json = F.concat(
            F.lit("["), F.array_join(results["content"], ","), F.lit("]")
        )
        hits = F.from_json(
            results_json, "array<struct<shared:int,source_id:bigint,text:string>>"
        )

        def sort_key(hit: Column, tool: Column) -> Column:
            text = hit["text"].alias("text")
            return F.when(
                F.isnotnull(text),
                F.struct(-hit["shared"], hit["source_id"], tool, text),
            )

        top_passage = F.array_min(F.zip_with(hits, results["name"], sort_key))["text"]
        return F.coalesce(
            self._own_address(question),
            top_passage,
            F.when(F.isnotnull(question), self.fallback),
        )

    @staticmethod
    def _own_address(question: Column) -> Column:
        return F.when(
            F.contains(F.lower(question), F.lit("my email")),
            _address_from_system_message(),
        )


@dataclass(frozen=True)
class InboxModel(ExpressionChatModel):
    """An agent model that queries the user's inbox, then looks up the latest email's title."""

    inbox_tool: str
    title_tool: str

    def tool_calls(self, question: Column) -> Column:
        def build_call(name: str, **arguments: Column) -> Column:
            args_json = F.to_json(
                F.struct(*(value.alias(key) for key, value in arguments.items()))
            )
            return F.array(
                F.struct(F.lit(name).alias("name"), args_json.alias("arguments"))
            )

        call_count = size_or_zero(_tool_results())
        address = _address_from_system_message()
        request_time = F.substr(
            F.get("messages", 1)["content"], F.lit(len(REQUEST_TIME_PREFIX) + 1)
        )
        latest_id = F.get_json_object(
            F.get(_tool_results(), 0)["content"], "$.result.latest_id"
        )
        inbox_call = F.when(
            F.isnotnull(address),
            build_call(self.inbox_tool, address=address, until=request_time),
        )
        title_call = F.when(
            F.isnotnull(latest_id),
            build_call(self.title_tool, id=latest_id.try_cast("bigint")),
        )
        return F.when(call_count == 0, inbox_call).when(call_count == 1, title_call)

    def reply(self, question: Column, options: ChatOptions) -> Column:
        last_result = F.try_element_at(_tool_results(), F.lit(-1))["content"]
        reply = F.coalesce(
            F.concat(F.lit("My tools say: "), last_result), F.lit("I do not know.")
        )
        return F.when(F.isnotnull(question), reply)


@dataclass(frozen=True)
class OverlapJudge(ExpressionChatModel):
    """Grades answers by token overlap.

    An answer is correct if it contains every expected token, and relevant if it shares any token
    with the expected answer or the question.
    """

    def reply(self, question: Column, options: ChatOptions) -> Column:
        def grade_answer(case: Column) -> Column:
            actual = token_set(case["answer"])
            expected = token_set(case["expected"])
            missing = F.array_except(expected, actual)
            relevant_tokens = F.concat(
                expected, F.coalesce(token_set(case["question"]), F.array())
            )
            message = F.format_string(
                "The answer lacks: %s.", F.array_join(missing, ", ")
            )
            rationale = F.when(size_or_zero(missing) > 0, message).otherwise(
                "Nothing is missing."
            )
            return F.struct(
                rationale.alias("rationale"),
                (size_or_zero(missing) == 0).alias("correct"),
                F.arrays_overlap(actual, relevant_tokens).alias("relevant"),
            )

        case = F.from_json(question, "question string, expected string, answer string")
        return F.when(
            F.isnotnull(question), F.to_json(evaluate_once(case, grade_answer))
        )


def hashing_embedder(dimension: int = 1024, unit_length: bool = False) -> Embedder:
    """Create a feature hashing embedder (Weinberger et al., 2009) that counts tokens by MD5 bucket."""
    backend = Backend(
        load_token_counter, {"dimension": dimension, "unit_length": unit_length}
    )
    return Embedder(backend, dimension, batch_size=1024)


def address_client(faults: int = 1, max_attempts: int = 3) -> ClientChatModel:
    """Create a Python chat client that returns the first email address in the question.

    To simulate transient failures, each request fails its first ``len(question) % faults``
    attempts.
    """
    backend = Backend(
        load_address_finder, {"faults": faults}, max_attempts, backoff_seconds=0
    )
    return ClientChatModel(backend, share_replies=False)


def quoting_client() -> ClientChatModel:
    """Create a nondeterministic Python chat client that returns a random sentence as a summary."""
    return ClientChatModel(Backend(load_sentence_picker), share_replies=False)


def citing_client() -> ClientChatModel:
    """Create a Python chat client that selects tools and builds an answer from their results."""
    return ClientChatModel(Backend(load_citing_agent), share_replies=False)


def load_token_counter(dimension: int, unit_length: bool) -> Callable:
    hash_tokens = token_hasher(
        lambda token: int.from_bytes(hashlib.md5(token).digest()[:4]) % dimension
    )

    def count_tokens(texts: Sequence[str]) -> np.ndarray:
        rows, columns = hash_tokens(texts)
        flat_indices = rows * dimension + columns
        counts = np.bincount(flat_indices, minlength=len(texts) * dimension).reshape(
            -1, dimension
        )
        if not unit_length:
            return counts
        norms = np.sqrt(np.einsum("ij,ij->i", counts, counts, dtype=np.float64))
        return counts / np.maximum(norms, 1)[:, None]

    return count_tokens


def load_address_finder(faults: int) -> Callable:
    def find_address(request: ChatRequest) -> str:
        question = request.question or ""
        if request.attempt <= len(question) % faults:
            raise TimeoutError(f"no answer to attempt {request.attempt}")
        match = _FIRST_ADDRESS.search(question) if "@" in question else None
        if request.options.response_format:
            return json.dumps(
                {"email": match[0]} if match else {}, separators=(",", ":")
            )
        return match[0] if match else ""

    return find_address


def load_sentence_picker() -> Callable:
    def pick_sentence(request: ChatRequest) -> str:
        parts = re.split("[.?!]", request.question or "")
        if sentences := [part for part in parts if re.search("[A-Za-z]", part)]:
            return random.choice(sentences)
        raise PermanentError("the text has no sentence")

    return pick_sentence


def load_citing_agent() -> Callable:
    def respond(request: ChatRequest) -> str | dict:
        """Call tools mentioned in the question, fall back to the rest, and cite the top passage."""
        results = {
            m["name"]: json.loads(m["content"])
            for m in request.messages
            if m.get("name")
        }
        if hits := [result for result in results.values() if "text" in result]:
            top_hit = min(hits, key=lambda hit: (-hit["shared"], hit["source_id"]))
            return f"According to passage {top_hit['source_id']}: {top_hit['text']}"
        unused_tools = sorted({tool["name"] for tool in request.tools} - results.keys())
        if not unused_tools:
            return "None of my tools has anything on that."
        query_tokens = set(split_tokens(request.question))
        matched_tools = [
            name
            for name in unused_tools
            if query_tokens.intersection(split_tokens(name)[-1:])
        ]
        arguments = json.dumps({"query": request.question})
        calls = [
            {"name": name, "arguments": arguments}
            for name in matched_tools or unused_tools
        ]
        message = {"role": "assistant", "tool_calls": calls}
        return {"choices": [{"message": message, "finish_reason": "tool_calls"}]}

    return respond


def _tool_results() -> Column:
    return F.filter("messages", lambda message: F.isnotnull(message["name"]))


def _address_from_system_message() -> Column:
    """Return the caller's email address if the system message includes it, otherwise null.

    The message is validated against the request's ``user_email``. From its text alone, a missing
    address is indistinguishable from "None" or an address in a caller-supplied system message.
    """
    expected_suffix = F.concat(F.lit(USER_CONTEXT_PREFIX), "user_email")
    has_address = F.endswith(F.get("messages", 0)["content"], expected_suffix)
    return F.when(has_address, F.col("user_email"))


def _schema(options: ChatOptions) -> Mapping:
    if options.response_format is None:
        raise ValueError("this stand-in can only answer under a response format")
    return options.response_format.schema
