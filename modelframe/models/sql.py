"""Register models as Spark SQL functions.

After ``register_models(spark, extractor=chat_model, embedder=embedding_model)`` and
``register_saved(registry, "translator")``::

    SELECT extractor(concat('Find the address: ', body), response_format => '{...}'),
           embedder(body),
           translator(body),
           translator_v1(body, tgt_lang => 'fra_Latn')
    FROM mail

Each model and version is registered as a separate function, so Spark resolves the return type
and rejects unknown models, versions and parameters at query analysis time.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.text import to_sql_literal
from modelframe.models.chat import (
    ChatOptions,
    ChatRequest,
    ClientChatModel,
    parse_format,
)
from modelframe.models.embedding import Embedder
from modelframe.models.registry import Registry, SavedModel
from modelframe.models.softmax import TokenModel
from modelframe.models.translation import (
    LANGUAGE_PAIR_COLUMNS,
    BatchTranslator,
    LexiconTranslator,
)
from modelframe.plans.workspace import ship_package


def register_models(spark: SparkSession, **models: Any) -> None:
    """Register each saved or in-memory model as a SQL function named after its keyword.

    Chat models and classifiers take a text and an optional ``response_format``, and return the
    reply. Translators take a text plus ``src_lang`` and ``tgt_lang``, which default to the saved
    values. Embedders return a float array. Null input returns null.

    The query fails on a permanently failed call, a malformed response format, or a reply that
    violates its format. To keep such rows, use ``extract`` or a related function instead.
    """
    for name, model in models.items():
        _register(spark, model, [name])


def register_saved(
    registry: Registry, name: str, versions: Sequence[int] | None = None
) -> None:
    """Register a saved model as ``name``, and its versions as ``name_v1``, ``name_v2``, etc.

    The unsuffixed name refers to the latest version. ``versions`` limits which others are loaded.
    """
    latest = registry.load(name)
    for version in {latest.version, *(versions or range(1, latest.version))}:
        if version == latest.version:
            _register(registry.spark, latest, [name, f"{name}_v{version}"])
        else:
            _register(
                registry.spark, registry.load(name, version), [f"{name}_v{version}"]
            )


def _register(spark: SparkSession, model: Any, names: Sequence[str]) -> None:
    ship_package(spark)
    udf_name, saved_defaults = f"model_{uuid.uuid4().hex}", {}
    if isinstance(model, SavedModel):
        model, saved_defaults = model.model, model.signature.params
    if isinstance(model, Embedder):
        spark.udf.register(udf_name, model.function(spark))
        options, body = [], f"{udf_name}(request)"
    elif isinstance(model, ClientChatModel):
        spark.udf.register(udf_name, _make_chat_udf(model))
        options, body = ["response_format"], f"{udf_name}(request, response_format)"
    elif isinstance(model, TokenModel):
        spark.udf.register(
            f"{udf_name}_check", F.arrow_udf(_validate_replies, "string")
        )
        reply_sql = model.as_sql(spark, udf_name, "request")
        options, body = [
            "response_format"
        ], f"{udf_name}_check({reply_sql}, response_format)"
    elif isinstance(model, (BatchTranslator, LexiconTranslator)):
        languages = [
            _option_or_default_sql(option, saved_defaults)
            for option in LANGUAGE_PAIR_COLUMNS
        ]
        options, body = LANGUAGE_PAIR_COLUMNS, model.as_sql(
            spark, udf_name, *languages, "request"
        )
    else:
        raise TypeError(
            f"a {type(model).__name__} cannot be called row by row from SQL"
        )
    parameters = ", ".join(
        ["request STRING", *(f"{option} STRING DEFAULT NULL" for option in options)]
    )
    for name in names:
        escaped = name.replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION `{escaped}`({parameters}) RETURN {body}"
        )


def _option_or_default_sql(option: str, defaults: dict) -> str:
    error_sql = f"raise_error('the call needs {option}')"
    return f"coalesce({option}, {to_sql_literal(defaults[option]) if option in defaults else error_sql})"


def _make_chat_udf(model: ClientChatModel) -> Callable[..., Column]:
    client = ClientChatModel(model.backend, raise_errors=True)

    def generate_replies(texts: pa.Array, envelopes: pa.Array) -> pa.Array:
        formats = [
            None if text is None else parse_format(text)
            for text in envelopes.to_pylist()
        ]
        requests = [
            (
                None
                if text is None
                else ChatRequest([{"role": "user", "content": text}], options)
            )
            for text, options in zip(
                texts.to_pylist(), map(ChatOptions, formats), strict=True
            )
        ]
        replies = [
            _first_text(result.value) if result.attempts else None
            for result in client.send(requests)
        ]
        return _validate_replies(pa.array(replies, pa.string()), envelopes)

    return F.arrow_udf(generate_replies, "string").asNondeterministic()


def _validate_replies(replies: pa.Array, envelopes: pa.Array) -> pa.Array:
    for reply, envelope in set(
        zip(replies.to_pylist(), envelopes.to_pylist(), strict=True)
    ):
        if None not in (reply, envelope) and not parse_format(envelope).accepts(reply):
            raise ValueError(
                f"a reply breaks the format {parse_format(envelope).name!r}"
            )
    return replies


def _first_text(response: dict | None) -> str:
    match response:
        case {"choices": [{"message": {"content": str(text)}}, *_]}:
            return text
    raise ValueError("the model's response holds no text")
