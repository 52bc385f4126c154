"""Jobs that run chat model inference on each row, mostly to extract structured JSON output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.formats import ResponseFormat
from modelframe.functions.messages import ADDRESS_INSTRUCTION
from modelframe.functions.vectors import norm
from modelframe.models.chat import ChatModel, ClientChatModel
from modelframe.models.embedding import Embedder
from modelframe.models.sql import register_models
from modelframe.models.standins import (
    EchoModel,
    PatternExtractor,
    PaymentExtractor,
    address_client,
    hashing_embedder,
)
from modelframe.operators.emails import current_emails
from modelframe.operators.extraction import (
    ADDRESS_FORMAT,
    answer_new_texts,
    extract,
    extract_resumably,
    extract_to_store,
    typed_fields,
)
from modelframe.operators.inference import ask, complete_chats
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import resolve_work_dir
from modelframe.sources.tables import before, read_table_stream, read_table
from modelframe.streaming.inference import build_extraction_stream

BILLING_FORMAT = ResponseFormat(
    "billing",
    {
        "type": "object",
        "required": ["addresses"],
        "properties": {
            "addresses": {"type": "array", "items": {"type": "string"}},
            "ticket": {"type": "integer"},
            "amount": {"type": "number"},
            "due": {"type": "string", "format": "date"},
        },
    },
)
BILLING_TYPES = {
    "addresses": "array<string>",
    "ticket": "int",
    "amount": "decimal(11,2)",
    "due": "date",
}

PAYMENT_INSTRUCTION = "Extract the summary and the payment in JSON format: "
PAYMENT_FORMAT = ResponseFormat(
    "payment_summary",
    {
        "type": "object",
        "required": ["summary", "payment"],
        "properties": {
            "summary": {"type": "string", "maxLength": 200},
            "payment": {"anyOf": [{"type": "null"}, {"$ref": "#/$defs/payment"}]},
        },
        "$defs": {
            "payment": {
                "type": "object",
                "required": ["currency", "amount"],
                "properties": {
                    "currency": {"type": "string"},
                    "amount": {"type": "number"},
                },
            }
        },
    },
)


def email_extraction_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    table: str = "emails",
    keys: Sequence[str] = ("id", "version"),
    text_column: str = "content",
    instruction: str = ADDRESS_INSTRUCTION,
    response_format: ResponseFormat | Mapping | str = ADDRESS_FORMAT,
) -> DataFrame:
    """Extract the email address from each row's text as JSON conforming to ``response_format``."""
    source_df = repartition_if_small(
        read_table(spark, data_dir, table).select(*keys, text_column)
    )
    parsed_format = ResponseFormat.parse(response_format)
    extracted_df = extract(
        source_df, text_column, parsed_format, model or PatternExtractor(), instruction
    )
    return extracted_df.select(
        *keys, "json", *typed_fields("value", parsed_format.field_types())
    )


def custom_extraction_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    table: str = "emails",
    keys: Sequence[str] = ("id",),
    text_column: str = "content",
    instruction: str = PAYMENT_INSTRUCTION,
    response_format: ResponseFormat | Mapping | str = PAYMENT_FORMAT,
    work_dir: str | None = None,
) -> DataFrame:
    """Extract the fields of any JSON Schema as typed columns, and save the rejected responses.

    For the ``emails`` table, only the current version of each email is processed.
    """
    source_df = read_table(spark, data_dir, table)
    source_df = (
        current_emails(source_df)
        if table == "emails"
        else repartition_if_small(source_df)
    )
    parsed_format = ResponseFormat.parse(response_format)
    model = model or PaymentExtractor(instruction)
    path = f"{resolve_work_dir(spark, work_dir)}/custom_extraction"
    store = extract_to_store(
        source_df, keys, text_column, parsed_format, model, instruction, path
    )
    return store.read("results")


def extract_typed_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    response_format: ResponseFormat | Mapping | str = BILLING_FORMAT,
    types: Mapping[str, str] = BILLING_TYPES,
) -> DataFrame:
    """Extract addresses, ticket, amount and due date from each current email as typed columns."""
    emails = current_emails(read_table(spark, data_dir, "emails")).select(
        "id", "content"
    )
    instruction = "Extract these fields from the e-mail in JSON format: "
    model = model or PatternExtractor()
    extracted_df = extract(emails, "content", response_format, model, instruction)
    return extracted_df.select("id", *typed_fields("value", types))


def extraction_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    stopped_at: str = "2024-03-22",
    work_dir: str | None = None,
) -> DataFrame:
    """Extract addresses from emails received before ``stopped_at``, then resume on the full table.

    Saved responses are reused, so no text is sent to the model twice.
    """
    emails = read_table(spark, data_dir, "emails")
    model = model or PatternExtractor()
    path = f"{resolve_work_dir(spark, work_dir)}/extraction_answers"
    initial_batch = emails.filter(before("received_at", stopped_at))
    answer_new_texts(initial_batch, "content", ADDRESS_FORMAT, model, path)
    extracted_df = extract_resumably(emails, "content", ADDRESS_FORMAT, model, path)
    email = F.get_json_object("json", "$.email").alias("email")
    return extracted_df.select("id", "version", email, "answered_in").distinct()


def extraction_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Extract addresses from a file stream of emails, once per email version."""
    path = f"{resolve_work_dir(spark, work_dir)}/extraction_stream"
    emails = read_table_stream(spark, data_dir, "emails")
    store = build_extraction_stream(
        emails, ADDRESS_FORMAT, model or PatternExtractor(), path
    ).drain()
    return store.read("results").select("id", "version", "changed_at", "json")


def model_call_in_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ClientChatModel | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Call a chat model (with and without a response format) and an embedder from Spark SQL."""
    register_models(
        spark,
        chat_model=model or address_client(),
        embedding_model=embedder or hashing_embedder(),
    )
    results = spark.sql(
        """
        SELECT doc_id,
               chat_model(text) AS plain,
               chat_model(text, response_format => :format) AS json,
               embedding_model(text) AS vector
        FROM {documents}
        """,
        args={"format": ADDRESS_FORMAT.to_json()},
        documents=repartition_if_small(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
    )
    vector_metrics = {
        "dimensions": F.array_size("vector"),
        "vector_norm": norm("vector"),
    }
    return results.withColumns(vector_metrics).drop("vector")


def inference_with_retries(
    spark: SparkSession, data_dir: str, *, model: ChatModel | None = None
) -> DataFrame:
    """Call a flaky model on each document with retries, and report the status per row."""
    documents = repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    responses = ask(
        documents, "text", model or address_client(faults=5, max_attempts=3)
    )
    return responses.select("doc_id", "status", "attempts", "reply", "error")


def chat_completion_capped(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    max_tokens: int = 256,
) -> DataFrame:
    """Generate a chat completion of at most ``max_tokens`` tokens for each unique request."""
    requests = read_table(spark, data_dir, "agent_requests").select(
        "request_id", "messages"
    )
    unique_requests = requests.dropDuplicates(["request_id"])
    return complete_chats(unique_requests, model or EchoModel(), max_tokens).select(
        "request_id", "content", "finish_reason", "prompt_tokens", "completion_tokens"
    )
