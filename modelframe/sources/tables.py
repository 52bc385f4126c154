"""Input table schemas, with batch and streaming readers.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory. A
``data_dir`` of the form ``catalog:<database>`` refers to a database in the Spark catalog instead.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

MESSAGES_TYPE = "array<struct<role:string,content:string>>"
TOOLS_TYPE = "array<struct<type:string,name:string>>"
TOOL_CALLS_TYPE = "array<struct<name:string,arguments:string>>"
CHOICES_TYPE = (
    f"array<struct<message:struct<role:string,content:string,tool_calls:{TOOL_CALLS_TYPE}>,"
    "finish_reason:string>>"
)
USAGE_TYPE = "struct<prompt_tokens:int,completion_tokens:int>"
SPANS_TYPE = (
    "array<struct<parent_pos:int,kind:string,name:string,duration_ms:int,error:string>>"
)
EMAIL_FIELDS = "from_email string, to_email string, title string, content string"

SCHEMAS = {
    "emails": f"""id bigint, version int, {EMAIL_FIELDS}, deleted boolean,
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    "index_records": f"""record_seq bigint, batch_id bigint, sent_at timestamp_ntz, id bigint,
        {EMAIL_FIELDS}, text_vector array<float>""",
    "tagged_prompts": """prompt_id bigint, question string, tagged_category string,
        asked_at timestamp_ntz""",
    "translation_requests": """request_id bigint, sent_at timestamp_ntz, text string,
        params map<string,string>""",
    "agent_requests": f"""request_id bigint, agent_id bigint, sent_at timestamp_ntz,
        messages {MESSAGES_TYPE}, custom_inputs map<string,string>, tools {TOOLS_TYPE}""",
    "model_calls": f"""call_id bigint, origin_id bigint, called_at timestamp_ntz, endpoint string,
        format_name string, agent_id bigint, run_no int, case_id bigint, status_code int,
        latency_ms int, request string,
        response struct<choices:{CHOICES_TYPE},usage:{USAGE_TYPE},trace:{SPANS_TYPE}>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if database := _database(data_dir):
        return spark.read.table(f"{database}.{name}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if database := _database(data_dir):
        return reader.table(f"{database}.{name}").to(StructType.fromDDL(SCHEMAS[name]))
    # Use a glob because it can match a single file; a plain path must be a directory.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def before(column: str, cutoff: str) -> Column:
    """Check whether a timestamp is before ``cutoff``, regardless of the session time zone."""
    return F.col(column) < F.lit(cutoff).cast("timestamp_ntz")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of run metrics, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if a required column is missing, before any Spark job starts."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks the columns {missing}; it has {df.columns}")


def require_no_column_conflicts(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if an operator's output columns would overwrite input columns."""
    conflicts = [name for name in df.columns if name.lower() in names]
    if conflicts:
        raise ValueError(
            f"rename the columns {conflicts}; the result needs these names"
        )


def _database(data_dir: str) -> str | None:
    scheme, _, name = str(data_dir).partition(":")
    return name if scheme == "catalog" else None
