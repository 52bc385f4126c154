"""Copies of the sample tables, deliberately corrupted for the tests.

Any nullable value, at any nesting level, may be replaced with a null, edge-case or boundary
value. Duplicate rows are corrupted identically, so they remain duplicates.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "emails": "id version deleted changed_at received_at",
    "index_records": "record_seq batch_id sent_at",
    "search_queries": "query_id",
    "tagged_prompts": "prompt_id asked_at",
    "translation_requests": "request_id sent_at",
    "lexicon": "src_lang tgt_lang src_token tgt_token weight",
    "agent_configs": "agent_id llm_endpoint",
    "tool_catalog": "full_name catalog_name schema_name function_name",
    "report_passages": "passage_id tool_name",
    "agent_requests": "request_id sent_at",
    "eval_cases": "case_id",
    "model_calls": "call_id origin_id called_at endpoint",
    "conversations": "conv_id",
    "documents": "doc_id",
    "benchmark": "item_id",
}
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "?!",
    "None",
    "null",
    '"',
    "\\",
    "\x00",
    "会議🙂 x²",
    "%s $1",
    "..*",
]
EDGE_CASE_TEXTS += ["my EMAIL", "a@b.c_d@e.f", "the salt of", "user", "tool", "News"]
CORRUPTION_RATE = 0.05


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        nullable_fields = [
            field
            for field in table.schema
            if field.name not in non_null_columns.split()
        ]
        rows = table.to_pylist()
        for row in rows if nullable_fields else []:
            rng = random.Random(repr(row))
            for field in nullable_fields:
                row[field.name] = _corrupt_value(row[field.name], field.type, rng)
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _corrupt_value(value, dtype: pa.DataType, rng: random.Random):
    if value is None or rng.random() < CORRUPTION_RATE:
        return None
    should_corrupt = rng.random() < CORRUPTION_RATE
    if pa.types.is_string(dtype):
        return rng.choice(EDGE_CASE_TEXTS) if should_corrupt else value
    if pa.types.is_integer(dtype):
        max_value = 2 ** (dtype.bit_width - 1) - 1
        return (
            rng.choice([0, -1, 1, max_value, -max_value - 1])
            if should_corrupt
            else value
        )
    if pa.types.is_map(dtype):
        return [
            (key, _corrupt_value(item, dtype.item_type, rng)) for key, item in value
        ]
    if pa.types.is_struct(dtype):
        return {
            field.name: _corrupt_value(value[field.name], field.type, rng)
            for field in dtype
        }
    if pa.types.is_list(dtype) and not pa.types.is_floating(dtype.value_type):
        return (
            []
            if should_corrupt
            else [_corrupt_value(item, dtype.value_type, rng) for item in value]
        )
    return value
