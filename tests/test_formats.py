"""Test strict JSON parsing and schema validation against pure Python. The malformed JSON is synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from modelframe.functions import strict_json
from modelframe.functions.formats import (
    ResponseFormat,
    matches_schema,
    matches_schema_column,
)
from modelframe.jobs.call_log import declared_format_check
from modelframe.operators.classification import check_class_replies
from modelframe.operators.extraction import ADDRESS_FORMAT
from modelframe.operators.inference import check_replies
from modelframe.operators.raw_requests import check_requests, parse_requests
from tests.support import assert_same_rows, evaluate_expression, rows, run_sql

NOT_JSON = object()
KEYS = ["a", "A", "b.c", "", "é'\"]"]
SCALARS = [None, True, False, 0, 1, 1.0, 7.5, 1e22, -3, "", "1", "a", "true"]
TYPES = ["object", "array", "string", "number", "integer", "boolean", "null"]


def parse_strict_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except (TypeError, ValueError):
        return NOT_JSON


def get_json_types(value) -> set[str]:
    if type(value) in (int, float):
        return {"number", "integer"} if value == int(value) else {"number"}
    type_names = {dict: "object", list: "array", str: "string", bool: "boolean"}
    return {type_names.get(type(value), "null")}


def canonical(value):
    if isinstance(value, dict):
        return {key: canonical(item) for key, item in value.items()}
    return (
        list(map(canonical, value))
        if isinstance(value, list)
        else (type(value) is bool, value)
    )


def conforms_to_schema(value, schema) -> bool:
    if isinstance(schema, bool):
        return schema
    allowed_types = schema.get("type", TYPES)
    if not get_json_types(value) & set(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        return False
    if "enum" in schema and canonical(value) not in canonical(schema["enum"]):
        return False
    if isinstance(value, dict):
        additional_schema = schema.get("additionalProperties", True)
        return set(schema.get("required", [])) <= value.keys() and all(
            conforms_to_schema(
                item, schema.get("properties", {}).get(key, additional_schema)
            )
            for key, item in value.items()
        )
    return not isinstance(value, list) or all(
        conforms_to_schema(v, schema.get("items", True)) for v in value
    )


def random_value(rng, depth=3):
    type_selector = rng.random() if depth else 1
    if type_selector < 0.4:
        return {
            key: random_value(rng, depth - 1)
            for key in rng.sample(KEYS, rng.randrange(3))
        }
    if type_selector < 0.6:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice(SCALARS)


def random_schema(rng, depth=2):
    def random_subschema():
        should_nest = depth and rng.random() < 0.8
        return random_schema(rng, depth - 1) if should_nest else rng.random() < 0.6

    keyword_factories = {
        "type": lambda: rng.choice([rng.choice(TYPES), rng.sample(TYPES, 4)]),
        "enum": lambda: [random_value(rng, 1) for _ in range(rng.randrange(12))],
        "required": lambda: rng.sample(KEYS, rng.randrange(2)),
        "properties": lambda: {key: random_subschema() for key in rng.sample(KEYS, 2)},
        "additionalProperties": random_subschema,
        "items": random_subschema,
    }
    return {
        keyword: factory()
        for keyword, factory in keyword_factories.items()
        if rng.random() < 0.35
    }


def test_parse_accepts_only_a_single_strict_json_value(spark):
    rng = random.Random(2)
    fragments = [
        '{"a":1}',
        "[",
        "]",
        "{",
        "}",
        ",",
        '"v"',
        ":",
        "1",
        " ",
        "null",
        '"',
        "x",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(4000)]
    texts += [None, "NaN", "01", "1.", "'a'", '"a\tb"', "[1,]"]
    texts += ["\N{ZERO WIDTH NO-BREAK SPACE}1", "1\x0b", "1/**/"]
    texts += ['{"a":1,"\\u0061":2}', '[{"a":{"b":1,"b":1}}]', '1],"x":[2', '1,"x":2']
    actual = evaluate_expression(
        spark, F.isnotnull(strict_json.parse("t")), "t string", [(t,) for t in texts]
    )
    expected = {text: parse_strict_json(text) is not NOT_JSON for text in texts}
    assert dict(zip(texts, actual, strict=True)) == expected


def test_is_integer_checks_value_regardless_of_notation(spark):
    cases = {
        "7": True,
        "7.0": True,
        "1e2": True,
        "9" * 45: True,
        "7.5": False,
        '"7"': False,
    }
    cases |= {
        "7.0000000000000000000001": False,
        "1e-2": False,
        "true": False,
        "null": False,
    }
    cases |= {"1e-400": False, "0e-400": True, "2.5E-12345": False}
    predicate = strict_json.is_integer(strict_json.parse("t"))
    assert evaluate_expression(
        spark, predicate, "t string", [(t,) for t in cases]
    ) == list(cases.values())


def test_per_row_schema_validation_matches_python_reference(spark):
    rng = random.Random(3)
    cases = [(random_value(rng), random_schema(rng)) for _ in range(4000)]
    nested_value = "text"
    nested_schema = {"type": "integer"}
    for _ in range(40):
        nested_value = [nested_value]
        nested_schema = {"items": nested_schema}
    cases += [(nested_value, nested_schema), (5, {"minimum": 9})]
    predicate = matches_schema_column(F.parse_json("v"), F.parse_json("s"))
    actual = evaluate_expression(
        spark,
        predicate,
        "v string, s string",
        [tuple(map(json.dumps, c)) for c in cases],
    )
    assert [
        case
        for case, is_valid in zip(cases, actual, strict=True)
        if is_valid is not conforms_to_schema(*case)
    ] == []
    assert 0.2 < sum(actual) / len(actual) < 0.8


@pytest.mark.parametrize("seed", range(12))
def test_static_schema_validation_matches_python_reference(spark, seed):
    rng = random.Random(seed)
    schema = random_schema(rng)
    values = [random_value(rng) for _ in range(300)]
    predicate = matches_schema(F.parse_json("v"), schema)
    actual = evaluate_expression(
        spark, predicate, "v string", [(json.dumps(value),) for value in values]
    )
    assert actual == [conforms_to_schema(value, schema) for value in values]
    assert actual == [
        ResponseFormat("any", schema).accepts(json.dumps(value)) for value in values
    ]


def test_enum_compares_nested_numbers_by_value_and_strings_literally(spark):
    schema = '{"enum": [[100], {"a": [0, "1e-400"]}, [9007199254740993]]}'
    cases = {
        "[1e2]": True,
        "[100.0]": True,
        '["100"]': False,
        "[1e2,1]": False,
        "[1e3]": False,
    }
    cases |= {'{"a":[0e0,"1e-400"]}': True, '{"a":[1e-400,"1e-400"]}': False}
    cases |= {'{"a":[0,"1e-401"]}': False, "[9007199254740992]": False}
    predicate = matches_schema_column(
        strict_json.parse("t"), strict_json.parse(F.lit(schema))
    )
    assert evaluate_expression(
        spark, predicate, "t string", [(t,) for t in cases]
    ) == list(cases.values())


def test_validates_refs_any_of_and_lengths_and_reports_unchecked_keywords(spark):
    name_schema = {"type": "string", "minLength": 1, "maxLength": 2, "pattern": "^x"}
    node_schema = {
        "properties": {"name": name_schema, "next": {"$ref": "#/$defs/node"}},
        "type": "object",
    }
    head_schema = {"anyOf": [{"$ref": "#/$defs/node"}, {"type": "null"}]}
    response_format = ResponseFormat(
        "list", {"properties": {"head": head_schema}, "$defs": {"node": node_schema}}
    )
    assert response_format.unchecked == ["$ref", "pattern"]
    assert response_format.field_types() == {
        "head": "struct<`name`:string,`next`:string>"
    }
    head_cases = {
        "null": True,
        '{"name":"🙂🙂"}': True,
        '{"name":"abc"}': False,
        '{"name":""}': False,
    }
    cases = {
        f'{{"head":{text}}}': valid
        for text, valid in (head_cases | {"5": False}).items()
    }
    replies_df = spark.createDataFrame([(reply,) for reply in cases], "reply string")
    result_df = check_replies(replies_df, "reply", response_format).selectExpr(
        "reply", "verdict = 'valid'"
    )
    assert (
        dict(rows(result_df))
        == {reply: response_format.accepts(reply) for reply in cases}
        == cases
    )


def test_logged_replies_are_validated_against_request_schema(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.01", []
    _, calls = run_sql(
        data_dir,
        """SELECT DISTINCT call_id, endpoint, format_name, request,
           response.choices[1].message.content FROM model_calls""",
    )
    for *call_metadata, request, reply in calls:
        match parse_strict_json(request):
            case {"response_format": {"json_schema": {"schema": dict(schema)}}}:
                value = parse_strict_json(reply)
                if value is NOT_JSON:
                    expected.append(
                        (*call_metadata, "no_reply" if reply is None else "not_json")
                    )
                else:
                    expected.append(
                        (
                            *call_metadata,
                            (
                                "valid"
                                if conforms_to_schema(value, schema)
                                else "mismatch"
                            ),
                        )
                    )
    assert_same_rows(declared_format_check(spark, data_dir).collect(), expected)


def test_extraction_replies_get_expected_verdicts(spark):
    cases = {
        None: "no_reply",
        '{"email":"a"} tail': "not_json",
        '{"email":"a","email":"b"}': "not_json",
        '"News"': "wrong_root",
        "null": "wrong_root",
        '{"email":5}': "wrong_type",
        '{"email":null}': "wrong_type",
        '{"Email":5}': "valid",
        ' {"email":"a","x":1}\n': "valid",
    }
    replies_df = spark.createDataFrame([(reply,) for reply in cases], "reply string")
    assert (
        dict(
            rows(check_replies(replies_df, "reply", ADDRESS_FORMAT), "reply", "verdict")
        )
        == cases
    )


def test_classification_accepts_quoted_and_unquoted_labels(spark):
    cases = [
        (None, "no_reply", None),
        (" News\n", "bare", "News"),
        ('"\\u004eews"', "quoted", "News"),
        ('"News" "News"', "invalid", None),
        ('" News"', "invalid", None),
        ("news", "invalid", None),
    ]
    replies_df = spark.createDataFrame([case[:1] for case in cases], "reply string")
    assert_same_rows(
        check_class_replies(replies_df, "reply", ["News"]).collect(), cases
    )


def test_raw_requests_are_parsed_and_validated_without_type_coercion(spark):
    def build_request(custom_inputs):
        return json.dumps(
            {
                "messages": [{"role": "user", "content": ""}],
                "custom_inputs": custom_inputs,
            }
        )

    cases = [
        ("[]", False, "not_object", None),
        ('{"messages":[]}', True, "no_messages", None),
        ('{"messages":"[]"}', False, "no_messages", None),
        ('{"messages":[null]}', False, "bad_message", None),
        ('{"messages":[{"role":"user","content":5}]}', False, "bad_message", None),
        (build_request([]), True, "bad_custom_inputs", None),
        (build_request({"user_email": 1}), True, "bad_custom_inputs", None),
        (build_request(None), True, "valid", ""),
        (build_request({"user_email": "u"}), True, "valid", "u"),
    ]
    requests_df = spark.createDataFrame([case[:1] for case in cases], "request string")
    result_df = check_requests(parse_requests(requests_df).select("request", "parsed"))
    assert_same_rows(result_df.collect(), cases)


def test_response_format_round_trips_through_json():
    assert ResponseFormat.parse(ADDRESS_FORMAT.to_json()) == ADDRESS_FORMAT


@pytest.mark.parametrize(
    "schema",
    [
        [],
        {"type": "text"},
        {"minLength": "1"},
        {"required": "a"},
        {"properties": {"a": 3}},
    ],
)
def test_malformed_schemas_are_rejected(schema):
    with pytest.raises(ValueError, match="malformed response format"):
        ResponseFormat("reply", schema)


@pytest.mark.parametrize("envelope", ["{", "[]", {"type": "text"}])
def test_malformed_envelopes_are_rejected(envelope):
    with pytest.raises(ValueError, match="malformed response format"):
        ResponseFormat.parse(envelope)
