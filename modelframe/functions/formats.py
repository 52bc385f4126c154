"""Response formats and JSON Schema validation for model replies.

The schema is passed to the model unchanged. Replies are validated against the keywords type, enum,
properties, required, additionalProperties, items, anyOf, allOf, minLength, maxLength and local
$ref, at every depth, per JSON Schema 2020-12. Other keywords are reported as unchecked.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframe.functions import strict_json as J
from modelframe.functions.arrays import evaluate_once

_PYTHON_TYPES = {
    "object": [dict],
    "array": [list],
    "string": [str],
    "number": [int, float],
    "integer": [int],
    "boolean": [bool],
    "null": [type(None)],
}
_SPARK_TYPES = {"number": "double", "integer": "bigint", "boolean": "boolean"}
_KEYWORD_TYPES = {
    "type": (str, list),
    "enum": list,
    "properties": dict,
    "required": list,
    "additionalProperties": (bool, dict),
    "items": (bool, dict),
    "anyOf": list,
    "allOf": list,
    "minLength": int,
    "maxLength": int,
    "$ref": str,
}
# Keywords that impose no validation constraints.
_ANNOTATIONS = set(
    "$schema $comment $defs definitions title description format default examples".split()
)
# Keywords that apply only to values not covered by an unsupported sibling keyword.
_KEYWORD_DEPENDENCIES = {
    "additionalProperties": "patternProperties",
    "items": "prefixItems",
}

Schema = Mapping[str, Any] | bool


@dataclass(frozen=True)
class ResponseFormat:
    """A named JSON Schema for model replies. Raises ``ValueError`` if the schema is malformed."""

    name: str
    schema: Mapping[str, Any]
    strict: bool = True

    def __post_init__(self) -> None:
        if not isinstance(self.schema, dict):
            raise ValueError("malformed response format: the schema must be an object")
        _prune_unsupported_keywords(self.schema, self.schema, set())

    @cached_property
    def checked(self) -> Mapping[str, Any]:
        """The subset of the schema used for validation, with references resolved."""
        return _prune_unsupported_keywords(self.schema, self.schema, set())

    @cached_property
    def unchecked(self) -> list[str]:
        """The keywords that are passed to the model but not validated."""
        _prune_unsupported_keywords(self.schema, self.schema, unsupported := set())
        return sorted(unsupported)

    @classmethod
    def parse(
        cls, envelope: "ResponseFormat | Mapping[str, Any] | str"
    ) -> "ResponseFormat":
        """Parse a ``{"type": "json_schema", "json_schema": {...}}`` envelope (string or dict)."""
        if isinstance(envelope, cls):
            return envelope
        try:
            fields = json.loads(envelope) if isinstance(envelope, str) else envelope
            format_type = fields["type"]
            body = fields["json_schema"]
            name = body["name"]
            schema = body["schema"]
            strict = body.get("strict", False)
        except (json.JSONDecodeError, KeyError, TypeError) as exc:
            raise ValueError(f"malformed response format: {exc!r}") from exc
        if format_type != "json_schema":
            raise ValueError(f"malformed response format: unknown type {format_type!r}")
        return cls(name, schema, strict)

    @classmethod
    def one_of(cls, classes: Sequence[str], name: str = "class") -> "ResponseFormat":
        """Build a format that restricts the reply to exactly one of ``classes``."""
        return cls(name, {"type": "string", "enum": list(classes)})

    def envelope(self) -> dict[str, Any]:
        body = {"name": self.name, "schema": self.schema, "strict": self.strict}
        return {"type": "json_schema", "json_schema": body}

    def to_json(self) -> str:
        return json.dumps(self.envelope())

    def field_types(self) -> dict[str, str]:
        """Map each property to its Spark type, falling back to string if it has no single type."""
        return _field_types(_flatten_schema(self.checked))

    def accepts(self, reply: str) -> bool:
        """Validate one reply like ``verdict``, for use where column expressions are unavailable."""
        try:
            value = json.loads(
                reply, object_pairs_hook=_reject_duplicate_keys, parse_constant=int
            )
        except ValueError:
            return False
        return _is_valid_instance(value, self.checked)

    def verdict(self, reply: Column, value: Column) -> Column:
        """Return the validation status of ``reply``; ``value`` is its ``strict_json.parse`` result.

        The status is the first match among no_reply, not_json, wrong_root, wrong_type (any schema
        violation other than the root type) and valid.
        """
        root_type_rule = {
            key: rule for key, rule in self.checked.items() if key == "type"
        }
        other_rules = {key: rule for key, rule in self.checked.items() if key != "type"}
        return (
            F.when(reply.isNull(), "no_reply")
            .when(value.isNull(), "not_json")
            .when(~matches_schema(value, root_type_rule), "wrong_root")
            .when(~matches_schema(value, other_rules), "wrong_type")
            .otherwise("valid")
        )


def matches_schema(value: Column, schema: Schema) -> Column:
    """Check whether a non-missing JSON value matches a schema shared by all rows."""
    if isinstance(schema, bool):
        return F.lit(schema)
    properties = schema.get("properties", {})
    checks = []
    if "type" in schema:
        type_names = _type_names(schema)
        type_matches = J.is_type(value, *type_names)
        checks.append(
            type_matches | J.is_integer(value)
            if "integer" in type_names
            else type_matches
        )
    if "enum" in schema:
        checks.append(
            _matches_enum(value, F.parse_json(F.lit(json.dumps(schema["enum"]))))
        )
    for key in schema.get("required", []):
        checks.append(
            J.get_member(value, key).isNotNull() | ~J.is_type(value, "object")
        )
    for key, subschema in properties.items():
        field = J.get_member(value, key)
        checks.append(field.isNull() | matches_schema(field, subschema))
    if "additionalProperties" in schema:
        extra_fields = F.map_filter(
            J.members(value), lambda key, _: ~key.isin(*properties)
        )
        checks.append(
            _all_match_schema(
                F.map_values(extra_fields), schema["additionalProperties"]
            )
        )
    if "items" in schema:
        checks.append(_all_match_schema(J.elements(value), schema["items"]))
    length = F.char_length(J.string_value(value))
    if "minLength" in schema:
        checks.append(F.coalesce(length >= schema["minLength"], F.lit(True)))
    if "maxLength" in schema:
        checks.append(F.coalesce(length <= schema["maxLength"], F.lit(True)))
    if "anyOf" in schema:
        branch_checks = [matches_schema(value, branch) for branch in schema["anyOf"]]
        checks.append(reduce(operator.or_, branch_checks, F.lit(False)))
    checks += [matches_schema(value, branch) for branch in schema.get("allOf", [])]
    return reduce(operator.and_, checks) if checks else F.lit(True)


def matches_schema_column(value: Column, schema: Column) -> Column:
    """Check whether a non-missing JSON value matches a per-row schema.

    Only type, enum, properties, required, additionalProperties and items are validated.
    Traversal is breadth-first over (schema, value) pairs, one level per step. Schema depth is
    bounded by the number of opening braces, plus one for a boolean leaf schema.
    """

    def make_state(is_valid: Column, pairs: Column) -> Column:
        return F.struct(is_valid.alias("obeyed"), pairs.alias("pairs"))

    def validate_level(state: Column, _: Column) -> Column:
        pairs = state["pairs"]
        is_valid = F.forall(
            pairs, lambda pair: _matches_top_level(pair["value"], pair["schema"])
        )
        children = F.transform(
            pairs, lambda pair: _child_schema_pairs(pair["value"], pair["schema"])
        )
        return make_state(state["obeyed"] & is_valid, F.flatten(children))

    steps = F.array_repeat(
        F.lit(0), F.regexp_count(F.to_json(schema), F.lit(r"\{")) + 1
    )
    return F.aggregate(
        steps, make_state(F.lit(True), F.array(_pair(schema, value))), validate_level
    )["obeyed"]


def _matches_top_level(value: Column, schema: Column) -> Column:
    declared_type = J.get_member(schema, "type")
    type_names = F.coalesce(
        F.try_variant_get(declared_type, "$", "array<string>"),
        F.array(J.string_value(declared_type)),
    )
    type_matches = evaluate_once(
        type_names,
        lambda allowed: F.array_contains(allowed, J.json_type(value))
        | (F.array_contains(allowed, "integer") & J.is_integer(value)),
    )
    required = F.try_variant_get(schema, "$.required", "array<string>")
    has_required = (
        F.array_size(F.array_except(required, F.map_keys(J.members(value)))) == 0
    )
    # A missing or inapplicable constraint evaluates to null and is treated as passing.
    return F.coalesce(
        type_matches
        & has_required
        & _matches_enum(value, J.get_member(schema, "enum")),
        F.lit(True),
    )


def _child_schema_pairs(value: Column, schema: Column) -> Column:
    properties = J.members(J.get_member(schema, "properties"))

    def make_member_pair(entry: Column) -> Column:
        subschema = F.try_element_at(properties, entry["key"])
        return _pair(
            F.coalesce(subschema, J.get_member(schema, "additionalProperties")),
            entry["value"],
        )

    member_pairs = F.transform(F.map_entries(J.members(value)), make_member_pair)
    item_pairs = F.transform(
        J.elements(value), lambda item: _pair(J.get_member(schema, "items"), item)
    )
    children = F.coalesce(member_pairs, item_pairs, F.array())
    return F.filter(children, lambda pair: pair["schema"].isNotNull())


def _pair(schema: Column, value: Column) -> Column:
    """Build a (schema, value) struct, rewriting a ``false`` schema as the equivalent empty enum."""
    empty_enum = F.parse_json(F.lit('{"enum":[]}'))
    is_false = F.try_variant_get(schema, "$", "boolean") == F.lit(False)
    normalized_schema = F.when(
        is_false & J.is_type(schema, "boolean"), empty_enum
    ).otherwise(schema)
    return F.struct(normalized_schema.alias("schema"), value.alias("value"))


def _matches_enum(value: Column, choices: Column) -> Column:
    return F.exists(J.elements(choices), lambda choice: J.json_equal(value, choice))


def _all_match_schema(values: Column, schema: Schema) -> Column:
    return F.coalesce(
        F.forall(values, lambda value: matches_schema(value, schema)), F.lit(True)
    )


def _type_names(schema: Mapping[str, Any]) -> list[str]:
    declared_type = schema.get("type", [])
    return [declared_type] if isinstance(declared_type, str) else declared_type


def _prune_unsupported_keywords(
    schema: Schema, root: Schema, unsupported: set[str], ref_stack: tuple = ()
) -> Schema:
    """Return ``schema`` without unsupported keywords, recording them in ``unsupported``."""
    if isinstance(schema, bool):
        return schema
    if not isinstance(schema, dict):
        raise ValueError(f"malformed response format: {schema!r} is not a schema")

    def prune_subschema(subschema: Schema, *refs: str) -> Schema:
        return _prune_unsupported_keywords(
            subschema, root, unsupported, ref_stack + refs
        )

    rules = {}
    for keyword, rule in schema.items():
        if (
            keyword not in _KEYWORD_TYPES
            or _KEYWORD_DEPENDENCIES.get(keyword) in schema
        ):
            unsupported.update({keyword} - _ANNOTATIONS)
        elif not isinstance(rule, _KEYWORD_TYPES[keyword]):
            raise ValueError(f"malformed response format: {keyword}={rule!r}")
        elif keyword == "$ref":
            target = None if rule in ref_stack else _resolve_ref(rule, root)
            if target is None:
                unsupported.add(keyword)
            else:
                rules.setdefault("allOf", []).append(prune_subschema(target, rule))
        elif keyword in ("anyOf", "allOf"):
            rules.setdefault(keyword, []).extend(map(prune_subschema, rule))
        elif keyword == "properties":
            rules[keyword] = {
                name: prune_subschema(subschema) for name, subschema in rule.items()
            }
        else:
            rules[keyword] = (
                prune_subschema(rule) if keyword in _KEYWORD_DEPENDENCIES else rule
            )
    if not set(map(str, _type_names(rules))) <= _PYTHON_TYPES.keys():
        raise ValueError(f"malformed response format: unknown type {schema['type']!r}")
    return rules


def _resolve_ref(reference: str, root: Schema) -> Schema | None:
    """Resolve a local JSON Pointer against ``root``; return None for any other reference."""
    prefix, *segments = reference.split("/")
    target = root if prefix == "#" else None
    for segment in segments:
        name = segment.replace("~1", "/").replace("~0", "~")
        target = target.get(name) if isinstance(target, dict) else None
    return target


def _flatten_schema(schema: Schema) -> Mapping[str, Any]:
    """Merge a schema with its allOf subschemas and, if unique, its non-null anyOf branch."""
    if isinstance(schema, bool):
        return {}
    branches = [
        branch
        for branch in map(_flatten_schema, schema.get("anyOf", []))
        if branch.get("type") != "null"
    ]
    subschemas = [
        *map(_flatten_schema, schema.get("allOf", [])),
        *(branches if len(branches) == 1 else []),
    ]
    properties = {
        k: v
        for subschema in (*subschemas, schema)
        for k, v in subschema.get("properties", {}).items()
    }
    return reduce(operator.or_, subschemas, {}) | schema | {"properties": properties}


def _field_types(flat_schema: Mapping[str, Any]) -> dict[str, str]:
    return {
        name: _to_spark_type(subschema)
        for name, subschema in flat_schema.get("properties", {}).items()
    }


def _to_spark_type(schema: Schema) -> str:
    flat_schema = _flatten_schema(schema)
    match [name for name in _type_names(flat_schema) if name != "null"]:
        case ["array"]:
            return f"array<{_to_spark_type(flat_schema.get('items', True))}>"
        case ["object"] if flat_schema["properties"]:
            fields = (
                f"`{key.replace('`', '``')}`:{dtype}"
                for key, dtype in _field_types(flat_schema).items()
            )
            return f"struct<{','.join(fields)}>"
        case [name]:
            return _SPARK_TYPES.get(name, "string")
    return "string"


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _is_valid_instance(value: Any, schema: Schema) -> bool:
    if isinstance(schema, bool):
        return schema
    value_type = int if isinstance(value, float) and value.is_integer() else type(value)
    subschema_pairs = [(value, branch) for branch in schema.get("allOf", [])]
    if value_type is dict:
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        subschema_pairs += [
            (member, properties.get(key, additional_schema))
            for key, member in value.items()
        ]
    elif value_type is list:
        subschema_pairs += [(item, schema.get("items", True)) for item in value]
    return (
        any(
            value_type in _PYTHON_TYPES[name]
            for name in _type_names(schema) or _PYTHON_TYPES
        )
        and _json_comparison_key(value)
        in map(_json_comparison_key, schema.get("enum", [value]))
        and (value_type is not dict or value.keys() >= set(schema.get("required", [])))
        and (value_type is not str or schema.get("minLength", 0) <= len(value))
        and (value_type is not str or schema.get("maxLength", len(value)) >= len(value))
        and any(
            _is_valid_instance(value, branch) for branch in schema.get("anyOf", [True])
        )
        and all(_is_valid_instance(*pair) for pair in subschema_pairs)
    )


def _json_comparison_key(value: Any) -> Any:
    """Return a key with JSON equality semantics: 1 equals 1.0 but, unlike in Python, not true."""
    if isinstance(value, dict):
        return {key: _json_comparison_key(member) for key, member in value.items()}
    return (
        list(map(_json_comparison_key, value))
        if isinstance(value, list)
        else (type(value) is bool, value)
    )
