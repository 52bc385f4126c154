"""Strict JSON parsing and inspection using VARIANT values.

``from_json`` coerces types and tolerates malformed input, so it cannot validate model output
against a format. These expressions parse without coercion. A SQL null means "missing"; a JSON
null is a value whose ``json_type`` is ``null``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframe.functions.arrays import ColumnOrName, to_column

# Maps the first three letters of the schema_of_variant result to a JSON type.
_TYPE_BY_PREFIX = """map(
    'OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null',
    'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"""


_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_OR_OTHER_TOKEN = rf'{_STRING}|[-0-9][-+.0-9E]*+|[^-0-9"]++'

# Match an exponent of -324 or less outside strings, capturing the text since the previous match.
_UNDERFLOW_EXPONENT = (
    r"[eE]-0*+(?:32[4-9]|3[3-9][0-9]|[4-9][0-9]{2}|[1-9][0-9]{3})[0-9]*+"
)
_UNDERFLOW = (
    rf'\G((?:{_STRING}|[^"eE]++|(?!{_UNDERFLOW_EXPONENT})[eE])*+){_UNDERFLOW_EXPONENT}'
)


def parse(text: ColumnOrName) -> Column:
    """Parse exactly one RFC 8259 value. Returns null for any other input or for duplicate keys.

    Spark's parser stops after the first value. No trailing text is valid in both an array and
    an object, so text that parses when wrapped in each is exactly one value. Numbers too small
    for a double are clamped to a tiny nonzero value so that they do not underflow to 0.
    """
    may_underflow = F.contains(text, F.lit("e-")) | F.contains(text, F.lit("E-"))
    clamped = F.when(may_underflow, F.regexp_replace(text, _UNDERFLOW, "$1e-320"))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(
        F.concat(F.lit('{"v":'), F.coalesce(clamped, text), F.lit("}"))
    )
    return F.when(F.isnotnull(in_array), F.try_variant_get(in_object, "$.v", "variant"))


def json_type(value: ColumnOrName) -> Column:
    """Return the type (object, array, string, number, boolean or null), or SQL null if missing."""
    prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return F.try_element_at(F.expr(_TYPE_BY_PREFIX), prefix)


def is_type(value: ColumnOrName, *type_names: str) -> Column:
    """Check whether the value is present and has one of the given types. Never returns null."""
    return F.coalesce(json_type(value).isin(*type_names), F.lit(False))


def is_integer(value: ColumnOrName) -> Column:
    """Check whether the value is a number with no fractional part, regardless of notation."""
    number = F.try_variant_get(value, "$", "double")
    is_integer_literal = F.regexp_like(F.to_json(value), F.lit(r"^-?[0-9]+$"))
    is_integral_double = F.when(
        F.schema_of_variant(value) == "DOUBLE", number == F.rint(number)
    )
    return F.coalesce(is_integral_double, is_integer_literal, F.lit(False))


def members(value: ColumnOrName) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def get_member(value: ColumnOrName, key: str) -> Column:
    """Return an object's value for the case-sensitive ``key``, or null if it is missing."""
    if key.isascii() and key.isidentifier():
        return F.try_variant_get(value, f"$.{key}", "variant")
    return F.try_element_at(members(value), F.lit(key))


def elements(value: ColumnOrName) -> Column:
    """Return a JSON array's elements, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def string_value(value: ColumnOrName) -> Column:
    """Return the decoded JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", to_column(value).cast("string")
    )


def json_equal(left: Column, right: Column) -> Column:
    """Compare JSON values for deep equality, ignoring key order and numeric notation."""

    def tokenize(value: Column) -> Column:
        return F.regexp_extract_all(F.to_json(value), F.lit(_NUMBER_OR_OTHER_TOKEN), 0)

    def tokens_equal(left_token: Column, right_token: Column) -> Column:
        # Exact numerics have one canonical form, but doubles serialize as e.g. 100.0 or 1.0E22.
        has_double = F.concat(left_token, F.lit(" "), right_token).rlike(r"E|\.0\b")
        doubles_equal = left_token.try_cast("double") == right_token.try_cast("double")
        return (left_token == right_token) | (has_double & doubles_equal)

    token_matches = F.zip_with(tokenize(left), tokenize(right), tokens_equal)
    all_match = F.forall(token_matches, lambda is_match: is_match.eqNullSafe(True))
    return (F.to_json(left) == F.to_json(right)) | all_match
