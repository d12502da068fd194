"""Strict parsing of source responses: JSON arrays of objects whose values are read as strings.

`from_json` alone is too permissive for ingestion. It accepts a single object as an array, ignores
trailing text, and converts numbers through a double, so 1.50 becomes 1.5 and large amounts lose
precision. These expressions fix those problems without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_OPENING = rf"{_SPACE}[\[{{]"

# Field values are nested two levels deep: the response array, then the record object.
_RECORD_DEPTH = 2


def parse_text_records(body: Column, fields: Sequence[str]) -> Column:
    """Parse the response `body` into an array of structs with string fields; null if it is malformed.

    Strings are unquoted, other values keep their raw text, and JSON nulls and missing keys become
    null. For duplicate keys, the last value is used.
    """
    record_type = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    return _parse_object_array(
        body, _quote_numbers(_stringify_nested_json(body)), record_type, fields[0]
    )


def parse_field_names(body: Column) -> Column:
    """Return the top-level keys of each object in the response `body`; null if it is malformed."""
    return F.transform(
        _parse_object_array(
            body, _stringify_nested_json(body), "map<string, string>", "seal"
        ),
        F.map_keys,
    )


def _stringify_nested_json(body: Column) -> Column:
    """Convert nested values in `body` to strings. Validate first, as quoting would hide their syntax errors."""
    quoted = F.when(
        _parse_object_array(body, body, "struct<seal: string>", "seal").isNotNull(),
        _quote_nested_values(body),
    )
    return F.when(body.rlike(f":{_OPENING}"), quoted).otherwise(body)


def _parse_object_array(
    body: Column, text: Column, object_type: str, sentinel_key: str
) -> Column:
    """Parse `text`, derived from `body`, as exactly one array of objects; null if it is anything else.

    The text is placed between two sentinels in an outer array, so the parser must consume all of it
    and find exactly one value. Each sentinel stores the body's hash under `sentinel_key`, a value
    the body itself cannot contain.
    """
    body_hash = F.xxhash64(body).cast("string")
    sentinel = F.format_string(f'[{{"{sentinel_key}": "%s"}}]', body_hash)
    wrapped = F.concat(
        F.lit('{"arrays": ['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        prefix, objects, suffix = (F.get(parsed["arrays"], index) for index in range(3))
        is_valid = (
            parsed["damaged"].isNull()
            & (F.get(prefix, 0)[sentinel_key] == body_hash)
            & (F.get(suffix, 0)[sentinel_key] == body_hash)
        )
        return F.when(is_valid & F.forall(objects, F.isnotnull), objects)

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    parsed = F.from_json(
        wrapped, f"arrays array<array<{object_type}>>, damaged string", _STRICT_JSON
    )
    return F.transform(F.array(parsed), validate_and_unwrap)[0]


def _quote_numbers(text: Column) -> Column:
    """Quote numeric field values, preserving their exact text.

    A quote that follows a letter or digit can only close a string, so the pattern never matches
    inside one. Replacing a number with a string cannot make malformed JSON valid.
    """
    return F.regexp_replace(text, rf'"(?<=\w"){_SPACE}:{_SPACE}({_NUMBER})', '":"$1"')


def _quote_nested_values(text: Column) -> Column:
    """Convert each array or object inside a record to a string, at any depth. `text` must be valid JSON."""

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def quote_token(token: Column, depth: Column) -> Column:
        json_array = F.to_json(F.array(token))
        return (
            F.when(
                (depth == _RECORD_DEPTH + 1) & (depth_delta(token) == 1),
                F.concat(F.lit('"'), token),
            )
            .when(
                (depth == _RECORD_DEPTH) & (depth_delta(token) == -1),
                F.concat(token, F.lit('"')),
            )
            .when(
                depth > _RECORD_DEPTH,
                F.substring(json_array, 3, F.length(json_array) - 4),
            )
            .otherwise(token)
        )

    def quote_and_join(tokens: Column) -> Column:
        return F.array_join(
            F.zip_with(
                tokens, _prefix_sums(F.transform(tokens, depth_delta)), quote_token
            ),
            "",
        )

    # A token is either a bracket outside a string literal or all the text between two such brackets.
    tokenized = F.regexp_extract_all(
        text, F.lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'), 0
    )
    return F.transform(F.array(tokenized), quote_and_join)[0]


def _prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes, doubling the stride each time."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(
        F.expr(f"array{tuple(1 << bit for bit in range(31))}"), numbers, scan_step
    )
