"""Strict JSON parsing, and helpers that split and build JSON text while preserving raw values."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.lambdas import let, named_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
# Generated randomly at import time, so it cannot collide with a key in existing input.
_SENTINEL_KEY = f"seal_{uuid4().hex[:16]}"
# Matches one token of valid JSON: a string, a bracket or separator, or a number or literal.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]:,]|[^\s"{}\[\]:,]++'


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """``text`` read as ``schema``, a struct or ``array<string>``; null unless all of it is valid.

    ``from_json`` alone keeps what it read before an error and ignores whatever follows the first
    value. Here the text is parsed as the first item of a list. The second item carries a seal, and
    is only found in its place if the text is exactly one value.
    """
    is_array = schema.startswith("array")
    item_schema = schema if is_array else f"{schema[:-1]}, {_SENTINEL_KEY}: string>"
    sentinel_json = (
        f'["{_SENTINEL_KEY}"]'
        if is_array
        else f'{{"{_SENTINEL_KEY}":"{_SENTINEL_KEY}"}}'
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f",{sentinel_json}]}}")
    )

    def is_valid(record: Column) -> Column:
        second_item = F.get(record[_SENTINEL_KEY], 1)
        sentinel = F.get(second_item, 0) if is_array else second_item[_SENTINEL_KEY]
        return record["problem"].isNull() & (sentinel == _SENTINEL_KEY)

    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_KEY} array<{item_schema}>, problem string",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(F.get(F.filter(F.array(parsed), is_valid), 0)[_SENTINEL_KEY], 0)


def evaluate_once(parsed: Column) -> Column:
    """Wrap the value in a single-row generator so that downstream filters do not re-parse it."""
    return F.explode(F.array(parsed))


def with_parsed_json(
    df: DataFrame, text_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``text_col`` with ``parse_json_strict`` and add the result as ``output_col``."""
    return df.withColumn(output_col, evaluate_once(parse_json_strict(text_col, schema)))


def json_value(value: Column) -> Column:
    """Serialize any value to JSON, including scalars."""
    array_json = F.to_json(F.array(value))
    return F.substring(array_json, 2, F.length(array_json) - 2)


def json_member(key: Column, json: Column) -> Column:
    """Return ``"key":json``, or null if ``json`` is null."""
    return F.concat(json_value(key), F.lit(":"), json)


def json_object(*members: Column) -> Column:
    """Build a JSON object from members and arrays of members, skipping nulls."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def json_array(items: Column) -> Column:
    """Build a JSON array from an array of serialized JSON values, skipping nulls."""
    return F.concat(F.lit("["), F.concat_ws(",", items), F.lit("]"))


def raw_members(json: Column) -> Column:
    """Split a valid JSON object into an ordered array of (decoded ``key``, raw ``json``) structs.

    Number formatting and string escapes are preserved; only whitespace between tokens is dropped.
    """

    def track_delimiters(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        is_delimiter = (acc.depth == 0) | ((acc.depth == 1) & token.isin(",", "}"))
        delimiters = F.when(is_delimiter, F.array_append(acc.cuts, acc.at)).otherwise(
            acc.cuts
        )
        return named_struct(
            depth=acc.depth + depth_delta, at=acc.at + 1, cuts=delimiters
        )

    def parse_members(tokens: Column) -> Column:
        def parse_member(start: Column, end: Column) -> Column:
            key = F.get(
                F.from_json(json_array(F.get(tokens, start + 1)), "array<string>"), 0
            )
            value = F.array_join(F.slice(tokens, start + 4, end - start - 3), "")
            return F.when(end > start + 3, named_struct(key=key, json=value))

        def split_at_delimiters(acc: Column) -> Column:
            ends = F.slice(acc.cuts, 2, F.size(acc.cuts))
            return F.filter(
                F.zip_with(acc.cuts, ends, parse_member), lambda x: x.isNotNull()
            )

        initial = named_struct(
            depth=F.lit(0), at=F.lit(0), cuts=F.array().cast("array<int>")
        )
        return F.aggregate(tokens, initial, track_delimiters, split_at_delimiters)

    return let(F.regexp_extract_all(json, F.lit(_TOKEN_PATTERN), 0), parse_members)


def raw_member(json: Column, key: str) -> Column:
    """Return the raw value of ``key`` in a valid JSON object, using the last if duplicated."""
    matches = F.filter(raw_members(json), lambda member: member.key == key)
    return F.try_element_at(matches, F.lit(-1)).json


def with_members(json: Column, **updates: Column) -> Column:
    """Set members of a valid JSON object to new serialized values. A null removes the member.

    Updated members are placed last, and all other members keep their raw values.
    """
    unchanged = F.filter(raw_members(json), lambda member: ~member.key.isin(*updates))
    serialized = F.transform(
        unchanged, lambda member: json_member(member.key, member.json)
    )
    return json_object(
        serialized, *(json_member(F.lit(name), text) for name, text in updates.items())
    )


def empty_nested_containers(json: Column) -> Column:
    """Replace every nested object or array in a valid JSON object with an empty one."""

    def clear_container(member: Column) -> Column:
        empty = F.when(member.json.startswith("{"), "{}").when(
            member.json.startswith("["), "[]"
        )
        return json_member(member.key, empty.otherwise(member.json))

    return json_object(F.transform(raw_members(json), clear_container))
