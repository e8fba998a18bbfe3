"""Tests for JSON validation and rewriting against Python's parser. Malformed inputs are synthetic."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paintflow.functions.json_text import parse_json_strict, raw_member, with_members
from tests.builders import make_df, collect_rows

TEXTS = st.text('ab{}[],:"\\\n é', max_size=4)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | TEXTS
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
)
OBJECTS = st.dictionaries(TEXTS, VALUES, max_size=4)
CORRUPT_FRAGMENTS = st.sampled_from(
    ["", "}", "]", ",", '"', " x", ",null]", ',null],"x":[1', ',"a":1', "0"]
)
# Limit the number of examples: each one builds a DataFrame and runs a Spark job.
tables = settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def evaluate_column(spark, texts, column):
    df = make_df(spark, "n int, text string", list(enumerate(texts)))
    return [value for _, value in collect_rows(df.select("n", column.alias("value")))]


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@tables
@given(st.lists(st.tuples(OBJECTS, CORRUPT_FRAGMENTS), min_size=10, max_size=10))
def test_json_validation_matches_python_parser(spark, cases):
    texts = [
        text[:offset] + fragment + text[offset + num_deleted :]
        for text, fragment in (
            (json.dumps(value), fragment) for value, fragment in cases
        )
        for offset in range(len(text) + 1)
        for num_deleted in (0, 1)
    ]
    is_valid = parse_json_strict("text", "struct<a: string>").isNotNull()
    assert evaluate_column(spark, texts, is_valid) == list(map(is_object, texts))


@tables
@given(st.lists(OBJECTS, min_size=20, max_size=20))
def test_with_members_preserves_other_members(spark, values):
    texts = [json.dumps(value, indent=n % 2 or None) for n, value in enumerate(values)]
    rewritten = evaluate_column(
        spark, texts, with_members(F.col("text"), a=F.lit("[1]"))
    )
    assert list(map(json.loads, rewritten)) == [{**value, "a": [1]} for value in values]


def test_parse_json_strict_rejects_envelope_injection(spark):
    suffixes = [
        ',null],"closed":true} junk',
        ',null],"x":[1',
        ",null]}",
        '],"x":[[]',
        ",[]",
        "",
    ]
    for text, schema in (('{"a":1}', "struct<a: string>"), ('["a"]', "array<string>")):
        valid_flags = evaluate_column(
            spark,
            [text + s for s in suffixes],
            parse_json_strict("text", schema).isNotNull(),
        )
        assert valid_flags == [not suffix for suffix in suffixes]


def test_raw_member_preserves_original_literals(spark):
    texts = [
        '{"v": 1.10e+2}',
        '{"w": {"v": 1}}',
        '{"v": 1, "\\u0076": [ "a,}" , {} ]}',
        "{}",
        None,
    ]
    actual = evaluate_column(spark, texts, raw_member(F.col("text"), "v"))
    assert actual == ["1.10e+2", None, '["a,}",{}]', None, None]
