"""Operator edge cases: nulls, blank and long texts, duplicates, column conflicts, empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paintflow.llm.contamination import find_contamination
from paintflow.llm.languages import identify_languages, train_language_model
from paintflow.llm.line_templates import drop_template_lines
from paintflow.llm.mixing import mix_sources
from paintflow.llm.near_duplicates import group_near_duplicates
from paintflow.llm.pii import find_personal_data
from paintflow.llm.quality_classifier import score_quality, train_quality_model
from paintflow.llm.quality_rules import apply_rules
from paintflow.llm.queries import cycling_weights
from paintflow.llm.repeated_passages import remove_repeated_passages
from paintflow.llm.token_counts import count_tokens
from tests.llm.corpora import (
    make_benchmark_df,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def contamination(docs):
    items = [
        (None, None),
        (1, ""),
        (2, random_text(1, 20)),
        (2, random_text(1, 20)),
        (None, "7 7 7"),
    ]
    return find_contamination(
        docs, with_conflicting_columns(make_benchmark_df(docs.sparkSession, items))
    )


def quality(docs):
    label = F.when(F.col("doc_id") != 3, F.pmod("doc_id", 2))
    labels = docs.select("doc_id", label.alias("quality"))
    return score_quality(
        docs, train_quality_model(docs, with_conflicting_columns(labels), epochs=1)
    )


# Operator name -> (operator, predicate that checks its output for a null or blank text).
OPERATORS = {
    "personal_data": (find_personal_data, lambda row: row.pii == []),
    "near_duplicates": (
        group_near_duplicates,
        lambda row: row.kept and row.n_shingles == 0,
    ),
    "line_templates": (drop_template_lines, lambda row: row.dropped_lines == []),
    "token_counts": (count_tokens, lambda row: (row.n_tokens > 0) == bool(row.text)),
    "contamination": (
        contamination,
        lambda row: (row.n_words, row.contaminated) == (0, False),
    ),
    "quality": (quality, lambda row: 0 < row.score < 1),
    "languages": (
        lambda docs: identify_languages(docs, train_language_model(docs)),
        lambda row: tuple(row.language) == ("und", 0.0, []),
    ),
    "rules": (
        apply_rules,
        lambda row: (row.kept, row.rejected_by) == (False, "too_short"),
    ),
    "passages": (
        remove_repeated_passages,
        lambda row: (row.n_words, row.removed) == (0, []),
    ),
    "mixing": (
        lambda docs: mix_sources(docs, cycling_weights).documents,
        lambda row: (row.size, row.taken_for) == (0, []),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_result_for_every_edge_case_row(spark, name):
    operator, is_valid_blank_result = OPERATORS[name]
    rows = operator(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(is_valid_blank_result(row) for row in rows if row.doc_id in (1, 2, 3))
    if name != "near_duplicates":
        passthrough = Counter(
            (row.lang, row.source, row.key, row.row, row["a.b"]) for row in rows
        )
        assert passthrough == Counter(
            (*row[2:4], "mine", "mine", "mine") for row in edge_case_rows()
        )
        assert {row.text for row in rows if row.doc_id in (1, 2)} == {None, ""}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name][0](documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "operator", [find_personal_data, drop_template_lines, count_tokens]
)
def test_handles_invalid_utf8(spark, operator):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF2062C3' AS string) AS text")
    assert len(operator(docs).drop("text").collect()) == 1
