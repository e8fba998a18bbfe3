"""Test boilerplate line removal against a pure-Python reference. All log lines are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest

from paintflow.llm import queries, shards
from paintflow.llm.line_templates import drop_template_lines
from tests.builders import collect_rows
from tests.llm.corpora import collect_by_doc_id, documents, random_text


def reference_remove_templates(texts, min_documents, keep_first):
    lines = [
        (doc_id, line) for doc_id, text in texts.items() for line in text.split("\n")
    ]

    def extract_fields(line):
        tokens = [
            token.decode() for token in re.sub("[0-9]+", "0", line).encode().split()
        ]
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    def count_letters(field):
        return len(re.findall("[A-Za-z\x80-\U0010ffff]", field[-1]))

    def extract_template(line):
        counts = {field: len(doc_ids_by_field[field]) for field in extract_fields(line)}
        counts = {
            field: count * (count >= min_documents) for field, count in counts.items()
        }
        min_coverage = max(
            sum(count_letters(field) + field[-1].count("0") for field in counts) / 2, 1
        )
        coverage = {
            n: sum(count_letters(f) for f in counts if counts[f] >= n)
            for n in counts.values()
        }
        if support := max(
            (n for n in coverage if coverage[n] >= min_coverage), default=0
        ):
            return tuple(field for field in counts if 2 * counts[field] > support)
        return tuple(line.encode().split())

    doc_ids_by_field = defaultdict(set)
    doc_ids_by_template = defaultdict(set)
    for doc_id, line in lines:
        for field in extract_fields(line):
            doc_ids_by_field[field].add(doc_id)
    templates = {line: extract_template(line) for _, line in lines}
    for doc_id, line in lines:
        doc_ids_by_template[templates[line]].add(doc_id)

    def should_drop(doc_id, line):
        doc_ids = doc_ids_by_template[templates[line]] if templates[line] else ()
        return len(doc_ids) >= min_documents and (
            not keep_first or min(doc_ids) < doc_id
        )

    return {
        doc_id: "\n".join(
            line for line in text.split("\n") if not should_drop(doc_id, line)
        )
        for doc_id, text in texts.items()
    }


def test_variable_fields_are_replaced_with_wildcards(spark):
    visits = zip(
        ["ada", "bo", "cy", "di", "ed"], ["north", "south", "east", "west", "main"]
    )
    texts = [
        f"Session opened for {user} at {n}:15 through {door}\n\n{random_text(n, 20)}"
        for n, (user, door) in enumerate(visits)
    ]
    actual = collect_by_doc_id(
        drop_template_lines(documents(spark, texts)), "text", "n_lines", "dropped_lines"
    )
    dropped_lines = [(0, "Session opened for <*> at <*>:<*> through <*>")]
    cleaned_docs = {
        n: (f"\n{random_text(n, 20)}", 3, dropped_lines) for n in range(1, 5)
    }
    assert actual == {0: (texts[0], 3, []), **cleaned_docs}


def test_drops_footer_with_three_variable_words(spark):
    names = "ada bo cy di ed flo".split()
    footers = [
        f"This page by {n} in {n}ville was filed under {n}ism today" for n in names
    ]
    texts = [f"{name} wrote this\n{footer}" for name, footer in zip(names, footers)]
    result_df = drop_template_lines(documents(spark, texts))
    dropped_lines = [(1, "This page by <*> in <*> was filed under <*> today")]
    assert collect_by_doc_id(
        result_df.filter("doc_id > 0"), "text", "dropped_lines"
    ) == {
        doc_id: (f"{name} wrote this", dropped_lines)
        for doc_id, name in enumerate(names[1:], start=1)
    }


def test_keeps_lines_with_mostly_unique_content(spark):
    sentences = [
        "他买了3本书",
        "今天气温是21度",
        "火车在9点离开车站",
        "这座桥长400米",
        "她养了2只猫",
        "会议共有15人参加",
    ]
    texts = [
        f"{sentence} 完\n- 注 {sentence} 完\n| {n} | {n * n} |\nSee also {random_text(n, 9)}\n第{n}页"
        for n, sentence in enumerate(sentences)
    ]
    without_page_numbers = [texts[0], *(text.rpartition("\n")[0] for text in texts[1:])]
    actual = collect_by_doc_id(drop_template_lines(documents(spark, texts)), "text")
    assert actual == dict(enumerate(without_page_numbers))


def test_keep_copies_preserves_near_duplicate_body_but_drops_footer(spark):
    footer = "Thank you for reading"
    body = "\n".join(random_text(n, 30) for n in range(6))
    near_duplicates = (f"{body}\n{random_text(n, 3)} end" for n in range(7))
    texts = [f"{text}\n{footer}" for text in (random_text(100, 99), *near_duplicates)]
    actual = collect_by_doc_id(
        drop_template_lines(documents(spark, texts), keep_copies=True), "text"
    )
    assert actual == dict(
        enumerate([texts[0], *(text.rpartition("\n")[0] for text in texts[1:])])
    )


def test_template_frequency_counts_distinct_documents(spark):
    rows = [(1, "Read more\n" * 9), *[(2, "Read more")] * 9, (None, "Read more")]
    rows += [(10 + n, f"{n} {2 * n} {3 * n}\n ") for n in range(9)]
    docs = documents(spark, rows)
    result_df = drop_template_lines(docs, min_documents=3)
    assert collect_rows(result_df, "doc_id", "text") == collect_rows(
        docs, "doc_id", "text"
    )


@pytest.mark.parametrize(
    ("keep_first", "fan_out"), [(True, 1_024), (False, 1_024), (True, 4)]
)
def test_drop_template_lines_matches_reference(spark, monkeypatch, keep_first, fan_out):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    rng = Random(3)

    def make_line():
        return " ".join(
            rng.choices(["a", "b", "ccc", "é", "7", "x/31"], k=rng.randrange(12))
        )

    texts = {n: "\n".join(make_line() for _ in range(12)) for n in range(300)}
    result_df = drop_template_lines(
        documents(spark, list(texts.items())), 3, keep_first
    )
    assert collect_by_doc_id(result_df, "text") == reference_remove_templates(
        texts, 3, keep_first
    )


def test_query_matches_reference(spark, small_dir):
    texts = collect_by_doc_id(
        queries.read_corpus_table(spark, small_dir, "documents"), "text"
    )
    actual = collect_by_doc_id(queries.line_templates(spark, small_dir), "text")
    assert texts != actual == reference_remove_templates(texts, 5, keep_first=True)
