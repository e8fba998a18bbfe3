"""Tests for text metrics against a Python reference, rule ordering and short-circuiting."""

from collections import Counter
from random import Random

import regex
from pyspark.sql import functions as F

from paintflow.llm import queries
from paintflow.llm.quality_rules import (
    RuleProfile,
    apply_rules,
    profile_rules,
    standard_rules,
    text_metrics,
)
from tests.compare import physical_plan
from tests.llm.corpora import collect_by_doc_id, documents, random_text


def counted(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def passes_every_rule(text):
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeat_words = counted(text)
    lines = [line for line in text.split("\n") if line.encode().split()]

    def matching_line_ratio(pattern):
        return sum(
            bool(regex.search(pattern, line, regex.ASCII)) for line in lines
        ) / len(lines)

    return (
        n_words >= 50
        and 2 * n_repeat_words <= n_words
        and 2 <= n_chars / n_words <= 12
        and n_symbols <= n_words / 10
        and 10 * n_duplicate_lines <= 3 * len(lines)
        and len(regex.findall(r"\p{Lu}", text)) <= n_chars / 2
        and len(regex.findall(r"[^\p{L}\p{M} \t-\r]", text)) <= n_chars / 2
        and matching_line_ratio(r"^\s*[-*•‣◦]\s") <= 0.9
        and matching_line_ratio(r"(\.\.\.|…)\s*$") <= 0.3
    )


def test_metrics_match_python_reference(spark):
    rng = Random(2)
    fragments = ["a ", "a ", "b ", "\n", "\r\n", "\t", "é😀", "#|", " ", "\x0b", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    metrics_df = documents(spark, texts).withColumns(text_metrics())
    assert collect_by_doc_id(metrics_df, *text_metrics()) == dict(
        enumerate(map(counted, texts))
    )


def test_each_standard_rule_rejects_its_violation(spark):
    lines = [random_text(n, 12) for n in range(10)]
    valid_text = "\n".join(lines)
    texts = {
        None: valid_text,
        "too_short": random_text(0, 49),
        "repetitive": f"{random_text(0, 40)} {random_text(0, 40)}",
        "odd_word_length": valid_text.replace(" ", "supercalifragilistic "),
        "many_symbols": valid_text.replace(" ", "# "),
        "duplicate_lines": "\nHome\n".join(lines),
        "mostly_capitals": valid_text.upper(),
        "few_letters": " ".join(map(str, range(1_000, 1_100))),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_ellipses": "...\n".join(lines),
    }
    assert set(texts) == {None, *standard_rules()}
    actual = collect_by_doc_id(
        apply_rules(documents(spark, [*texts.values()])), "rejected_by", "kept"
    )
    assert actual == {n: (rule, rule is None) for n, rule in enumerate(texts)}


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"dear": 900, "twin": 11, "cheap": 10, "rare": 10, "idle": 1}
    failures = {("cheap", "twin", "dear"): 50, ("dear",): 30, ("rare",): 2, (): 100}
    profile = RuleProfile(
        costs, {frozenset(names): n_rows for names, n_rows in failures.items()}
    )
    assert profile.best_order() == ["cheap", "rare", "dear", "idle", "twin"]


def test_profile_measures_cost_and_selectivity(spark):
    docs = documents(spark, [random_text(n, 2_000) for n in range(60)])
    is_even = F.col("doc_id") % 2 == 0
    rules = {
        "dear": (text_metrics()["n_repeat_words"] >= 0) & is_even,
        "cheap": is_even,
    }
    profile = profile_rules(docs, rules)
    assert profile.failures == {frozenset(): 30, frozenset(rules): 30}
    assert profile.best_order() == ["cheap", "dear"]


def test_short_circuits_after_first_rejection(spark, monkeypatch):
    profile = RuleProfile({"trap": 1, "short": 1}, {frozenset({"short"}): 1})
    monkeypatch.setattr("paintflow.llm.quality_rules.profile_rules", lambda *_: profile)
    is_short = F.length("text") < 3
    raise_if_short = F.when(is_short, F.raise_error("reached").cast("boolean"))
    result = apply_rules(
        documents(spark, ["a", "long"]), {"trap": raise_if_short, "short": is_short}
    )
    assert collect_by_doc_id(result, "rejected_by") == {0: "short", 1: None}


def test_query_matches_reference_metrics_and_labels(spark, medium_dir):
    texts = collect_by_doc_id(
        queries.read_corpus_table(spark, medium_dir, "documents"), "text"
    )
    labels = collect_by_doc_id(
        queries.read_corpus_table(spark, medium_dir, "labels"), "quality"
    )
    result = queries.quality_rules(spark, medium_dir)
    label_matches = []
    assert "Python" not in physical_plan(result)
    for row in result.collect():
        assert row[1:6] == counted(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        assert row.kept == passes_every_rule(texts[row.doc_id])
        if row.doc_id in labels and not row.base_failed:
            label_matches.append(row.kept == labels[row.doc_id])
    assert sum(label_matches) >= 0.98 * len(label_matches)
