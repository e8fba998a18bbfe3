"""Heuristic quality rules, run as a short-circuit cascade of built-in functions.

A document is rejected by the first rule it fails, and later rules are not evaluated for it.
Rule order affects only the cost, never which documents are kept, so it is tuned on a sample.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.lambdas import let, named_struct
from paintflow.llm.columns import (
    WORD_PATTERN,
    count_matches,
    map_windows,
    find_matches,
    phrase_at,
    sanitized_text,
)

# Maps each rule name to its failure condition. A null result counts as passing.
Rules = Mapping[str, Column]


def text_metrics(words: Column | None = None) -> dict[str, Column]:
    """Return expressions for the counts used by the rules. All are 0 for a null or empty text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    Pass ``words`` if they are already available as a column, so the text is tokenized only once.
    """
    text = sanitized_text()
    words = find_matches(text) if words is None else words
    n_dup_lines = let(
        _lines_with_words(),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": let(
            words, lambda tokens: _count_words_in_repeated_ngrams(tokens, 3)
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def base_rules(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return the minimal rule set: at least 50 words, at most half of them in repeated trigrams."""
    return {
        "too_short": metrics["n_words"] < 50,
        "repetitive": 100 * metrics["n_repeat_words"] > 50 * metrics["n_words"],
    }


def standard_rules(metrics: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Return the base rules plus heuristics for space-delimited prose.

    Most follow Rae et al., "Gopher" (2021). Pass ``metrics`` if the ``text_metrics`` are already
    available as columns.
    """
    metrics = metrics or text_metrics()
    text = sanitized_text()
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    return base_rules(metrics) | {
        "odd_word_length": ~F.try_divide(word_chars, n_words).between(2, 12),
        "many_symbols": 10 * metrics["n_symbols"] > n_words,
        "duplicate_lines": 10 * metrics["n_dup_lines"]
        > 3 * F.size(_lines_with_words()),
        "mostly_capitals": 2 * count_matches(text, r"\p{Lu}") > word_chars,
        "few_letters": 2 * count_matches(text, r"[^\p{L}\p{M}\s]") > word_chars,
        "mostly_bullets": _matching_line_ratio(r"^\s*[-*•‣◦]\s") > 0.9,
        "trailing_ellipses": _matching_line_ratio(r"(\.\.\.|…)\s*$") > 0.3,
    }


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: time spent per rule, and row counts per combination of failed rules."""

    nanoseconds: dict[str, int]
    failures: dict[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Greedily order rules by rejections per unit cost among rows that pass earlier rules."""
        order, passing = [], dict(self.failures)

        def priority(name: str) -> tuple[float, int]:
            n_rejected = sum(
                n_rows for failed, n_rows in passing.items() if name in failed
            )
            return n_rejected / max(self.nanoseconds[name], 1), -self.nanoseconds[name]

        while remaining := [name for name in self.nanoseconds if name not in order]:
            order.append(max(remaining, key=priority))
            passing = {
                failed: n_rows
                for failed, n_rows in passing.items()
                if order[-1] not in failed
            }
        return order


def profile_rules(
    docs: DataFrame, rules: Rules, sample_rows: int = 1_000
) -> RuleProfile:
    """Evaluate every rule on about ``sample_rows`` rows in one job, timing it on the executors."""
    # Unlike a random sample, a filter is pushed down below expensive columns of ``docs``.
    stride = max(docs.count() // sample_rows, 1)
    sample = docs.filter(F.xxhash64("doc_id", "text") % stride == 0)
    trials = sample.select(F.array(*map(_timed_rule, rules.values())).alias("trials"))
    total_times = F.array(
        *(F.sum(F.col("trials")[i].nanoseconds) for i in range(len(rules)))
    )
    outcomes = (
        trials.groupBy(F.col("trials.failed")).agg(F.count("*"), total_times).collect()
    )
    return RuleProfile(
        {
            name: sum(elapsed[i] for _, _, elapsed in outcomes)
            for i, name in enumerate(rules)
        },
        {
            frozenset(n for n, f in zip(rules, failed) if f): n_rows
            for failed, n_rows, _ in outcomes
        },
    )


def apply_rules(
    docs: DataFrame, rules: Rules | None = None, sample_rows: int = 1_000
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the cascade that a document fails.

    ``rules`` defaults to ``standard_rules``, which reject null and empty texts as too short. Rows
    are evaluated independently. If a row fails several rules, ``rejected_by`` depends on the
    profiled order and may differ between runs; ``kept`` is deterministic.
    """
    rules = standard_rules() if rules is None else rules
    order = profile_rules(docs, rules, sample_rows).best_order() if rules else []
    first_failure = F.coalesce(
        *(F.when(rules[n], n) for n in order), F.lit(None).cast("string")
    )
    evaluated = docs.withColumn("rejected_by", first_failure)
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def _timed_rule(fails: Column) -> Column:
    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def evaluate(start: Column) -> Column:
        return named_struct(
            failed=F.coalesce(fails, F.lit(False)), nanoseconds=nano_time() - start
        )

    return let(nano_time(), evaluate)


def _lines_with_words() -> Column:
    return F.filter(
        F.split(sanitized_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def _matching_line_ratio(pattern: str) -> Column:
    def compute_ratio(lines: Column) -> Column:
        matching = F.filter(lines, lambda line: line.rlike(pattern))
        return F.try_divide(F.size(matching), F.size(lines))

    return let(_lines_with_words(), compute_ratio)


def _count_words_in_repeated_ngrams(words: Column, width: int) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them as text.

    Each n-gram is packed into a long, with its hash in the upper 32 bits and its position in the
    lower 32 bits.
    """

    def pack_ngram(pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*(F.get(words, pos + n) for n in range(width))), 32)
            + pos
        )

    def unpack_ngram(packed: Column) -> Column:
        return phrase_at(words, packed.bitwiseAND(2**32 - 1).cast("int"), width)

    candidates = _filter_to_duplicates(
        map_windows(words, width, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeats = _filter_to_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.phrase
    )
    positions = F.transform(
        repeats, lambda ngram: F.sequence(ngram.at, ngram.at + width - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once.

    The items' natural sort order must follow ``key``. Sorting keeps this efficient for long texts.
    """

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_sorted)
