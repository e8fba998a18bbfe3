"""Tests for source mixing: token targets, flow optimality and document sampling."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paintflow.llm import queries
from paintflow.llm.flow import STEPS_PER_EPOCH, allocate_tokens
from paintflow.llm.mixing import mix_sources
from paintflow.llm.quotas import with_targets
from tests.builders import make_df, collect_rows
from tests.llm.corpora import collect_by_doc_id

PATTERNS = st.sampled_from(
    [tuple(names) for names in ("a", "b", "c", "ab", "bc", "ac", "abc")]
)


def make_token_counts_df(spark, rows):
    return make_df(spark, "doc_id bigint, source string, tokens bigint", rows)


def capped_shares(total, weights, caps):
    shares = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: caps[source] for source in shares if shares[source] > caps[source]
    }
    uncapped = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped | capped_shares(total - sum(capped.values()), uncapped, caps)
        if capped
        else shares
    )


@pytest.mark.parametrize(
    ("total", "targets"), [(100, [10, 55, 35, 0]), (900, [10, 55, 90, 0])]
)
def test_redistributes_excess_over_cap(spark, total, targets):
    rows = [("a", 5, 10), ("b", 2, 55), ("c", 1, 90), ("d", None, 50)]
    sources = make_df(spark, "source string, weight int, source_size bigint", rows)
    result = with_targets(sources, total, max_epochs=1)
    assert collect_rows(result, "source", "target") == list(zip("abcd", targets))


def test_assigns_weights_to_many_sources_in_code_point_order(spark):
    names = [
        *sorted(f"{prefix}{n}" for prefix in "Za\uff21😀" for n in range(1_000)),
        None,
    ]
    rows = [(n, name, 1 + n * n % 97) for n, name in enumerate(names)]
    mix = mix_sources(
        make_token_counts_df(spark, rows), queries.cycling_weights, size=F.col("tokens")
    )
    weights = {name: (5, 2, 1)[n % 3] for n, name, _ in rows}
    caps = {name: 3 * size for _, name, size in rows}
    expected = capped_shares(sum(caps.values()) / 3, weights, caps)
    assert dict(collect_rows(mix.sources, "source", "target")) == pytest.approx(
        expected, rel=1e-12
    )


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(PATTERNS, st.sampled_from([0, 4, 8]), max_size=3),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 12))),
)
def test_allocation_is_min_cost_max_flow(sizes, quotas):
    def is_feasible(loads):
        """Check Hall's condition: no subset of patterns exceeds the total quota of its sources."""
        for mask in product((False, True), repeat=len(sizes)):
            subset = [
                (p, load)
                for p, load, is_selected in zip(sizes, loads, mask)
                if is_selected
            ]
            if sum(n for _, n in subset) > sum(
                quotas[s] for s in {s for p, _ in subset for s in p}
            ):
                return False
        return True

    def objective(loads):
        pairs = zip(sizes.values(), loads)
        steps = (
            n * STEPS_PER_EPOCH // size for size, load in pairs for n in range(load)
        )
        return sum(loads), -sum(step**2 for step in steps)

    flows = allocate_tokens(sizes, quotas, max_epochs=2)
    assert all(sum(flows[source].values()) <= quotas[source] for source in quotas)
    assert all(
        source in p and n > 0 for source in flows for p, n in flows[source].items()
    )
    actual = objective(
        [sum(flow.get(pattern, 0) for flow in flows.values()) for pattern in sizes]
    )
    candidates = product(*(range(2 * size + 1) for size in sizes.values()))
    assert not any(
        objective(loads) > actual and is_feasible(loads) for loads in candidates
    )


def test_assigns_shared_documents_to_avoid_upsampling(spark):
    docs = make_token_counts_df(
        spark, [(n, ("a", "a", "a,b", "b")[n % 4], 10) for n in range(400)]
    )
    mix = mix_sources(
        docs, {"a": 1, "b": 1}, F.split("source", ","), F.col("tokens"), slot_rows=30
    )
    sample_counts = Counter(
        collect_rows(mix.repeated(), "source", "taken_for", "epoch")
    )
    assert sample_counts == {
        ("a", "a", 0): 200,
        ("a,b", "b", 0): 100,
        ("b", "b", 0): 100,
    }
    source_stats = collect_rows(mix.sources, "source", "source_size", "target")
    assert source_stats == [("a", 3_000, 2_000.0), ("b", 2_000, 2_000.0)]


def test_splits_single_pattern_across_its_sources(spark):
    docs = make_token_counts_df(
        spark, [(n, "b,a,a", 10) for n in range(100)] + [(100, None, 500)]
    )
    mix = mix_sources(
        docs, {"a": 4, "b": 1}, F.split("source", ","), F.col("tokens"), slot_rows=16
    )
    assert Counter(collect_rows(mix.repeated(), "taken_for")) == {
        ("a",): 120,
        ("b",): 30,
    }


def test_skewed_source_meets_target_and_sample_depends_only_on_seed(splitting_spark):
    rng = Random(4)
    sizes = (round(rng.lognormvariate(5, 1)) for _ in range(3_000))
    rows = [(n, "hot" if n % 10 else None, size) for n, size in enumerate(sizes)]
    docs = make_token_counts_df(splitting_spark, rows)

    def count_copies(docs, seed):
        mix = mix_sources(
            docs, {"hot": 1, None: 1}, size=F.col("tokens"), seed=seed, slot_rows=200
        )
        return {
            n: len(sources)
            for n, sources in collect_by_doc_id(mix.documents, "taken_for").items()
        }

    baseline = count_copies(docs, 1)
    assert {baseline[n] for n, source, _ in rows if source is None} == {3}
    assert {baseline[n] for n, source, _ in rows if source} == {0, 1}
    total = sum(size for *_, size in rows)
    assert sum(baseline[n] * size for n, _, size in rows) == pytest.approx(
        total, rel=1e-3
    )
    assert baseline == count_copies(docs.repartition(5), 1) != count_copies(docs, 2)


def test_query_cycles_weights_and_approximates_targets(spark, medium_dir):
    texts = collect_by_doc_id(
        queries.read_corpus_table(spark, medium_dir, "documents"), "text"
    )
    rows = queries.source_mix(spark, medium_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert row.size == len(texts[row.doc_id].encode().split())
        assert row.taken in {copies * row.size for copies in range(4)}
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = capped_shares(
        sizes.total(), weights, {s: 3 * size for s, size in sizes.items()}
    )
    assert {(r.source, r.source_size, r.target) for r in rows} == {
        (source, sizes[source], targets[source]) for source in sizes
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
