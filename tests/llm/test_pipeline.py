"""Integration tests for the five pipeline stages on synthetic bad documents and edge-case rows."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from paintflow.sources.scratch import materialize
from tests.builders import make_df, collect_values
from tests.llm.corpora import (
    make_benchmark_df,
    collect_by_doc_id,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter for {} more stories"
JUNK = range(40, 60)
COPY = 60
NEAR_COPY = 61
LEAK = 62
ONLY_FOOTER = 63


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = [f"{random_text(n, 200)}\n{FOOTER.format(n)}" for n in range(40)]
    texts += [random_text(n, 200).replace(" ", "### ") for n in JUNK]
    texts += [texts[1], f"Preface {texts[2]}", random_text(LEAK, 200), FOOTER.format(0)]
    rows = [(n, text, "en", "abc"[n % 3], len(text)) for n, text in enumerate(texts)]
    labels = [(n, int(n not in JUNK)) for n in range(55)]
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": make_benchmark_df(spark, [(1, random_text(LEAK, 30))]),
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_drops_bad_documents_and_mixes_the_rest(spark, planted_dir, monkeypatch):
    inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: inputs.append(docs) or stage(
            spark, docs, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed = corpus_pipeline.run(spark, planted_dir).collect()

    ids = [set(collect_values(docs, "doc_id")) for docs in inputs]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [set(JUNK), {ONLY_FOOTER}, {COPY, NEAR_COPY}, {LEAK}]
    assert all(docs.dtypes == inputs[0].dtypes for docs in inputs)
    cleaned = collect_by_doc_id(inputs[-1].filter("doc_id > 0"), "text", "n_chars")
    assert cleaned == {
        n: (random_text(n, 200), len(random_text(n, 200))) for n in range(1, 40)
    }
    assert Counter(row.taken_for for row in mixed) == {"a": 25, "b": 10, "c": 5}


def test_detects_near_duplicates_after_boilerplate_removal(spark, planted_dir):
    """Each near-duplicate has one word replaced, inserted or deleted in a few of its lines."""
    rng, texts, original_ids = Random(4), [], []
    for group_id, n_copies in enumerate([1, 2, 4, 6, 11, 11, 30] * 6):
        lines = [
            random_text(1_000 * group_id + n, 40).split()
            for n in range(rng.randint(4, 12))
        ]
        original_ids.append(len(texts))
        for copy_index in range(n_copies + 1):
            edited = [list(line) for line in lines]
            for line in rng.sample(edited, len(lines) // 3 if copy_index else 0):
                pos = rng.randrange(len(line))
                line[pos : pos + rng.randint(0, 1)] = [
                    f"edit{len(texts)}"
                ] * rng.randint(0, 1)
            texts.append("\n".join([*map(" ".join, edited), FOOTER.format(group_id)]))
    docs = documents(spark, texts)
    stripped = materialize(corpus_pipeline.strip_boilerplate(spark, docs, planted_dir))
    deduplicated = collect_by_doc_id(
        corpus_pipeline.keep_one_of_each(spark, stripped, planted_dir), "text"
    )
    assert deduplicated == {
        n: texts[n].rpartition("\n")[0] if n else texts[0] for n in original_ids
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted_dir, name, stage):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result = stage(spark, docs, planted_dir)
    rows = result.collect()
    assert 4 in {row.doc_id for row in rows}
    overwritten_cols = ("size", "taken_for", "epoch") if name == "source_mixing" else ()
    assert result.columns == docs.columns
    assert result.drop(*overwritten_cols).dtypes == docs.drop(*overwritten_cols).dtypes
    for column in docs.columns[5:]:
        assert {row[column] == "mine" for row in rows} == {
            column not in overwritten_cols
        }
    assert stage(spark, docs.limit(0), planted_dir).collect() == []
