"""Test winnowing-based contamination detection against a brute-force window search."""

from random import Random

import duckdb
import pytest

from paintflow.llm import queries
from paintflow.llm.contamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from paintflow.llm.sql import load_statement
from tests.builders import collect_rows
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_benchmark_df,
    collect_by_doc_id,
    documents,
    random_text,
)


def reference_contamination(folder):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(load_statement("contamination")).to_arrow_table()


def test_query_matches_brute_force_search(spark, medium_dir):
    assert_same_rows(
        queries.contamination(spark, medium_dir), reference_contamination(medium_dir)
    )


def test_no_false_negatives_with_short_items_and_repeated_ngrams(
    splitting_spark, tmp_path
):
    rng = Random(5)

    def make_text(word_count):
        return " ".join(rng.choices(["a", "B,", "é"], [6, 3, 1], k=word_count))

    docs = [make_text(rng.randrange(120)) for _ in range(80)] + [
        "a " * 60,
        "a b " * 30,
        None,
    ]
    items = [make_text(count) for count in (3, 5, 7, 8, 9, 12, 13, 14, 30, 60)] + [
        "a " * 13,
        "É",
        "...",
    ]
    tables = documents(splitting_spark, docs), make_benchmark_df(
        splitting_spark, list(enumerate(items))
    )
    for name, df in zip(("documents", "benchmark"), tables):
        duckdb.from_arrow(df.toArrow()).write_parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        queries.contamination(splitting_spark, str(tmp_path)),
        reference_contamination(tmp_path),
    )


def test_match_requires_13_words_and_contamination_requires_5_percent(spark):
    passage = [f"q{n}" for n in range(20)]
    benchmark_df = make_benchmark_df(
        spark, [(10, " ".join(passage)), (9, "-".join(passage[:13]).upper())]
    )
    excerpt = " ".join(passage[:13])
    texts = [
        f"{random_text(0, 247)} {excerpt}",
        f"{excerpt} {random_text(1, 248)}",
        " ".join(passage[:12]),
    ]
    result_df = find_contamination(documents(spark, texts), benchmark_df)
    assert collect_by_doc_id(result_df, "hit_words", "item_ids", "contaminated") == {
        0: (list(range(247, 260)), ["10", "9"], True),
        1: (list(range(13)), ["10", "9"], False),
        2: ([], [], False),
    }


def test_matching_is_case_insensitive_for_ascii_only(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "Été Long"), (2, "ΟΔΟΣ Α")])
    texts = ["Été LONG", "été long", "ΟΔΟΣ.Α", "οδος α"]
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, columns=["doc_id"]
    )
    assert result_df.columns == [
        "doc_id",
        "n_words",
        "hit_words",
        "item_ids",
        "contaminated",
    ]
    assert collect_by_doc_id(result_df, "item_ids") == {
        0: ["1"],
        1: [],
        2: ["2"],
        3: [],
    }


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    leaked_text = random_text(0, 30)
    clean_text = random_text(1, 30)
    docs = documents(
        spark,
        [
            (1, leaked_text),
            (1, clean_text),
            (1, clean_text),
            (None, leaked_text),
            (None, clean_text),
        ],
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(None, leaked_text)]))
    assert collect_rows(clean_df) == collect_rows(docs.filter(docs.text == clean_text))
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 5


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_finds_window_at_any_offset_in_long_text(splitting_spark, max_broadcast):
    excerpt = " ".join(f"q{n}" for n in range(13))
    offsets = range(980, 1_005)
    docs = documents(
        splitting_spark,
        [(pos, f"{random_text(pos, pos)} {excerpt} end") for pos in offsets],
    )
    benchmark_df = make_benchmark_df(splitting_spark, [(1, excerpt)])
    result_df = find_contamination(
        docs, benchmark_df, WinnowingConfig(max_broadcast=max_broadcast)
    )
    assert collect_by_doc_id(result_df, "hit_words") == {
        pos: list(range(pos, pos + 13)) for pos in offsets
    }
