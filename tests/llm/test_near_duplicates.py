"""Tests for MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paintflow.llm import near_duplicates, queries
from paintflow.llm.minhash import MinHash
from paintflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from paintflow.llm.prefix_filter import build_prefix_buckets
from tests.builders import collect_rows
from tests.llm.corpora import collect_by_doc_id, documents, random_text, random_words


def brute_force_groups(texts: dict, shingle_size: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {
        n: (len(shingles[n]), min(group), n == min(group))
        for n, group in groups.items()
    }


def collect_groups(result):
    return collect_by_doc_id(result, "n_shingles", "component_id", "kept")


def generate_near_duplicates(rng: Random, count: int) -> list[str]:
    """Generate texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    variants = [random_words(rng, 90)]
    while len(variants) < count:
        variant = list(rng.choice(variants))
        for word in random_words(rng, rng.choice([0, 1, 1, 2, 2, 3])):
            variant[rng.randrange(len(variant))] = word
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize("block_size", [4, 256])
def test_groups_match_brute_force(splitting_spark, block_size):
    rng = Random(block_size)
    texts = [
        text
        for count in (120, 20, 5, 2)
        for text in generate_near_duplicates(rng, count)
    ]
    texts += [f"{random_text(0, 70)} {random_text(n, n % 25)}" for n in range(1, 50)]
    rng.shuffle(texts)
    result = group_near_duplicates(
        documents(splitting_spark, texts), block_size=block_size
    )
    assert collect_groups(result) == brute_force_groups(dict(enumerate(texts)), 5)


def test_handles_threshold_short_texts_and_letter_case(spark):
    texts = [
        "a b c d e f g h",
        "A b\nc d e f G",
        "a b c d e f",
        "x y",
        "X  Y",
        "É",
        "é",
    ]
    texts += ["", "", None]
    result = group_near_duplicates(documents(spark, texts), MinHash(shingle_words=4))
    components = collect_by_doc_id(result, "component_id")
    assert [components[n] for n in range(len(texts))] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9]


def test_keeps_one_row_per_group(spark):
    first = random_text(1, 100)
    second = random_text(2, 100)
    rows = [(7, first), *[(3, first + " end")] * 2, (None, first), (5, second), (6, "")]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert sorted(collect_rows(deduplicated, "doc_id"), key=str) == [
        (3,),
        (5,),
        (6,),
        (None,),
    ]


def test_other_columns_break_ties_on_id_and_text(spark):
    rows = [(1, "same", lang) for lang in ("fr", "de", "en")]
    rows += [(1, "other", "zh"), (None, "x"), (None, "x")]
    actual = collect_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text", "lang"
    )
    assert actual == [(None, "x", None), (1, "other", "zh"), (1, "same", "de")]


def test_similar_pairs_share_prefix_bucket_with_one_side_indexed(splitting_spark):
    minhash, rng = MinHash(), Random(5)
    texts = [
        text[rng.randrange(60) :].encode()
        for text in generate_near_duplicates(rng, 150)
    ]
    shingle_sets = minhash.shingle_sets(texts)
    rows = [(n, n, 1, shingles.tobytes()) for n, shingles in enumerate(shingle_sets)]
    schema = "doc_id long, component long, weight long, shingles binary"
    shingles_df = splitting_spark.createDataFrame(rows, schema)
    buckets = [set() for _ in shingle_sets]
    indexed = [set() for _ in shingle_sets]
    for row in build_prefix_buckets(shingles_df, minhash.ratio).collect():
        buckets[row.doc_id].add(row.bucket)
        indexed[row.doc_id].update([row.bucket] * row.is_indexed)
    pairs = combinations(range(150), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if minhash._are_linked(shingle_sets[a], shingle_sets[b])
    ]
    assert len(similar_pairs) > 100
    assert all(
        buckets[a] & indexed[b] or indexed[a] & buckets[b] for a, b in similar_pairs
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    """All pages have a pairwise similarity of 0.75, and every 100th has a true near-duplicate."""
    count, template = 20_000, random_text(0, 64)
    texts = [
        f"{template} {' '.join(f'p{page}w{n}' for n in range(10))}"
        for page in range(count)
    ]
    texts += [f"{text} more" for text in texts[::100]]
    tile_dfs = []
    original_bucket_tiles = near_duplicates._bucket_tiles

    def spy_bucket_tiles(*args):
        tile_dfs.append(original_bucket_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_bucket_tiles", spy_bucket_tiles)
    duplicates = group_near_duplicates(documents(spark, texts)).filter("NOT kept")
    assert collect_by_doc_id(duplicates, "component_id") == {
        count + n: 100 * n for n in range(count // 100)
    }
    pairs = (F.count_if("probes") * F.count("*")).alias("pairs")
    (n_comparisons,) = (
        tile_dfs[0]
        .groupBy("tile", "low", "high")
        .agg(pairs)
        .agg(F.sum("pairs"))
        .first()
    )
    assert n_comparisons < 256 * count


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=400)
    shared = " ".join(map(str, range(2_400)))
    suffixes = (" ".join(f"{prefix}{n}" for n in range(300)) for prefix in "ab")
    shingle_sets = minhash.shingle_sets(
        [f"{shared} {suffix}".encode() for suffix in suffixes]
    )
    left, right = map(minhash.signature, shingle_sets)
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.03)


def test_query_matches_brute_force(spark, small_dir):
    texts = collect_by_doc_id(
        queries.read_corpus_table(spark, small_dir, "documents"), "text"
    )
    assert collect_groups(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_groups(texts, 4)
