"""Test the manifest against a sort-based reference and deliberately corrupted copies."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.errors import AnalysisException

from paintflow.llm.manifest import Manifest, audit_entries, build_manifest
from tests.builders import collect_rows
from tests.compare import physical_plan
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.merkle import (
    sha256_hex,
    build_manifest_entries,
    compute_root_from_proof,
    leaf_of,
)

RELEASE_ROWS = [(n, f"text {n}", ("en", "en", "de", None)[n % 4]) for n in range(60)]
RELEASE_ROWS += [(None, "no id", "zh"), (70, "twice", "zh"), (70, "twice", "zh")]


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("release"))
    manifest = build_manifest(documents(spark, RELEASE_ROWS), block_levels=2)
    manifest.save(path)
    with pytest.raises(AnalysisException, match="already exists"):
        manifest.save(path)
    return path


def assert_entries(entries_df, rows, doc_ids=None):
    actual = Counter(
        (*row[:6], tuple(map(tuple, row.proof))) for row in entries_df.collect()
    )
    expected = ((row[0], row[2], *rest) for row, *rest in build_manifest_entries(rows))
    assert actual == Counter(
        entry for entry in expected if doc_ids is None or entry[0] in doc_ids
    )


def test_roots_match_hand_computed_example(spark):
    rows = [(9, "é", "en"), (2, "", "en"), (5, None, "en"), (1, "x", None)]
    leaf_2, leaf_5, leaf_9 = (
        sha256_hex(f"1:{n}-2:en-{t}") for n, t in ((2, "0:"), (5, "-"), (9, "2:é"))
    )
    subroots = [
        (None, sha256_hex("1:1---1:x")),
        ("en", sha256_hex(sha256_hex(leaf_2, leaf_5), sha256_hex(leaf_9))),
    ]
    manifest = build_manifest(documents(spark, rows))
    assert collect_rows(manifest.subroots()) == subroots
    assert manifest.root == sha256_hex(*(subroot for _, subroot in subroots))


@pytest.mark.parametrize("block_levels", [3, 10])
def test_dense_and_sparse_ids_match_reference_across_group_sizes(
    splitting_spark, block_levels
):
    rng = Random(block_levels)
    ids = [
        *range(-70, 70),
        *range(4_000, 4_200),
        *rng.sample(range(5_000, 30_000), 200),
    ]
    ids += [-(2**63), 2**63 - 1, *(rng.getrandbits(63) for _ in range(40))]
    rng.shuffle(ids)
    group_keys = [None, "", "B", "a", "é", "￿", "😀", "ab", "a b", "z"]
    langs = [
        key
        for key, size in zip(group_keys, (1, 2, 3, 7, 8, 9, 64, 65, 1, 5))
        for _ in range(size)
    ]
    rows = [(n, f"text {n}", lang) for n, lang in zip(ids, langs + ["hot"] * len(ids))]
    docs = documents(splitting_spark, rows)
    assert_entries(build_manifest(docs, block_levels=block_levels).entries(), rows)


def test_edge_case_rows_are_all_included_and_verified(splitting_spark):
    rows = [
        *edge_case_rows(),
        *edge_case_rows()[:2],
        (0, "zero", "en"),
        (70, "next word", "en"),
    ]
    docs = with_conflicting_columns(documents(splitting_spark, rows))
    audit_df = build_manifest(docs).audit(docs)
    assert_entries(audit_df.filter("verified"), rows)


def test_root_is_none_when_empty_and_equals_leaf_for_single_row(spark):
    empty_manifest = build_manifest(documents(spark, []))
    row = (1, "alone", "en")
    assert (
        empty_manifest.root,
        empty_manifest.audit(documents(spark, [row])).collect(),
    ) == (None, [])
    (entry,) = build_manifest(documents(spark, [row])).entries().collect()
    assert (entry.subroot, entry.root, entry.proof) == (leaf_of(row), leaf_of(row), [])


def test_audit_detects_modified_and_missing_rows(spark, tmp_path):
    rows = [(n, f"text {n}", "de" if n % 3 else "en") for n in range(20)]
    tampered_row = (4, "forged", "de")
    corrupted_df = documents(
        spark, [tampered_row, *(row for row in rows if row[0] not in (4, 11))]
    )
    manifest = build_manifest(documents(spark, rows))
    manifest.entries().write.parquet(str(tmp_path / "entries"))

    (proof,) = (entry[-1] for entry in build_manifest_entries(rows) if entry[0][0] == 4)
    expected = dict.fromkeys(range(20), (manifest.root, True))
    expected |= {
        4: (compute_root_from_proof(leaf_of(tampered_row), proof), False),
        11: (None, False),
    }
    stored_audit_df = audit_entries(
        spark.read.parquet(str(tmp_path / "entries")), corrupted_df
    )
    for audit_df in (stored_audit_df, manifest.audit(corrupted_df)):
        assert collect_by_doc_id(audit_df, "folded_root", "verified") == expected
        assert "Python" not in physical_plan(audit_df)


def test_save_load_round_trip_preserves_entries(spark, released):
    assert_entries(Manifest.load(spark, released).entries(), RELEASE_ROWS)


def test_proofs_for_subset_match_full_manifest(splitting_spark, released):
    requested_df = documents(
        splitting_spark, [(n, "") for n in (0, 33, 33, 59, 70, 999, None)]
    )
    proofs_df = Manifest.load(splitting_spark, released).prove(
        with_conflicting_columns(requested_df)
    )
    assert_entries(proofs_df, RELEASE_ROWS, {0, 33, 59, 70})


@pytest.mark.parametrize("block_levels", [2, 10])
def test_diff_reports_added_changed_and_removed_rows(spark, released, block_levels):
    unchanged_rows = [
        row for row in RELEASE_ROWS[:-1] if row[0] not in (None, 5, 6, 40)
    ]
    rows = [
        *unchanged_rows,
        (5, "edited", "en"),
        (6, "text 6", "fr"),
        (-1, "new", None),
    ]
    new_manifest = build_manifest(documents(spark, rows), block_levels=block_levels)
    changes_df = new_manifest.changes_since(Manifest.load(spark, released))
    assert collect_by_doc_id(changes_df, "change", "n_added", "n_removed") == {
        None: ("removed", 0, 1),
        -1: ("added", 1, 0),
        5: ("changed", 1, 1),
        6: ("changed", 1, 1),
        40: ("removed", 0, 1),
        70: ("removed", 0, 1),
    }


def test_diff_handles_identical_empty_and_incompatible_manifests(
    spark, released, tmp_path
):
    manifest = Manifest.load(spark, released)
    assert manifest._groups.leaves_apart_from(manifest._groups).isEmpty()
    build_manifest(documents(spark, [])).save(str(tmp_path))
    empty_manifest = Manifest.load(spark, str(tmp_path))
    assert collect_by_doc_id(
        empty_manifest.changes_since(manifest), "n_removed"
    ) == Counter(r[0] for r in RELEASE_ROWS)
    with pytest.raises(ValueError, match="different fields"):
        manifest.changes_since(replace(manifest, fields=["text"]))
