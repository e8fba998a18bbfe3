"""Merkle manifest: a single root digest for a corpus and an inclusion proof for each document.

Every row is a leaf. The leaves of a group are ordered by ID and hashed pairwise up to the group's
subroot, and the subroots are hashed the same way up to the root. An unpaired last node is hashed
on its own. Digests are SHA-256 and are concatenated as lowercase hex strings.

A node's rank determines its block and its slot in that block. Each block is reduced by several
tree levels in one pass, so a trillion leaves take four shuffles and no task holds more than one
block at a time.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.functions.lambdas import let, named_struct
from paintflow.llm.bitmap_ranks import with_ranks
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import with_row_numbers
from paintflow.sources.files import Folder
from paintflow.sources.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF_TYPE = "array<struct<left: string, right: string>>"
_NODE_COLUMNS = ("group", "rank", "width")
_HEADER_FILE = "manifest.json"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte count>:<text>``, or as ``-`` if null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return _sha256_concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its proof. Returns null for a null leaf."""
    return F.aggregate(
        proof, leaf, lambda node, step: _sha256_concat(step.left, node, step.right)
    )


@dataclass(frozen=True)
class _Forest:
    """One Merkle tree per group. Tiers are materialized node tables, ``block_levels`` levels apart."""

    tiers: list[DataFrame]
    block_levels: int

    @classmethod
    def over(cls, nodes: DataFrame, block_levels: int) -> "_Forest":
        """Build a forest from ``nodes``, with a ``digest`` per ``rank`` below each ``group``'s ``width``."""
        forest = cls([materialize(nodes)], block_levels)
        max_width = forest.tiers[0].agg(F.max("width")).first()[0] or 0
        while max_width > 2 ** (block_levels * len(forest.tiers)):
            forest.tiers.append(materialize(forest.tops()))
        return forest

    def tops(self) -> DataFrame:
        """Return the block roots of the highest tier. A complete forest has one per group."""
        width = F.shiftright(F.col("width") - 1, self.block_levels) + 1
        return self._blocks(self.tiers[-1].select(*_NODE_COLUMNS, "digest")).select(
            "group",
            F.col("block").alias("rank"),
            width.alias("width"),
            _block_root().alias("digest"),
        )

    def proofs(self, nodes: DataFrame, proofs_df: DataFrame) -> DataFrame:
        """Add a ``proof`` column to ``nodes``, which is the lowest tier plus any extra columns.

        ``proofs_df`` has the ``proof`` of each ``group``'s root. Its other columns are propagated
        to the leaves.
        """
        extra_cols = [
            name for name in proofs_df.columns if name not in ("group", "proof")
        ]
        proofs_df = proofs_df.withColumn("rank", F.lit(0).cast("long"))
        for tier in [*self.tiers[:0:-1], nodes]:
            parents_df = proofs_df.select(
                "group", F.col("rank").alias("block"), "proof", *extra_cols
            )
            blocks_df = self._blocks(tier).join(parents_df, ["group", "block"])
            with_proofs = F.transform(
                "slots", lambda node, slot: node.withField("proof", _proof_path(slot))
            )
            proofs_df = blocks_df.select("group", *extra_cols, F.inline(with_proofs))
        return proofs_df

    def around(self, leaves_df: DataFrame) -> "_Forest":
        """Prune the forest to the blocks on the paths from the given leaves to their roots."""
        tiers, nodes = [], leaves_df
        for tier in self.tiers:
            nodes = nodes.select(
                "group", F.shiftright("rank", self.block_levels).alias("rank")
            )
            tiers.append(self._below(nodes.distinct(), tier))
        return replace(self, tiers=tiers)

    def leaves_apart_from(self, other: "_Forest") -> DataFrame:
        """Return the leaves of blocks that have no identical block at the same position in ``other``."""
        self_df, other_df = (
            f.tiers[1] if len(f.tiers) > 1 else f.tops() for f in (self, other)
        )
        unmatched_df = self_df.join(other_df, ["group", "rank", "digest"], "left_anti")
        return self._below(materialize(unmatched_df), self.tiers[0])

    def _below(self, parents_df: DataFrame, tier: DataFrame) -> DataFrame:
        blocks_df = parents_df.select("group", F.col("rank").alias("block"))
        keyed_df = tier.withColumn("block", F.shiftright("rank", self.block_levels))
        return keyed_df.join(blocks_df, ["group", "block"], "left_semi").select(
            *tier.columns
        )

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Group nodes into blocks, ordered by slot, and compute each block's ``levels`` bottom-up."""
        slot = F.pmod("rank", 2**self.block_levels).cast("int")
        node = F.struct(*nodes.drop("group", "width").columns)
        block = F.shiftright("rank", self.block_levels).alias("block")
        blocks_df = nodes.groupBy("group", block).agg(
            F.max("width").alias("width"),
            F.map_from_entries(F.collect_list(F.struct(slot, node))).alias("slots"),
        )
        ordered_slots = F.transform(
            _index_range(F.size("slots")), lambda i: F.col("slots")[i]
        )

        def append_parent_level(levels: Column, level: Column) -> Column:
            is_below_root = F.call_function("shiftright", F.col("width") - 1, level) > 0
            parents = let(F.element_at(levels, -1), _parent_hashes)
            return F.when(is_below_root, F.array_append(levels, parents)).otherwise(
                levels
            )

        initial_levels = F.array("slots.digest").cast("array<array<string>>")
        levels = F.aggregate(
            _index_range(F.lit(self.block_levels)), initial_levels, append_parent_level
        )
        return blocks_df.withColumn("slots", ordered_slots).withColumn("levels", levels)


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. ``root`` is None if the corpus is empty."""

    root: str | None
    fields: Sequence[str]
    _groups: _Forest
    _crown: _Forest

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a saved manifest. Check its ``root`` against the published one before use."""
        folder = Folder(spark, path)
        header = json.loads(folder.read_text(_HEADER_FILE))

        def load_forest(name: str) -> _Forest:
            tier_paths = (
                f"{folder.path}/{name}/{tier_idx}"
                for tier_idx in range(header["tiers"][name])
            )
            return _Forest(
                [*map(spark.read.parquet, tier_paths)], header["block_levels"]
            )

        return cls(
            header["root"],
            tuple(header["fields"]),
            load_forest("groups"),
            load_forest("crown"),
        )

    def save(self, path: str) -> None:
        """Write the trees to a new directory, storing slightly more than one digest per row.

        Proofs are not stored because they can be derived from the trees. The header is written
        last, so a partially written directory cannot be loaded.
        """
        folder = Folder(self._groups.tiers[0].sparkSession, path)
        forests = {"groups": self._groups, "crown": self._crown}
        for name, forest in forests.items():
            for tier_idx, tier in enumerate(forest.tiers):
                tier.write.parquet(f"{folder.path}/{name}/{tier_idx}")
        header = {
            "root": self.root,
            "fields": list(self.fields),
            "block_levels": self._groups.block_levels,
            "tiers": {name: len(forest.tiers) for name, forest in forests.items()},
        }
        folder.create_text(_HEADER_FILE, json.dumps(header))

    def subroots(self) -> DataFrame:
        """Return each ``group`` with its ``subroot``. Compare these first when two roots differ."""
        return self._crown.tiers[0].select(
            _decode_group_key("name"), F.col("digest").alias("subroot")
        )

    def entries(self) -> DataFrame:
        """Return each row's ``doc_id``, ``group``, ``rank``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof lists the ``left`` and ``right`` sibling at each level from the leaf to the root,
        with an empty string for a missing sibling. Each entry can be verified independently with
        ``compute_root_from_proof``.
        """
        return self._entries(self._groups.tiers[0])

    def prove(self, requested_df: DataFrame) -> DataFrame:
        """Return the ``entries`` for each ``doc_id`` in ``requested_df``, hashing only their paths.

        Null and unknown IDs produce no entry, and repeated IDs are deduplicated.
        """
        ids_df = materialize(
            requested_df.select(F.col("doc_id").cast("long")).distinct()
        )
        leaves_df = materialize(
            lookup_join(self._groups.tiers[0], ids_df, "doc_id", "rank", "left_semi")
        )
        candidates_df = replace(self, _groups=self._groups.around(leaves_df)).entries()
        return lookup_join(
            candidates_df, ids_df, "doc_id", "rank", "left_semi", leaves_df.sample
        )

    def changes_since(self, older: "Manifest") -> DataFrame:
        """Return each ``doc_id`` whose rows differ from an older manifest, without reading any text.

        ``n_added`` and ``n_removed`` count the ID's leaves found only in this manifest or only in
        the older one, including duplicates. ``change`` is added, removed, or changed if both apply.
        Rows with a null ID are counted together. Blocks with equal digests are skipped, so an
        update only scans its own block, while an insert or delete also scans the later blocks of
        its group.
        """
        if tuple(self.fields) != tuple(older.fields):
            raise ValueError("the manifests were built from different fields")
        sides = (self._groups, older._groups, 1), (older._groups, self._groups, -1)
        new_df, old_df = (
            forest.leaves_apart_from(other).select(
                "doc_id", "digest", F.lit(sign).alias("sign")
            )
            for forest, other, sign in sides
        )
        deltas_df = (
            new_df.union(old_df)
            .groupBy("doc_id", "digest")
            .agg(F.sum("sign").alias("gain"))
        )
        delta, zero = F.col("gain"), F.lit(0)
        n_added = F.sum(F.greatest(delta, zero))
        n_removed = F.sum(F.greatest(-delta, zero))
        change_type = (
            F.when(n_removed == 0, "added")
            .when(n_added == 0, "removed")
            .otherwise("changed")
        )
        agg_exprs = (
            change_type.alias("change"),
            n_added.alias("n_added"),
            n_removed.alias("n_removed"),
        )
        return deltas_df.filter(delta != 0).groupBy("doc_id").agg(*agg_exprs)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Audit ``docs`` like ``audit_entries``, adding the proofs last to avoid shuffling them."""
        leaves_df = _with_actual_leaf(
            self._groups.tiers[0], "digest", docs, self.fields
        )
        return _verify_proofs(self._entries(leaves_df, "presented"))

    def _entries(self, leaves_df: DataFrame, *extra_cols: str) -> DataFrame:
        root_proof_df = self._crown.tops().select(
            "group", F.array().cast(_PROOF_TYPE).alias("proof")
        )
        subroots_df = self._crown.proofs(self._crown.tiers[0], root_proof_df)
        group_proofs_df = subroots_df.select("name", "digest", "proof").toDF(
            "group", "subroot", "proof"
        )
        return self._groups.proofs(leaves_df, group_proofs_df).select(
            "doc_id",
            _decode_group_key("group"),
            "rank",
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )


def build_manifest(
    docs: DataFrame,
    group_by: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    block_levels: int = 10,
) -> Manifest:
    """Hash the ``fields`` of every row, then build the per-group trees and the top-level tree.

    Groups are sorted in byte order, nulls first. Null and empty fields produce different leaves.
    Duplicate rows are separate leaves. Within a group, null IDs sort first and rows with the same
    ID are ordered by digest. A group's only leaf is its subroot, and a single subroot is the root.
    Other columns are ignored. ``block_levels`` controls how the work is split and never affects
    the result.
    """
    if block_levels < 1:
        raise ValueError("a block has at least one level")
    leaves_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(
            F.concat(F.lit("+"), F.col(group_by).cast("string")), F.lit("")
        ).alias("group"),
        leaf_digest(fields).alias("digest"),
        F.monotonically_increasing_id().alias("serial"),
    )
    ranked_df = with_ranks(materialize(leaves_df), ["digest", "serial"]).drop("serial")
    group_trees = _Forest.over(ranked_df, block_levels)

    subroots_df = materialize(
        group_trees.tops().select(F.col("group").alias("name"), "digest")
    )
    numbered_df = with_row_numbers(subroots_df, [], ["name"], "rank")
    node_exprs = F.lit(""), F.col("rank") - 1, F.lit(subroots_df.count()).cast("long")
    top_tree = _Forest.over(
        numbered_df.withColumns(dict(zip(_NODE_COLUMNS, node_exprs))), block_levels
    )
    (root,) = top_tree.tops().agg(F.max("digest")).first()
    return Manifest(root, fields, group_trees, top_tree)


def audit_entries(
    entries_df: DataFrame, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify a copy of the corpus against stored entries. Adds ``folded_root`` and ``verified``.

    For each entry, the root is recomputed from its proof and the digest of the ``docs`` row with
    the same ID; the entry is verified if the roots match. If several rows share the ID, the one
    matching the entry's leaf is used, or else the one with the smallest digest. If there is no such
    row, ``folded_root`` is null and the entry is not verified. Added rows have no entry; they are
    detected by comparing with the root of the copy's own manifest.
    """
    joined_df = _with_actual_leaf(entries_df, "leaf", docs, fields)
    return _verify_proofs(joined_df.select(*entries_df.columns, "presented"))


def _with_actual_leaf(
    entries_df: DataFrame, leaf_col: str, docs: DataFrame, fields: Sequence[str]
) -> DataFrame:
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_text")
    actual_df = materialize(docs.select(id_key, leaf_digest(fields).alias(leaf_col)))
    digests_df = actual_df.select(leaf_col, F.lit(True).alias("is_intact")).distinct()
    fallback_df = actual_df.groupBy("id_text").agg(F.min(leaf_col).alias("other"))
    keyed_df = entries_df.select("*", id_key)
    joined_df = lookup_join(keyed_df, digests_df, leaf_col, "rank")
    joined_df = lookup_join(
        joined_df,
        fallback_df,
        "id_text",
        "rank",
        sample=keyed_df.select("id_text").sample,
    )
    actual_leaf = F.when(F.col("is_intact"), F.col(leaf_col)).otherwise(F.col("other"))
    return joined_df.select(*entries_df.columns, actual_leaf.alias("presented"))


def _verify_proofs(entries_df: DataFrame) -> DataFrame:
    roots_df = entries_df.withColumn(
        "folded_root", compute_root_from_proof("presented", "proof")
    ).drop("presented")
    return roots_df.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def _sha256_concat(*cols: Column) -> Column:
    return F.sha2(F.concat(*cols), 256)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _parent_hashes(nodes: Column) -> Column:
    def hash_children(parent_idx: Column) -> Column:
        return _sha256_concat(F.array_join(F.slice(nodes, 2 * parent_idx + 1, 2), ""))

    return F.transform(_index_range(F.shiftright(F.size(nodes) + 1, 1)), hash_children)


def _block_root() -> Column:
    return F.element_at("levels", -1)[0]


def _proof_path(slot: Column) -> Column:
    """Return a slot's sibling path within its block, followed by the block's own proof."""

    def build_step(nodes: Column, level: Column) -> Column:
        node_idx = F.call_function("shiftright", slot, level)
        sibling = F.get(nodes, node_idx.bitwiseXOR(1))
        empty = F.lit("")
        left, right = (
            F.coalesce(F.when(node_idx % 2 == parity, sibling), empty)
            for parity in (1, 0)
        )
        return named_struct(left=left, right=right)

    in_block_path = F.slice(F.transform("levels", build_step), 1, F.size("levels") - 1)
    return F.concat(in_block_path, "proof")


def _decode_group_key(key_col: str) -> Column:
    return F.when(F.col(key_col) != "", F.substr(key_col, F.lit(2))).alias("group")
