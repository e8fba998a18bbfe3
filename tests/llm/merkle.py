"""Reference Merkle manifest implementation: sort the rows, then hash level by level."""

from hashlib import sha256
from itertools import groupby


def sha256_hex(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = (*row, None, None, None)[:5]
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def compute_root_from_proof(node_hash, proof):
    for left, right in proof:
        node_hash = sha256_hex(left, node_hash, right)
    return node_hash


def build_merkle_tree(nodes):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        pairs = [nodes[start : start + 2] for start in range(0, len(nodes), 2)]
        for leaf_index, proof in enumerate(proofs):
            pair_index, offset = divmod(leaf_index >> level, 2)
            proof.append(
                (
                    "".join(pairs[pair_index][:offset]),
                    "".join(pairs[pair_index][offset + 1 :]),
                )
            )
        nodes, level = [sha256_hex(*pair) for pair in pairs], level + 1
    return nodes[0], proofs


def build_manifest_entries(rows):
    """Return a (row, rank, leaf, subroot, root, proof) tuple for each document row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
        )

    sorted_rows = sorted(rows, key=lambda row: (*sort_key(row), leaf_of(row)))
    groups = [list(group) for _, group in groupby(sorted_rows, lambda row: row[2])]
    trees = [build_merkle_tree([*map(leaf_of, group)]) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, rank, leaf_of(row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for rank, (row, proof) in enumerate(zip(group, proofs))
    ]
