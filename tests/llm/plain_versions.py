"""Naive reference implementations of Merkle trees and periodic run detection, used to verify the operators."""

import hashlib
from collections import defaultdict

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row) -> str:
    values = (row[field] for field in FIELDS)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for i, proof in enumerate(proofs):
            group_idx, offset = divmod(i // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def build_reference_manifest(rows, fanout: int = 3) -> list[tuple]:
    """Return each row's ID, source, position, leaf hash, subroot, root and proof, in leaf order."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], hash_leaf(row))
    ):
        rows_by_source[row["source"]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in rows_by_source[source]], fanout)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (
            row["doc_id"],
            source,
            position,
            hash_leaf(row),
            subroot,
            root,
            leaf_proofs[position] + subroot_proof,
        )
        for source, (subroot, leaf_proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs, strict=True
        )
        for position, row in enumerate(rows_by_source[source])
    ]


def compute_root_from_proof(node: str, proof) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256(left_siblings, node, right_siblings)
    return node


def find_reference_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run by extending each pair of equal words to a maximal match."""
    positions_by_word, periods = defaultdict(list), {}
    for position, word in enumerate(words):
        for start in positions_by_word[word]:
            if start == 0 or words[start - 1] != words[position - 1]:
                period, stop = position - start, position
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                if stop - start >= max(min_words, 2 * period):
                    periods.setdefault((start, stop - start), period)
        positions_by_word[word].append(position)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], runs) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
