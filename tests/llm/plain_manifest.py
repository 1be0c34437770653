"""Pure-Python reference implementation of the Merkle manifest. It shares no code with the library."""

import hashlib
from collections.abc import Callable
from itertools import groupby


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's inclusion proof, as (left, right) sibling digests per level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = tree([digest(*group) for group in groups], fan_out)
    positions = (divmod(node_idx, fan_out) for node_idx in range(len(nodes)))
    return root, [
        [
            ("".join(groups[i][:offset]), "".join(groups[i][offset + 1 :])),
            *parent_proofs[i],
        ]
        for i, offset in positions
    ]


def _sort_key(row: tuple) -> tuple:
    doc_id, _, _, source, _ = row
    return (
        source is not None,
        (source or "").encode(),
        doc_id is not None,
        doc_id or 0,
        leaf(row),
    )


def compute_reference_verification(
    rows: list[tuple], transform_row: Callable[[tuple], tuple], fan_out: int = 16
) -> list[tuple]:
    """Verify each row, after applying ``transform_row``, against the Merkle tree of the original rows.

    Returns one (doc_id, leaf, subroot, root, proof, folded_root, verified) tuple per row.
    """
    rows_by_source = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=_sort_key), key=lambda row: row[3]
        )
    ]
    subtrees = [
        tree([leaf(row) for row in source_rows], fan_out)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    results = []
    for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
        rows_by_source, subtrees, subroot_proofs, strict=True
    ):
        for row, leaf_proof in zip(source_rows, leaf_proofs, strict=True):
            node_hash = leaf(transform_row(row))
            for left, right in leaf_proof + subroot_proof:
                node_hash = digest(left, node_hash, right)
            results.append(
                (
                    row[0],
                    leaf(row),
                    subroot,
                    root,
                    leaf_proof + subroot_proof,
                    node_hash,
                    node_hash == root,
                )
            )
    return results


def hash_proofs(results: list[tuple]) -> list[tuple]:
    return [(*row[:4], digest(*map("".join, row[4])), *row[5:]) for row in results]
