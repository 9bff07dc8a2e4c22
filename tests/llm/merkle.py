"""Pure-Python reference implementation of the Merkle manifest. Shares no code with the library."""

from collections import defaultdict
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(node: str, proof: list[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(*left_siblings, node, *right_siblings)
    return node


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, pos in zip(proofs, positions):
            siblings = sibling_groups[pos // arity]
            proof.append((siblings[: pos % arity], siblings[pos % arity + 1 :]))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def build_expected_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return (row, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        tree(list(map(leaf, rows_by_source[source])), arity) for source in sources
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, subroot, root, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]
