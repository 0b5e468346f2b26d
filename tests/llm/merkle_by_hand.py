"""Pure-Python reference implementation of Merkle trees, built level by level."""

from collections import defaultdict
from hashlib import sha256
from typing import NamedTuple

from sunledger.llm.merkle import FIELDS


class Proof(NamedTuple):
    row: dict
    leaf: str
    subroot: str
    root: str
    path: list[
        tuple[str, str]
    ]  # (left, right) sibling hashes per level; empty string if absent

    @property
    def siblings(self) -> list[str]:
        return [left + right for left, right in self.path]

    def fold(self, row: dict) -> str:
        digest = leaf_of(row)
        for left, right in self.path:
            digest = sha256_hex(left + digest + right)
        return digest


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [None if row[name] is None else str(row[name]) for name in FIELDS]
    return sha256_hex(
        "".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values)
    )


def _build_tree(level: list[str]) -> tuple[str, list[list]]:
    paths, indices = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, index in zip(paths, indices):
            start = index - index % 2
            path.append(
                ("".join(level[start:index]), "".join(level[index + 1 : start + 2]))
            )
        level = [
            sha256_hex("".join(level[start : start + 2]))
            for start in range(0, len(level), 2)
        ]
        indices = [index // 2 for index in indices]
    return level[0], paths


def build_reference_proofs(rows: list[dict]) -> list[Proof]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))
    ):
        groups[row["lang"] is not None, (row["lang"] or "").encode()].append(row)
    sorted_groups = [groups[key] for key in sorted(groups)]
    subtrees = [_build_tree(list(map(leaf_of, group))) for group in sorted_groups]
    root, subroot_paths = _build_tree([subroot for subroot, _ in subtrees])
    return [
        Proof(row, leaf_of(row), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            sorted_groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]
