"""Task-local Merkle subtrees that cache SHA-256 midstates to avoid rehashing when recomputing the root."""

from collections.abc import Sequence
from hashlib import sha256
from typing import Any, NamedTuple

DIGEST_CHARS = 64


class Slot(NamedTuple):
    """A child's position in its parent, with the parent's hash `state` before that child and the digests after it."""

    number: int
    state: Any
    right: str
    siblings: str

    @classmethod
    def among(cls, siblings: str, index: int) -> "Slot":
        """Build a slot from one proof step: the concatenated sibling digests and the child index."""
        offset = index * DIGEST_CHARS
        return cls(
            index, sha256(siblings[:offset].encode()), siblings[offset:], siblings
        )


class ParentNode:
    """An internal node that hashes its children's digests and saves the midstate before each child."""

    def __init__(self, children: Sequence[str]):
        state, self.slots = sha256(), []
        for index, child in enumerate(children):
            right_siblings = "".join(children[index + 1 :])
            self.slots.append(
                Slot(
                    index,
                    state.copy(),
                    right_siblings,
                    "".join(children[:index]) + right_siblings,
                )
            )
            state.update(child.encode())
        self.digest = state.hexdigest()


class Subtree:
    """A subtree with `height` parent levels over consecutive nodes. A partial last group of children is still hashed."""

    def __init__(self, nodes: Sequence[str], arity: int, height: int):
        self._levels = []
        for _ in range(height):
            self._levels.append(
                [
                    ParentNode(nodes[start : start + arity])
                    for start in range(0, len(nodes), arity)
                ]
            )
            nodes = [parent.digest for parent in self._levels[-1]]
        (self.top,) = nodes

    def paths(self, ancestor_path: Sequence[Slot] = ()) -> list[list[Slot]]:
        """Return each leaf's proof path from the bottom up, followed by the subtree's `ancestor_path`."""
        paths = [list(ancestor_path)]
        for parents in reversed(self._levels):
            paths = [
                [slot, *path]
                for parent, path in zip(parents, paths)
                for slot in parent.slots
            ]
        return paths


def fold(digest: str, path: Sequence[Slot]) -> str:
    """Compute the root from `digest` and its proof path, resuming each midstate to avoid rehashing left siblings."""
    for _, state, right_siblings, _ in path:
        hasher = state.copy()
        hasher.update((digest + right_siblings).encode())
        digest = hasher.hexdigest()
    return digest


def compute_root_from_proof(
    leaf: str, slots: Sequence[int], siblings: Sequence[str]
) -> str:
    """Compute the root from a leaf and its inclusion proof, so a single row can be verified without the dataset."""
    return fold(leaf, list(map(Slot.among, siblings, slots)))
