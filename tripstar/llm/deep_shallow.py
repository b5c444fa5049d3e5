"""Deep-shallow sorting of one bucket of suffixes (Manzini and Ferragina, 2004).

Multikey quicksort is fast when suffixes differ early, but repeatedly scans long common prefixes. It therefore stops at
a shallow depth, and remaining ties are sorted with a blind trie, which needs only one full comparison per suffix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

SHALLOW_BYTES = 24
_KEY_BYTES = 8


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def sort_suffixes(
    suffixes: Sequence[bytes], bucket: list[int], prefix_length: int = 0
) -> list[int]:
    """Return the indexes in ``bucket`` sorted by suffix. All must share their first ``prefix_length`` bytes."""
    order: list[int] = []
    stack = [(bucket, prefix_length)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= prefix_length + SHALLOW_BYTES:
            order += _blind_trie_order(suffixes, group)
        else:
            next_depth = depth + _KEY_BYTES
            pivot = suffixes[group[len(group) // 2]][depth:next_depth]
            less, equal, greater = [], [], []
            for index in group:
                key = suffixes[index][depth:next_depth]
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, next_depth), (less, depth)
    return order


@dataclass(slots=True)
class _Fork:
    """Internal trie node whose suffixes first differ at ``depth``. It stores no text; leaves list equal suffixes."""

    depth: int
    children: dict[bytes, "_Fork | list[int]"]


def _blind_trie_order(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    trie: dict[bytes, _Fork | list[int]] = {b"": group[:1]}
    for index in group[1:]:
        _trie_insert(trie, suffixes, index)
    order: list[int] = []
    stack = [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _Fork):
            stack += (
                node.children[byte] for byte in sorted(node.children, reverse=True)
            )
        else:
            order += node
    return order


def _trie_insert(
    trie: dict[bytes, _Fork | list[int]], suffixes: Sequence[bytes], index: int
) -> None:
    """Insert a suffix: descend using only the branching bytes, compare with the leaf, and branch at the mismatch."""
    suffix, node = suffixes[index], trie[b""]
    while isinstance(node, _Fork):
        node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
            iter(node.children.values())
        )
    leaf_suffix = suffixes[node[0]]
    if leaf_suffix == suffix:
        node.append(index)
        return

    depth = common_prefix_length(suffix, leaf_suffix)
    siblings, byte = trie, b""
    while isinstance(node := siblings[byte], _Fork) and node.depth < depth:
        siblings = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _Fork) or node.depth > depth:
        node = siblings[byte] = _Fork(depth, {leaf_suffix[depth : depth + 1]: node})
    node.children[suffix[depth : depth + 1]] = [index]
