"""A Patricia trie that groups identical byte strings and spills subtrees to disk when over its memory budget."""

import pickle
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from tillwatch.llm.support import spill

_NODE_BYTES = 600
_MEMBER_BYTES = 8


@dataclass(slots=True)
class DuplicateGroup:
    """A full string with its smallest id (`owner`), its occurrence count and the members that reported it."""

    text: bytes
    owner: int
    copies: int
    members: array


@dataclass(slots=True)
class _Node:
    """A node for the strings sharing the first `depth` bytes of `text`. Non-branching paths are compressed."""

    text: bytes
    depth: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    group: DuplicateGroup | None = None

    def groups(self) -> Iterator[DuplicateGroup]:
        stack = [self]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.group:
                yield node.group


def _common_prefix_length(left: bytes, right: bytes) -> int:
    if left == right:
        return len(left)
    start, min_length = 0, min(len(left), len(right))
    while start < min_length:
        stop = min(min_length, 4 * start + 32)
        if diff_bits := int.from_bytes(left[start:stop]) ^ int.from_bytes(
            right[start:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        start = stop
    return min_length


class _SpilledSubtree:
    """A subtree's groups spilled to disk, with the length of their common prefix."""

    def __init__(self, node: _Node):
        self._file = spill.spill_file()
        self._count = 0
        self._prefix = node.text[: node.depth]
        for group in node.groups():
            self.add(group)

    @property
    def depth(self) -> int:
        return len(self._prefix)

    def add(self, group: DuplicateGroup) -> None:
        self._prefix = self._prefix[: _common_prefix_length(self._prefix, group.text)]
        self._count += 1
        pickle.dump((group.text, group.owner, group.copies, group.members), self._file)

    def groups(self) -> Iterator[DuplicateGroup]:
        with self._file as file:
            file.seek(0)
            for _ in range(self._count):
                yield DuplicateGroup(*pickle.load(file))


class _Trie:
    """A trie of strings known to share their first `depth` bytes."""

    def __init__(self, depth: int, memory_bytes: int):
        self.root = _Node(b"", depth)
        self.spilled: dict[int, _SpilledSubtree] = {}
        self._free = memory_bytes
        self._weights = Counter()

    def add(self, group: DuplicateGroup) -> None:
        branch = (
            group.text[self.root.depth] if len(group.text) > self.root.depth else None
        )
        if branch in self.spilled:
            self.spilled[branch].add(group)
            return
        node = self._terminal(group.text)
        size_bytes = _MEMBER_BYTES * len(group.members)
        if existing := node.group:
            existing.owner, existing.copies = (
                min(existing.owner, group.owner),
                existing.copies + group.copies,
            )
            existing.members.extend(group.members)
        else:
            node.group, size_bytes = group, size_bytes + len(group.text) + _NODE_BYTES
        if branch is not None:
            self._charge(branch, size_bytes)

    def _charge(self, branch: int, size_bytes: int) -> None:
        self._weights[branch] += size_bytes
        self._free -= size_bytes
        while self._free < 0:
            largest_branch = max(self._weights, key=self._weights.get)
            self.spilled[largest_branch] = _SpilledSubtree(
                self.root.children.pop(largest_branch)
            )
            self._free += self._weights.pop(largest_branch)

    def _terminal(self, text: bytes) -> _Node:
        """Return the terminal node for `text`, creating it if necessary."""
        # Descend using only the branching bytes, then do one full comparison to find where the text diverges.
        path = [node := self.root]
        while node.depth < len(text) and (node := node.children.get(text[node.depth])):
            path.append(node)
        prefix_length = max(
            self.root.depth,
            min(path[-1].depth, _common_prefix_length(text, path[-1].text)),
        )
        while path[-1].depth > prefix_length:
            child = path.pop()
        node = path[-1]
        if node.depth < prefix_length:
            node.children[text[node.depth]] = node = _Node(
                text, prefix_length, {child.text[prefix_length]: child}
            )
        if prefix_length < len(text):
            node.children[text[prefix_length]] = node = _Node(text, len(text))
        return node


def merge_duplicates(
    groups: Iterable[DuplicateGroup], memory_bytes: int
) -> Iterator[DuplicateGroup]:
    """Yield one merged group per distinct string.

    When `memory_bytes` is exceeded, the root's largest subtree spills to a file, and later strings for
    that subtree are appended to it. Each file is then loaded as a separate trie rooted at its common prefix.
    """
    pending = [(0, groups)]
    while pending:
        depth, source = pending.pop()
        trie = _Trie(depth, memory_bytes)
        for group in source:
            trie.add(group)
        yield from trie.root.groups()
        pending += [
            (subtree.depth, subtree.groups()) for subtree in trie.spilled.values()
        ]
