"""Deep-shallow sorting of byte strings, with the lengths of their common prefixes.

Strings are partitioned by multikey quicksort, eight bytes at a time, down to a shallow
depth. Those that are still equal there share long prefixes, where comparing byte by byte
would read the same text over and over; a blind trie orders them with one full comparison
per string. Strings must not contain the byte 0xFF, which UTF-8 never does.
"""

from __future__ import annotations

from collections import defaultdict

CHARACTER = 8
SHALLOW = 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    short = min(len(a), len(b))
    if a[:short] == b[:short]:
        return short
    differ = int.from_bytes(a[:short], "big") ^ int.from_bytes(b[:short], "big")
    return (8 * short - differ.bit_length()) // 8


def _blind_trie(strings: list[bytes], members: list[int], out: list[tuple[int, int]], before: int) -> None:
    """Append (member, common prefix with the one before it) in sorted order.

    Inner nodes hold only the first bit in which their two subtrees differ. A new string
    walks down by those bits alone, is compared once with the leaf it reaches, and that
    comparison tells where it belongs.
    """
    size = max(len(strings[m]) for m in members) + 1
    padded = {m: strings[m].ljust(size, b"\xff") for m in members}
    numbers = {m: int.from_bytes(text, "big") for m, text in padded.items()}
    root: list | tuple = ([members[0]],)
    for member in members[1:]:
        text, node = padded[member], root
        while len(node) == 3:
            node = node[1 + (text[node[0] >> 3] >> (7 - (node[0] & 7)) & 1)]
        differ = numbers[member] ^ numbers[node[0][0]]
        if not differ:
            node[0].append(member)
            continue
        bit = 8 * size - differ.bit_length()
        parent, node = None, root
        while len(node) == 3 and node[0] < bit:
            side = 1 + (text[node[0] >> 3] >> (7 - (node[0] & 7)) & 1)
            parent, node = (node, side), node[side]
        leaf = ([member],)
        inner = [bit, node, leaf] if text[bit >> 3] >> (7 - (bit & 7)) & 1 else [bit, leaf, node]
        if parent is None:
            root = inner
        else:
            parent[0][parent[1]] = inner
    stack = [(root, before)]
    while stack:
        node, shared = stack.pop()
        if len(node) == 3:
            stack.append((node[2], node[0] >> 3))
            stack.append((node[1], shared))
            continue
        last = None
        for member in node[0]:
            out.append((member, shared if last is None else len(strings[member])))
            last = member


def suffix_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The sorted order of the strings, and each one's common prefix with the one before it.

    Equal strings keep their input order; the first entry's common prefix is 0.
    """
    out: list[tuple[int, int]] = []
    stack = [(list(range(len(strings))), 0, 0)]
    while stack:
        members, depth, before = stack.pop()
        if len(members) == 1:
            out.append((members[0], before))
        elif depth >= SHALLOW:
            _blind_trie(strings, members, out, before)
        else:
            parts = defaultdict(list)
            for member in members:
                parts[strings[member][depth : depth + CHARACTER].ljust(CHARACTER, b"\xff")].append(member)
            keys = sorted(parts)
            todo = []
            for last, key in zip([None, *keys], keys, strict=False):
                todo.append((parts[key], depth + CHARACTER, before if last is None else depth + common_prefix(last, key)))
            stack += reversed(todo)
    sizes = [len(s) for s in strings]
    order = [m for m, _ in out]
    shared = [min(n, sizes[m], sizes[last]) for last, (m, n) in zip([order[0], *order], out, strict=False)] if out else []
    if shared:
        shared[0] = 0
    return order, shared


def prefix_groups(shared: list[int]) -> list[tuple[int, int, int]]:
    """All maximal runs (first, last, length) of sorted strings that share ``length`` bytes."""
    found, stack = [], [(0, 0)]
    for place, length in enumerate([*shared[1:], -1], 1):
        first = place - 1
        while stack and stack[-1][1] > length:
            first, deep = stack.pop()
            if place - 1 > first:
                found.append((first, place - 1, deep))
        if length >= 0 and (not stack or stack[-1][1] < length):
            stack.append((first, length))
    return found
