"""Deep-shallow sorting of byte strings that may share long prefixes.

A multikey quicksort orders the strings by their first bytes.  Where strings are still equal at a
shallow depth, comparing byte by byte would go over the same long prefix again and again; a blind
trie orders these: it branches only where strings differ, and each insertion compares once.
"""

from __future__ import annotations

from collections.abc import Sequence

SHALLOW = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else -1


def deep_shallow_order(texts: Sequence[bytes], start: int = 0, shallow: int = SHALLOW) -> list[int]:
    """Places of ``texts`` in sorted order; all must agree in their first ``start`` bytes."""
    done: list[int] = []
    waiting = [(list(range(len(texts))), start)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            done += group
        elif depth - start >= shallow:
            done += blind_trie_order(texts, group)
        else:
            pivot = _byte(texts[group[len(group) // 2]], depth)
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for i in group:
                b = _byte(texts[i], depth)
                parts[(b >= pivot) + (b > pivot)].append(i)
            same = (parts[1], depth + 1) if pivot >= 0 else (parts[1], start + shallow)
            waiting += [(parts[2], depth), same, (parts[0], depth)]
    return done


def blind_trie_order(texts: Sequence[bytes], group: Sequence[int]) -> list[int]:
    """The members of ``group`` in order of their texts.

    A node is [depth, {byte: node or leaf}], a leaf the list of members with one and the same text.
    """
    root: list = [group[0]]
    root = [-1, {0: root}]
    for i in group[1:]:
        text = texts[i]
        node = root[1][0]
        while isinstance(node[-1], dict):
            node = node[1].get(_byte(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(i)
            continue
        above, key = root, 0
        node = root[1][0]
        while isinstance(node[-1], dict) and node[0] < depth:
            above, key = node, _byte(text, node[0])
            node = node[1][key]
        if isinstance(node[-1], dict) and node[0] == depth:
            node[1][_byte(text, depth)] = [i]
        else:
            above[1][key] = [depth, {_byte(other, depth): node, _byte(text, depth): [i]}]
    out: list[int] = []
    waiting = [root[1][0]]
    while waiting:
        node = waiting.pop()
        if isinstance(node[-1], dict):
            waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out += node
    return out
