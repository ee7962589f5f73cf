"""Deep-shallow sorting of byte strings, with the lengths of their common prefixes."""

from __future__ import annotations

import numpy as np

#: Bytes that the shallow pass compares, in words of eight.
SHALLOW = 32


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The sorted order of strings of equal length, and each one's common prefix with its predecessor.

    The trie keeps only the places where strings part.  A new string first follows these
    places blindly to some leaf, is compared with that leaf's string once, and is then hung in where the two part.
    """
    root: list = [0]
    for at in range(1, len(strings)):
        new, node = strings[at], root
        while isinstance(node[0], dict):
            node = node[0].get(new[node[1]]) or next(iter(node[0].values()))
        old = strings[node[0]]
        depth = common_prefix(new, old)
        if depth == len(new):
            node.append(at)
            continue
        node = root
        while isinstance(node[0], dict) and node[1] < depth:
            node = node[0][new[node[1]]]
        if isinstance(node[0], dict) and node[1] == depth:
            node[0][new[depth]] = [at]
        else:
            below = node[:]
            node[:] = [{old[depth]: below, new[depth]: [at]}, depth]

    order, shared, waiting = [], [], [(root, 0)]
    while waiting:
        node, depth = waiting.pop()
        if isinstance(node[0], dict):
            first, *others = sorted(node[0].items())
            waiting.extend((child, node[1]) for _, child in reversed(others))
            waiting.append((first[1], depth))
        else:
            order.extend(node)
            shared.extend([depth, *[len(strings[node[0]])] * (len(node) - 1)])
    return order, shared


def sort_strings(strings: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within their groups.

    Returns the order and each row's common prefix with its predecessor; -1 where a group begins.
    A multikey pass over whole words orders the rows by their first ``SHALLOW`` bytes.  Rows that
    still agree have long common prefixes and are ordered by a blind trie.
    """
    words = np.ascontiguousarray(strings[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], group))
    rows, groups = words[order], group[order]
    differ = rows[1:] ^ rows[:-1]
    word = (differ != 0).argmax(1)
    bits = np.frexp(differ[np.arange(len(word)), word].astype(np.float64))[1]
    shared = np.where((differ == 0).all(1), SHALLOW, word * 8 + (64 - np.minimum(bits, 64)) // 8)
    shared = np.append(-1, np.where(groups[1:] == groups[:-1], shared, -1))

    tied = shared == SHALLOW
    begins = np.flatnonzero(~tied & np.append(tied[1:], False))
    ends = np.flatnonzero(tied & ~np.append(tied[1:], False)) + 1
    for a, b in zip(begins, ends):
        inner, depth = blind_trie_order([strings[k, SHALLOW:].tobytes() for k in order[a:b]])
        order[a:b] = order[a:b][inner]
        shared[a + 1:b] = np.array(depth[1:]) + SHALLOW
    return order, shared
