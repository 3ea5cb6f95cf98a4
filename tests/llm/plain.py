"""Plain versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import xxhash


def least_reachable(nodes, links) -> dict:
    """The least node reachable from each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def simhash(text: str | None, shingle: int = 3) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_components(texts: dict[int, str | None]) -> dict[int, tuple[str, int]]:
    prints = {i: simhash(t) for i, t in texts.items()}
    different = sorted(set(prints.values()))
    values = np.array(different, np.uint64)
    first = {}
    for i in sorted(prints):
        first.setdefault(prints[i], i)
    links = [(i, first[p]) for i, p in prints.items()]
    for a in different:
        links += [(first[a], first[int(b)]) for b in values[np.bitwise_count(values ^ np.uint64(a)) <= 2]]
    group = least_reachable(prints, links)
    return {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def without_repeated_lines(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def linked(rows: list[tuple], threshold: float = 0.93) -> dict[int, tuple[int, int]]:
    """Number of links and component of each ``(vec_id, embedding, label)``."""
    by_label = defaultdict(list)
    for i, vector, label in rows:
        if label is None or vector is None or None in vector:
            continue
        v = np.array(vector, float)
        if len(v) and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            by_label[label].append((i, v / np.sqrt(v @ v)))
    counts, links = defaultdict(int), []
    for members in by_label.values():
        for i, v in members:
            for j, w in members:
                if i != j and len(v) == len(w) and v @ w >= threshold:
                    counts[i] += 1
                    links.append((i, j))
    group = least_reachable([r[0] for r in rows], links)
    return {i: (counts[i], group[i]) for i in group}
