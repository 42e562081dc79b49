"""Slow, obvious versions of shared steps, for comparison in tests."""

from __future__ import annotations


def smallest_reachable(nodes, links) -> dict:
    """Smallest node that each node reaches over the links, itself included."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    label = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            n = waiting.pop()
            if n not in label:
                label[n] = start
                waiting.extend(near[n])
    return label
