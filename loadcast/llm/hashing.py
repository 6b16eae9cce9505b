"""Vectorised hashes of words and word spans in numpy.

A span's hash is a polynomial over its elements, taken from prefix sums, so
all spans of a text cost one pass whatever their length.
"""

from __future__ import annotations

import sys
import types

import numpy as np

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def kept(name: str, make):
    """An object made once per Python worker.

    Functions shipped by value get fresh globals for each task, so what should
    outlive a task hangs on a module entry of the interpreter.
    """
    store = sys.modules.setdefault("_loadcast_kept", types.ModuleType("_loadcast_kept"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`mix`."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``n`` at least."""
    held = kept("powers", lambda: [np.ones(1, np.uint64), np.ones(1, np.uint64)])
    if len(held[0]) < n:
        size = max(n, 1 << 16) * 5 // 4
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            held[k] = np.cumprod(steps)
    return held[0], held[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal spans have equal hashes."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word (a run without ASCII white space) starts and ends."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, in text order."""
    starts, ends = word_bounds(text)
    return span_hashes(np.frombuffer(text, np.uint8), starts, ends)
