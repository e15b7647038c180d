"""Run-length grammars by recompression, and how far two places of a text agree.

The grammar is built bottom up. Blocks of one repeated symbol become one symbol; then symbols are
dealt into a left and a right half, and every left symbol followed by a right one becomes one symbol
with it. Both steps depend on the symbols alone, so equal stretches are cut alike wherever they occur.
To extend a match, two places climb through the levels while whole symbols agree, and descend again
to the exact word where they part. That takes a few operations a level and no suffix array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Level:
    symbols: np.ndarray
    parent: np.ndarray  # for each symbol: the symbol of the next level that covers it
    first: np.ndarray  # for each symbol of the next level: where it starts in this one; then the end
    blocks: bool


def grammar(text: np.ndarray) -> list[Level]:
    """Levels of the grammar of ``text``; symbols of the last level occur once each."""
    draw, levels, symbols = np.random.default_rng(1), [], pd.factorize(text)[0].astype(np.int64)
    kinds = int(symbols.max(initial=-1)) + 1

    def compress(first: np.ndarray, keys: np.ndarray, blocks: bool) -> None:
        nonlocal symbols, kinds
        parent = np.repeat(np.arange(len(keys), dtype=np.int32), np.diff(first))
        levels.append(Level(symbols.astype(np.int32), parent, first.astype(np.int32), blocks))
        named, names = pd.factorize(keys)
        symbols, kinds = named.astype(np.int64), len(names)

    while kinds < len(symbols):
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1], [True]]))
        if len(first) <= len(symbols):
            compress(first, symbols[first[:-1]] * (len(symbols) + 1) + np.diff(first), True)
            continue
        left = draw.integers(0, 2, kinds, dtype=np.int8).astype(bool)
        sides = left[symbols]
        if np.count_nonzero(~sides[:-1] & sides[1:]) > np.count_nonzero(sides[:-1] & ~sides[1:]):
            sides = ~sides
        starts_pair = np.append(sides[:-1] & ~sides[1:], False)
        if not starts_pair.any():
            continue
        first = np.append(np.flatnonzero(~np.append(False, starts_pair[:-1])), len(symbols))
        second = np.where(starts_pair, np.append(symbols[1:], 0) + 1, 0)[first[:-1]]
        compress(first, symbols[first[:-1]] * (kinds + 1) + second, False)
    levels.append(Level(symbols.astype(np.int32), np.empty(0, np.int32), np.empty(0, np.int32), False))
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
    """For each pair of places ``a`` < ``b``: how many words agree from there on, or from there backwards.

    The text must start and end with words that occur only there.
    """
    begin, sign = a, 1 if forward else -1
    a, b, top = a.astype(np.int64), b.astype(np.int64), np.zeros(len(a), np.int64)

    def rest(level: Level, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the same parent already passed, and those still ahead."""
        low, high = level.first[level.parent[at]], level.first[level.parent[at] + 1]
        return (at - low, high - at) if forward else (high - 1 - at, at - low + 1)

    live = np.arange(len(a))
    for number, level in enumerate(levels[:-1]):
        x, y = a[live], b[live]
        top[live] = number
        same = level.symbols[x] == level.symbols[y]
        live, x, y = live[same], x[same], y[same]
        if not len(live):
            break
        (passed_x, ahead_x), (passed_y, ahead_y) = rest(level, x), rest(level, y)
        inside = (passed_x + passed_y) > 0
        step = np.where(inside, np.minimum(ahead_x, ahead_y), 0) * sign
        up = ~inside | (ahead_x == ahead_y)
        a[live], b[live] = x + step, y + step
        moved = np.where(inside, sign, 0)[up]
        live = live[up]
        a[live], b[live] = level.parent[x[up]] + moved, level.parent[y[up]] + moved
        top[live] = number + 1
    for number in range(int(top.max(initial=0)) - 1, -1, -1):
        level, down = levels[number], np.flatnonzero(top > number)
        x, y = (level.first[p[down] + (not forward)] - (not forward) for p in (a, b))
        same = level.symbols[x] == level.symbols[y]
        step = np.minimum(rest(level, x)[1], rest(level, y)[1]) if level.blocks else 1
        step = np.where(same, step, 0) * sign
        a[down], b[down] = x + step, y + step
    return np.abs(a - begin)
