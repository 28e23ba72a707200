"""Maximal repeats from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from exitwatch.llm.rolling import Sums, mixed


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:size], before[width - 1:width - 1 + size])


def common_prefix(a: bytes, b: bytes, unit: int = 1) -> int:
    """Symbols of ``unit`` bytes that two strings have in common at their start."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return (int(differ[0]) if len(differ) else size) // unit


def maximal_repeats(suffixes: list[bytes], before: list[int], least: int, unit: int = 1) -> Iterator[tuple[int, int, int]]:
    """Repeat groups of sorted suffixes: (length, first, last suffix), inner groups first.

    The common prefixes of neighbours form a tree of intervals, which one scan with a
    stack yields from the leaves up.  ``before`` is the symbol before each suffix, or a
    number that occurs once where there is none.  Only intervals whose suffixes differ
    in it are repeats that can't be extended to the left; the others are parts of a
    longer repeat that starts earlier.  A group holds all its occurrences, those of
    its inner groups included.  Symbols have ``unit`` bytes.
    """
    diverse = -1
    stack: list[list[int]] = []  # common prefix, first suffix, the symbol before all of them
    for i in range(1, len(suffixes) + 1):
        shared = common_prefix(suffixes[i - 1], suffixes[i], unit) if i < len(suffixes) else 0
        first, left = i - 1, before[i - 1]
        while stack and stack[-1][0] > shared:
            length, first, own = stack.pop()
            left = own if own == left else diverse
            if left == diverse:
                yield length, first, i - 1
        if shared >= least:
            if stack and stack[-1][0] == shared:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == left else diverse
            else:
                stack.append([shared, first, left])


def repeats(values: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Maximal repeats among strings of symbols below 2**62 or from 2**63 on, which lie one behind the other.

    Yields (group, string, start, end) for each occurrence, with the longest repeat of at
    least ``least`` symbols that starts there.
    """
    ends = np.cumsum(sizes)
    count = np.maximum(sizes - least + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = (ends - sizes)[owner] + offset
    if not len(starts):
        return
    # Suffixes that share no first ``least`` symbols with another have no repeat: only equal ones are sorted in full.
    hashes = Sums(mixed(values)).spans(starts, starts + least)
    order = np.argsort(hashes, kind="stable")
    classes = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    before = np.where(offset > 0, values[starts - 1], np.uint64(1 << 62) + owner.astype(np.uint64))[order]
    differ = np.minimum.reduceat(before, classes) != np.maximum.reduceat(before, classes)
    last = np.r_[classes[1:], len(order)]
    text = values.astype(">u8").tobytes()
    group = 0
    for a, b in zip(classes[differ], last[differ]):
        members = sorted((text[8 * int(starts[i]):8 * int(ends[owner[i]])], int(owner[i]), int(offset[i]), int(left))
                         for i, left in zip(order[a:b], before[a:b]))
        longest = [(0, 0)] * len(members)
        for length, first, end in maximal_repeats([m[0] for m in members], [m[3] for m in members], least, 8):
            group += 1
            for i in range(first, end + 1):
                if length > longest[i][0]:
                    longest[i] = (length, group)
        for (_, string, start, _), (length, own) in zip(members, longest):
            if length:
                yield own, string, start, start + length
