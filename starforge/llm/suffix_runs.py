"""Sorted runs of suffixes: cutting them from texts, front-coding, and merging them.

A run stores for every suffix only what differs from the one before. Runs are
merged with a loser tree that remembers how many bytes each waiting suffix
shares with the last one given out, and never compares those bytes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starforge.llm.text_hashing import _EXACT, mixed

# Repeats are judged on strings of this many bytes; an anchor's own key has KEY bytes.
LENGTH, KEY = 100, 32
LEFT = LENGTH - KEY
_PLACE = np.uint64((1 << 28) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, many: int) -> np.ndarray:
    steps = np.full(many, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Anchors:
    """Places that any two equal strings of LENGTH bytes have in common.

    The anchor of a string is its KEY-byte part with the lowest hash, the
    first one if tied, so it depends on the string alone. ``low`` and
    ``high`` bound the starts of the strings that an anchor serves.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts = len(data) - LENGTH + 1
        self.at = self.low = self.high = self.rows = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.uint64)
        if starts < 1:
            return
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_EXACT[data] * _powers(_INVERSE, len(data)))])
        hashes = mixed((sums[KEY:] - sums[:-KEY]) * _powers(_BASE, len(data) - KEY + 1))
        order = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= LEFT + 1:
            order, span = np.minimum(order[:-span], order[span:]), 2 * span
        order = np.minimum(order[:starts], order[LEFT + 1 - span :][:starts])
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        whole = np.flatnonzero(rows[:starts] == rows[LENGTH - 1 :])
        if not len(whole):
            return
        at = (order[whole] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(whole) > 1)]))
        self.at, self.low, self.high = at[first], whole[first], whole[np.append(first[1:], len(whole)) - 1]
        self.rows, self.keys = rows[self.at], hashes[self.at]


def served(around: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """The LEFT bytes before and LENGTH bytes from each anchor, zero where no string it serves reaches."""
    place = np.arange(LEFT + LENGTH)
    return around * ((place >= LEFT - farthest[:, None]) & (place < LEFT + LENGTH - nearest[:, None]))


def copies(around: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the served bytes, and which anchors repeat those of an earlier one exactly.

    ``marks`` holds id, place, nearest and farthest of every anchor. All
    strings of a repeated anchor are repeats themselves.
    """
    words = np.hstack([np.ascontiguousarray(around).view(np.uint64), marks[:, 2:].astype(np.uint64)])
    hashes = mixed(words @ _EXACT[: words.shape[1]])
    order = np.lexsort((marks[:, 1], marks[:, 0], hashes))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (words[order[1:]] == words[order[:-1]]).all(axis=1)
    return hashes, again


def single_strings(around: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row for every string that the anchors serve, in place of one for each anchor."""
    many = marks[:, 3] - marks[:, 2] + 1
    rows = np.repeat(np.arange(len(marks)), many)
    back = marks[rows, 2] + np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many)
    return served(around[rows], back, back), np.stack([marks[rows, 0], marks[rows, 1], back, back], axis=1)


def covering(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of texts with those that overlap or touch made one."""
    if not len(ids):
        return ids, starts, ends
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    # Texts are laid end to end, so that ranges of different texts lie apart.
    base = np.cumsum(np.append(False, ids[1:] != ids[:-1])) * (ends.max() + 1)
    reach = np.maximum.accumulate(ends + base)
    first = np.flatnonzero(np.append(True, (starts + base)[1:] > reach[:-1]))
    return ids[first], starts[first], (reach - base)[np.append(first[1:], len(ids)) - 1]


def shared_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Leading bytes that rows of two matrices share."""
    differs = np.hstack([left != right, np.ones((len(left), 1), bool)])
    return differs.argmax(axis=1)


def front_code(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted suffixes, a row each, as shared prefix lengths and the remaining bytes."""
    shared = np.zeros(len(suffixes), np.uint8)
    shared[1:] = shared_prefix(suffixes[1:], suffixes[:-1])
    return shared.tobytes(), suffixes[np.arange(LENGTH) >= shared[:, None]].tobytes()


def decode(shared: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """The suffixes of a front-coded run with the prefix length each shares with the one before."""
    suffix, at = b"", 0
    for same in shared:
        end = at + LENGTH - same
        suffix, at = suffix[:same] + rest[at:end], end
        yield suffix, same


def merge_runs(runs: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs: the run of every suffix in sorted order, and the prefix it shares with the one before."""
    readers = [decode(*run) for run in runs]
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    suffixes: list[bytes | None] = [None] * leaves
    shared = [0] * leaves  # with the suffix given out last
    for run, reader in enumerate(readers):
        suffixes[run] = next(reader, (None, 0))[0]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser remembers what it shares with the winner."""
        x, y = suffixes[a], suffixes[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        same = shared[a]
        if same != shared[b]:
            return (a, b) if same > shared[b] else (b, a)
        if x == y:
            shared[b] = LENGTH
            return a, b
        while x[same] == y[same]:
            same += 1
        winner, loser = (a, b) if x[same] < y[same] else (b, a)
        shared[loser] = same
        return winner, loser

    losers = [0] * leaves
    round_ = list(range(leaves))
    while len(round_) > 1:
        played = [play(round_[n], round_[n + 1]) for n in range(0, len(round_), 2)]
        for n, (_, loser) in enumerate(played):
            losers[len(played) + n] = loser
        round_ = [winner for winner, _ in played]
    winner, order, prefixes = round_[0], [], []
    while suffixes[winner] is not None:
        order.append(winner)
        prefixes.append(shared[winner])
        suffixes[winner], shared[winner] = next(readers[winner], (None, 0))
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return np.array(order, np.int64), np.array(prefixes, np.int64)


def repeated_starts(shared: np.ndarray, lefts: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of all strings served by sorted anchors, how far left of each the first and last repeated one start.

    ``lefts`` holds the LEFT bytes before each anchor; ``nearest`` and
    ``farthest`` how far left its strings start; ``order`` ranks the anchors
    by place in the corpus. A string repeats if an equal one ranks before it.
    Where none does, the first result is -1.
    """
    first, last = np.full(len(shared), -1), np.full(len(shared), -1)
    by_place = np.argsort(order, kind="stable")
    before = np.zeros(len(shared), np.uint64)
    for back in range(LEFT + 1):
        if back:
            before = mixed(before + _EXACT[lefts[:, LEFT - back]])
        same_right = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        rows = by_place[((nearest <= back) & (back <= farthest))[by_place]]
        strings = mixed(before[rows] + same_right[rows] * np.uint64(_BASE))
        sorting = np.argsort(strings, kind="stable")
        repeats = rows[sorting[1:][strings[sorting[1:]] == strings[sorting[:-1]]]]
        last[repeats] = np.where(last[repeats] < 0, back, last[repeats])
        first[repeats] = back
    return first, last
