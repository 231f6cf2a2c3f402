"""Hashing the words and letters of many texts at once with array operations.

Works on the UTF-8 bytes of a run of rows, as ``tables.utf8`` and
``tables.in_chunks`` give them. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything but ASCII letters and digits and the bytes of other characters.
NOT_WORD = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])

_draw = np.random.default_rng(20240229)
# A random 64-bit value per byte; the folded table gives capital letters the value of small ones.
_EXACT = _draw.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(many: int) -> np.ndarray:
    """Powers of the polynomial's base, remembered between calls."""
    global _powers
    if many > len(_powers):
        steps = np.full(max(many, 2 * len(_powers)), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers[:many]


class Words:
    """The words of a run of rows: 64-bit hashes, first bytes, ends and rows.

    ``between`` tells which bytes separate words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, between: np.ndarray = SPACE):
        solid = ~between[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[firsts] = solid[firsts]
        self.starts = np.flatnonzero(begins)
        self.rows = np.searchsorted(offsets, self.starts, side="right") - 1
        if not len(self.starts):
            self.hashes, self.ends = np.zeros(0, np.uint64), self.starts
            return
        last = solid.copy()
        last[:-1] &= ~solid[1:] | begins[1:]
        self.ends = np.flatnonzero(last) + 1
        lengths = np.diff(np.append(self.starts, len(data)))
        place = np.arange(self.starts[0], len(data)) - np.repeat(self.starts, lengths)
        values = (_FOLDED if fold_case else _EXACT)[data[self.starts[0] :]] * powers(int(lengths.max()))[place]
        values *= solid[self.starts[0] :]
        self.hashes = mixed(np.add.reduceat(values, self.starts - self.starts[0]))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and their rows.

    A row with fewer words has one shingle of all its words; without words it has none.
    """
    hashes, rows = words.hashes, words.rows
    many = np.bincount(rows) if len(rows) else np.zeros(0, np.int64)
    found, owners = np.zeros(max(len(hashes) - size + 1, 0), np.uint64), rows[: max(len(hashes) - size + 1, 0)]
    for n in range(size):
        found += hashes[n : n + len(found)] * powers(n + 2)[n + 1]
    whole = owners == rows[size - 1 :][: len(owners)]
    found, owners = mixed(found[whole]), owners[whole]
    short = np.flatnonzero((many > 0) & (many < size))
    if len(short):
        first = np.searchsorted(rows, short)
        sums = np.array([(hashes[a : a + n] * powers(n + 1)[1:]).sum(dtype=np.uint64) for a, n in zip(first, many[short], strict=True)], np.uint64)
        found, owners = np.append(found, mixed(sums)), np.append(owners, short)
        order = np.argsort(owners, kind="stable")
        found, owners = found[order], owners[order]
    return found, owners
