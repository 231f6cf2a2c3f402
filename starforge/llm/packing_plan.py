"""Deciding how documents of given lengths share sequences, from their length counts alone.

The linear grouping scheme for bin packing: large lengths are sorted into
groups of equally many documents and rounded up to the group's largest, a
linear program over the few rounded sizes finds how often to use each
combination, the actual documents take the rounded places, and the rest is
filled best-fit. Documents of one length are interchangeable, so everything
here works on counts per length: time and memory depend on the capacity, not
on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# Lengths above capacity / SMALL are large.
SMALL = 8
# Groups of large lengths.
GROUPS = 96


def length_groups(counts: np.ndarray, smallest: int, groups: int) -> list[list[int]]:
    """Split the lengths from ``smallest`` up, longest first, into groups of equally many documents.

    Equal lengths stay together, so groups are equal up to ties.
    """
    lengths = [int(n) for n in np.nonzero(counts)[0][::-1] if n >= smallest]
    share = sum(int(counts[n]) for n in lengths) / groups
    out, held = [], share
    for n in lengths:
        if held >= share:
            out.append([])
            held = 0
        out[-1].append(n)
        held += int(counts[n])
    return out


def best_combination(values: np.ndarray, sizes: list[int], capacity: int) -> tuple[float, np.ndarray]:
    """The combination of sizes within ``capacity`` whose values sum highest."""
    rounds = capacity // min(sizes)
    best = np.zeros(capacity + 1)
    picks = []
    for _ in range(rounds):
        better, pick = best.copy(), np.full(capacity + 1, -1)
        for g, size in enumerate(sizes):
            if values[g] <= 0:
                continue
            found = best[: capacity + 1 - size] + values[g]
            gain = found > better[size:] + 1e-12
            better[size:][gain] = found[gain]
            pick[size:][gain] = g
        picks.append(pick)
        if np.array_equal(better, best):
            break
        best = better
    combination, left = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[left] >= 0:
            combination[pick[left]] += 1
            left -= sizes[pick[left]]
    return float(values @ combination), combination


def solve_combinations(sizes: list[int], demand: np.ndarray, capacity: int, rounds: int = 600) -> list[tuple[np.ndarray, int]]:
    """How often to use which combinations: column generation, rounded down to whole sequences."""
    basis = np.diag([float(capacity // s) for s in sizes])
    amounts = demand / np.diag(basis)
    for _ in range(rounds):
        inverse = np.linalg.inv(basis)
        value, column = best_combination(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        amounts = inverse @ demand
        step = inverse @ column
        ratio = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    amounts = np.linalg.solve(basis, demand)
    return [(basis[:, i].astype(int), int(x + 1e-9)) for i, x in enumerate(amounts) if x >= 1]


class PackingPlan:
    """Places for every document, as ranges: documents ``first..last`` of a length go to
    consecutive sequences, ``per_sequence`` each, starting at ``offset``."""

    def __init__(self, counts: np.ndarray, capacity: int, groups: int = GROUPS):
        self.capacity, self.sequences = capacity, 0
        self.left = counts.astype(np.int64).copy()
        self.next = np.zeros(capacity + 1, np.int64)
        self.ranges: list[tuple[int, int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # free space: [(first sequence, how many)]
        self.spaces: list[int] = []
        self._place_large(groups)
        self._best_fit()

    def _put(self, length: int, documents: int, sequence: int, per_sequence: int, offset: int) -> None:
        first = int(self.next[length])
        self.ranges.append((length, first, first + documents, sequence, per_sequence, offset))
        self.next[length] += documents
        self.left[length] -= documents

    def _release(self, space: int, sequence: int, many: int) -> None:
        if space and many:
            if space not in self.open:
                self.open[space] = []
                insort(self.spaces, space)
            self.open[space].append((sequence, many))

    def _place_large(self, groups: int) -> None:
        grouped = length_groups(self.left, self.capacity // SMALL + 1, groups)
        if not grouped:
            return
        demand = np.array([float(sum(self.left[n] for n in g)) for g in grouped])
        for combination, times in solve_combinations([g[0] for g in grouped], demand, self.capacity):
            # Sequences of one combination, split where the lengths of the documents taken change.
            runs = [(self.sequences, times, 0)]
            self.sequences += times
            for g in np.repeat(np.arange(len(grouped)), combination):
                after = []
                for sequence, many, used in runs:
                    while many:
                        length = next(n for n in grouped[g] if self.left[n])
                        take = min(many, int(self.left[length]))
                        self._put(length, take, sequence, 1, used)
                        after.append((sequence, take, used + length))
                        sequence, many = sequence + take, many - take
                runs = after
            for sequence, many, used in runs:
                self._release(self.capacity - used, sequence, many)

    def _best_fit(self) -> None:
        """Longest first, each document into the fullest sequence that still holds it."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                documents = int(self.left[length])
                at = bisect_left(self.spaces, length)
                if at == len(self.spaces):
                    fit = self.capacity // length
                    self._release(self.capacity, self.sequences, -(-documents // fit))
                    self.sequences += -(-documents // fit)
                    continue
                space = self.spaces[at]
                sequence, many = self.open[space].pop()
                if not self.open[space]:
                    del self.open[space], self.spaces[at]
                fit = min(space // length, documents)
                used = min(many, documents // fit)
                self._put(length, used * fit, sequence, fit, self.capacity - space)
                self._release(space - fit * length, sequence, used)
                self._release(space, sequence + used, many - used)

    def table(self) -> np.ndarray:
        """The ranges sorted by length and first document, one column per field."""
        return np.array(sorted(self.ranges), np.int64).reshape(-1, 6)
