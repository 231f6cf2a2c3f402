"""A paged M-tree over vectors, searched best-first for the highest inner products.

Vectors of length up to M get one more component that brings them all to
length M. The inner product with a query then falls strictly with the
distance, so the triangle inequality bounds scores: a node with centre c and
radius r holds nothing nearer to q than d(q, c) - r, and the stored distance
from its parent's centre bounds d(q, c) before it is computed.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings them to the common length."""
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


class Page:
    """Vectors around a centre, with their distances from it."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, centre: np.ndarray, parent: np.ndarray):
        self.centre, away = centre, distances(points, centre)
        order = np.argsort(away, kind="stable")
        self.ids, self.points, self.away = ids[order], points[order], away[order]
        self.radius, self.from_parent = float(away.max()), float(np.sqrt(((centre - parent) ** 2).sum()))


def build_pages(ids: np.ndarray, points: np.ndarray, parent: np.ndarray, page: int = 64) -> list[Page]:
    """Split the vectors of a node into pages around evenly drawn centres."""
    centres = np.unique(points[:: max(page, 1)], axis=0)
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    nearest = squares.argmin(axis=1)
    order = np.argsort(nearest, kind="stable")
    bounds = np.flatnonzero(np.diff(nearest[order], prepend=-1, append=-1))
    pages = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        for at in range(start, end, 4 * page):
            rows = order[at : min(at + 4 * page, end)]
            pages.append(Page(ids[rows], points[rows], centres[nearest[rows[0]]], parent))
    return pages


def search(pages: list[Page], own_id: int, query: np.ndarray, from_parent: float, longest: float, k: int, floor: float) -> list[tuple[int, int]]:
    """Up to k best (score, id) among the pages scoring at least ``floor``, ties to smaller ids; the query's own id is left out."""
    reach = float(query @ query) + longest**2
    slack = 1 + 1e-9 * reach
    score_at = lambda distance: (reach - max(distance, 0.0) ** 2) / 2 + slack
    target = np.append(query, 0.0)
    # Nearest possible page first: (least distance, page, distance from its centre once computed).
    todo = [(max(abs(from_parent - p.from_parent) - p.radius, 0.0), n, -1.0) for n, p in enumerate(pages)]
    heapify(todo)
    best: list[tuple[int, int]] = []
    while todo:
        least, n, centre = heappop(todo)
        if score_at(least) < floor:
            break
        page = pages[n]
        if centre < 0:
            centre = float(np.sqrt(((page.centre - target) ** 2).sum()))
            heappush(todo, (max(centre - page.radius, least), n, centre))
            continue
        # Vectors whose stored distance rules them out are never compared.
        limit = np.sqrt(max(reach - 2 * (floor - slack), 0.0)) if floor > -np.inf else np.inf
        first, last = np.searchsorted(page.away, [centre - limit, centre + limit + 1e-9])
        scores = page.points[first:last, :-1] @ query
        kept = (scores >= floor) & (page.ids[first:last] != own_id)
        best += zip(scores[kept].astype(np.int64).tolist(), page.ids[first:last][kept].tolist(), strict=True)
        best = sorted(best, key=lambda found: (-found[0], found[1]))[:k]
        if len(best) == k:
            floor = max(floor, best[-1][0])
    return best
