"""Search graphs over the vectors of one shard.

A graph links each vector to a few others, and a search walks it: it keeps the
nearest vectors seen so far, its beam, and looks at the neighbours of those not yet
looked at. Searches for many queries advance side by side. All vectors here have unit
length, so the largest inner product is the smallest distance.
"""

from __future__ import annotations

import numpy as np

#: Queries that advance together, and beam members that each looks at in one step.
SIDE_BY_SIDE = 128
STEP = 4


def beam_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the nearest vectors found for each query, and their inner products, nearest first.

    ``links`` holds the neighbours of each vector (-1: none) and ``starts`` a few rows for
    each query. Places that stay free hold row -1 and product -inf.
    """
    found = np.full((len(queries), width), -1, np.int64)
    near = np.full((len(queries), width), -np.inf, np.float32)
    for at in range(0, len(queries), SIDE_BY_SIDE):
        part = slice(at, at + SIDE_BY_SIDE)
        found[part], near[part] = _advance(vectors, links, queries[part], starts[part], width)
    return found, near


def _advance(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple:
    m = len(queries)
    found = np.full((m, width), -1, np.int64)
    near = np.full((m, width), -np.inf, np.float32)
    fresh = np.zeros((m, width), bool)
    seen = np.zeros((m, len(vectors) + 1), bool)  # the last column stands for no vector
    seen[:, -1] = True
    row, new = np.arange(m), starts
    while len(row):
        # Of equal rows among the new ones, all but one are left out.
        new = np.sort(new, axis=1)
        known = seen[row[:, None], new]
        known[:, 1:] |= new[:, 1:] == new[:, :-1]
        new = np.where(known, -1, new)
        seen[row[:, None], new] = True
        product = np.einsum("akd,ad->ak", vectors[new], queries[row])
        product[known] = -np.inf
        every = np.concatenate([near[row], product], axis=1)
        best = np.argpartition(-every, width - 1, axis=1)[:, :width]
        near[row] = np.take_along_axis(every, best, 1)
        found[row] = np.take_along_axis(np.concatenate([found[row], new], axis=1), best, 1)
        open_ = np.take_along_axis(np.concatenate([fresh[row], ~known], axis=1), best, 1)
        waiting = np.where(open_, near[row], -np.inf)
        step = min(STEP, width)
        next_ = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        looked = np.take_along_axis(waiting, next_, 1) > -np.inf
        np.put_along_axis(open_, next_, False, 1)
        fresh[row] = open_
        from_ = np.where(looked, np.take_along_axis(found[row], next_, 1), -1)
        more = looked.any(1)
        row, from_ = row[more], from_[more]
        new = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(row), step * links.shape[1])
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def diverse_neighbours(
    vectors: np.ndarray, rows: np.ndarray, pool: np.ndarray, degree: int, relaxations: tuple[float, ...]
) -> np.ndarray:
    """Up to ``degree`` neighbours for each of ``rows`` from its ``pool`` (-1: none).

    Nearest first, a candidate is kept unless a kept one lies nearer to it, by the factor
    of relaxation, than the row does. Later relaxations fill up what earlier ones left.
    """
    out = np.full((len(rows), degree), -1, np.int64)
    for at in range(0, len(rows), SIDE_BY_SIDE):
        part = slice(at, at + SIDE_BY_SIDE)
        out[part] = _pruned(vectors, rows[part], pool[part], degree, relaxations)
    return out


def _pruned(vectors: np.ndarray, rows: np.ndarray, pool: np.ndarray, degree: int, relaxations: tuple[float, ...]) -> np.ndarray:
    pool = np.sort(pool, axis=1)
    no = (pool < 0) | (pool == rows[:, None])
    no[:, 1:] |= pool[:, 1:] == pool[:, :-1]
    away = 2 - 2 * np.einsum("akd,ad->ak", vectors[pool], vectors[rows])
    away[no] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    pool, away = np.take_along_axis(pool, order, 1), np.take_along_axis(away, order, 1)
    members = vectors[pool]
    between = 2 - 2 * np.matmul(members, members.transpose(0, 2, 1))
    kept = np.full((len(rows), degree), -1, np.int64)
    count = np.zeros(len(rows), np.int64)
    free = away < np.inf
    each = np.arange(len(rows))
    for relaxation in relaxations:
        open_ = free.copy()
        for k in range(degree):  # what was kept under an earlier relaxation rules out candidates under this one
            had = k < count
            if had.any():
                place = (pool[had] == kept[had, k][:, None]).argmax(1)
                open_[had] &= relaxation**2 * between[each[had], place] > away[had]
        while True:
            go = open_.any(1) & (count < degree)
            if not go.any():
                break
            row, place = each[go], open_[go].argmax(1)
            kept[row, count[row]] = pool[row, place]
            count[row] += 1
            free[row, place] = False
            open_[row] &= relaxation**2 * between[row, place] > away[row]
            open_[row, place] = False
    return kept


def link_back(
    vectors: np.ndarray, links: np.ndarray, rows: np.ndarray, degree: int, relaxations: tuple[float, ...]
) -> None:
    """Links the neighbours of ``rows`` back to them, and prunes those that have too many."""
    to, from_ = links[rows].ravel(), np.repeat(rows, links.shape[1])
    to, from_ = to[to >= 0], from_[to >= 0]
    order = np.argsort(to, kind="stable")
    to, from_ = to[order], from_[order]
    ends, starts, counts = np.unique(to, return_index=True, return_counts=True)
    # Rows with few new links are pruned in one go, so that one with thousands doesn't widen all pools.
    for low, high in ((0, degree), (degree, 8 * degree), (8 * degree, len(vectors))):
        some = (counts > low) & (counts <= high)
        for at in range(0, int(some.sum()), SIDE_BY_SIDE):
            part = np.flatnonzero(some)[at : at + SIDE_BY_SIDE]
            width = int(counts[part].max())
            place = np.arange(width)
            own = place < counts[part][:, None]
            back = np.where(own, from_[np.minimum(starts[part][:, None] + place, len(from_) - 1)], -1)
            if width > 8 * degree:  # of very many, the nearest
                near = np.where(back >= 0, np.einsum("akd,ad->ak", vectors[back], vectors[ends[part]]), -np.inf)
                back = np.take_along_axis(back, np.argsort(-near, axis=1)[:, : 8 * degree], 1)
            links[ends[part]] = diverse_neighbours(
                vectors, ends[part], np.concatenate([links[ends[part]], back], axis=1), degree, relaxations
            )


def insert(
    vectors: np.ndarray, links: np.ndarray, rows: np.ndarray, starts: np.ndarray, width: int, relaxations: tuple[float, ...]
) -> None:
    """Links new ``rows`` to diverse ones among those that a search from ``starts`` finds, and back."""
    found, _ = beam_search(vectors, links, vectors[rows], starts, width)
    links[rows] = diverse_neighbours(vectors, rows, found, links.shape[1], relaxations)
    link_back(vectors, links, rows, links.shape[1], relaxations)


def nearest_of(vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of a few ``rows`` that lie nearest to each query."""
    k = min(k, len(rows))
    return rows[np.argpartition(-(queries @ vectors[rows].T), k - 1, axis=1)[:, :k]]
