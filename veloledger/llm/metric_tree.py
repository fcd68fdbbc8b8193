"""Metric trees by the anchors hierarchy, and finding the nearest of a few centres for all their points.

A tree is built middle-out. Anchors, about as many as the square root of the
number of points, take over the points that lie nearer to them than to earlier
ones. Neighbouring anchors are then merged into ever larger balls up to the
root, and the points of each anchor become a tree of their own. Every ball
keeps the sum and the number of its points.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

#: Points of a ball that isn't divided, at most.
LEAF_POINTS = 16


class Tree(NamedTuple):
    """Balls by number, the root last. Ball b has the points ``order[start[b]:stop[b]]``."""
    points: np.ndarray   # whole numbers
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    children: np.ndarray  # two balls each, or -1
    middle: np.ndarray
    radius: np.ndarray
    total: np.ndarray    # exact sum of the points

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Tree:
        with np.load(io.BytesIO(data)) as stored:
            return cls(**stored)


def anchors(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Positions of the points of each anchor; every point belongs to its nearest one."""
    pivots = points[:1]
    owner, far = np.zeros(len(points), int), np.sqrt(((points - pivots[0]) ** 2).sum(axis=1))
    while len(pivots) < most:
        new = int(far.argmax())
        if far[new] == 0:
            break
        pivot = points[new]
        # Only points farther from their anchor than half way to the new one can be nearer to that.
        half = np.sqrt(((pivots - pivot) ** 2).sum(axis=1)) / 2
        near = np.flatnonzero(far >= half[owner])
        distance = np.sqrt(((points[near] - pivot) ** 2).sum(axis=1))
        taken = distance < far[near]
        owner[near[taken]], far[near[taken]] = len(pivots), distance[taken]
        pivots = np.concatenate([pivots, pivot[None]])
    by_owner = np.argsort(owner, kind="stable")
    return [part for part in np.split(by_owner, np.cumsum(np.bincount(owner, minlength=len(pivots)))[:-1]) if len(part)]


class _Builder:
    def __init__(self, points: np.ndarray):
        self.points, self.order, self.balls = points.astype(float), [], []

    def _ball(self, rows: np.ndarray, children: tuple[int, int]) -> int:
        own = self.points[rows]
        middle = own.mean(axis=0)
        self.balls.append((rows, children, middle, float(np.sqrt(((own - middle) ** 2).sum(axis=1).max()))))
        return len(self.balls) - 1

    def build(self, rows: np.ndarray) -> int:
        """The ball of ``rows``, after all balls inside it."""
        parts = anchors(self.points[rows], int(np.ceil(np.sqrt(len(rows))))) if len(rows) > LEAF_POINTS else []
        if len(parts) < 2:
            return self._ball(rows, (-1, -1))
        open_balls = [self.build(rows[part]) for part in parts]
        middles = np.array([self.balls[b][2] for b in open_balls])
        radii = np.array([self.balls[b][3] for b in open_balls])
        # Radius of a ball around each two balls; the tightest two are merged.
        around = np.sqrt(((middles[:, None] - middles) ** 2).sum(axis=2)) + radii[:, None] + radii
        np.fill_diagonal(around, np.inf)
        for _ in range(len(parts) - 1):
            a, b = divmod(int(around.argmin()), len(parts))
            merged = self._ball(np.concatenate([self.balls[open_balls[a]][0], self.balls[open_balls[b]][0]]),
                                (open_balls[a], open_balls[b]))
            open_balls[a], (_, _, middles[a], radii[a]) = merged, self.balls[merged]
            around[b], around[:, b] = np.inf, np.inf
            open_now = np.isfinite(around[a])
            around[a, open_now] = (np.sqrt(((middles[open_now] - middles[a]) ** 2).sum(axis=1)) + radii[open_now] + radii[a])
            around[open_now, a] = around[a, open_now]
        return open_balls[a]


def build_tree(points: np.ndarray) -> Tree:
    """A tree of ``points``, rows of whole numbers; there must be one at least."""
    made = _Builder(points)
    made.build(np.arange(len(points)))
    rows, children, middle, radius = zip(*made.balls)
    # The points of a merged ball are those of its children in turn, so all balls are ranges of the root's.
    place = np.empty(len(points), int)
    place[rows[-1]] = np.arange(len(points))
    start = np.array([place[r[0]] for r in rows])
    return Tree(points, rows[-1], start, start + [len(r) for r in rows], np.array(children), np.array(middle),
                np.array(radius), np.array([points[r].sum(axis=0) for r in rows]))


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each point (ties: the first), and sums and numbers of points by entry.

    Each ball inherits the entries that its parent couldn't rule out, and rules
    out those that are farther than another one from every place in the ball.
    A ball with one entry left belongs to it whole.
    """
    found = np.empty(len(tree.points), int)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    places = entries.astype(float)
    apart = np.sqrt(((places[:, None] - places) ** 2).sum(axis=2))
    balls = np.array([len(tree.start) - 1])
    # An entry equal to an earlier one never wins.
    listed = ~np.triu(apart == 0, 1).any(axis=0)[None]
    while len(balls):
        far = ((tree.middle[balls][:, None] - places) ** 2).sum(axis=2)
        best = np.where(listed, far, np.inf).argmin(axis=1)
        least = far[np.arange(len(balls)), best][:, None]
        # The least lead of the best entry over another one, at any place in the ball.
        lead = far - least - 2 * tree.radius[balls][:, None] * apart[best]
        listed = listed & (lead <= 1e-9 * (far + least + tree.radius[balls][:, None] ** 2) + 1e-6)
        listed[np.arange(len(balls)), best] = True
        owned = listed.sum(axis=1) == 1
        for ball, entry in zip(balls[owned], best[owned]):
            found[tree.order[tree.start[ball]:tree.stop[ball]]] = entry
        np.add.at(sums, best[owned], tree.total[balls[owned]])
        np.add.at(counts, best[owned], (tree.stop - tree.start)[balls[owned]])
        leaf = ~owned & (tree.children[balls, 0] < 0)
        for ball, candidates in zip(balls[leaf], listed[leaf]):
            rows, some = tree.order[tree.start[ball]:tree.stop[ball]], np.flatnonzero(candidates)
            distance = ((tree.points[rows][:, None] - entries[some]) ** 2).sum(axis=2)
            found[rows] = some[distance.argmin(axis=1)]
            np.add.at(sums, found[rows], tree.points[rows])
            np.add.at(counts, found[rows], 1)
        inner = ~owned & ~leaf
        balls, listed = tree.children[balls[inner]].ravel(), np.repeat(listed[inner], 2, axis=0)
    return found, sums, counts
