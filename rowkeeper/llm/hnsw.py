"""Hierarchical navigable small-world graphs over vectors, as flat neighbour arrays.

Nearness is the inner product. A further component gives all indexed vectors
the same length, so that the nearest by inner product are also the nearest by
angle, which is what links in the graph need; queries have 0 there.

Nodes are in order of their highest layer, so each layer holds the first so
many nodes. Nodes are inserted, and queries answered, many at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Links of a node in the lowest layer (half as many above), and how many candidates a search keeps.
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 32, 64, 300
#: Nodes or queries handled together, and candidates whose links are followed at once.
TOGETHER, FOLLOW = 256, 4


class Graph(NamedTuple):
    """``layers[k][i]`` are the neighbours of node ``i`` in layer ``k``; -1 fills up."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes of each query that a search from its entry finds, nearest first."""
    n, size = len(queries), len(links) + 1
    # what each query has met, one query after the other; the last place of each stands for a missing link, -1
    seen = np.zeros(n * size, bool)
    seen[size - 1::size] = True
    seen[np.arange(n) * size + entries] = True
    # candidates, with room for those that one step adds; ``open_`` is the distance of those not followed yet
    most = width + FOLLOW * links.shape[1]
    nodes = np.full((n, most), -1, np.int32)
    far = np.full((n, most), np.inf, np.float32)
    nodes[:, 0], far[:, 0] = entries, -np.einsum("nd,nd->n", queries, vectors[entries])
    open_ = far.copy()
    all_nodes, all_far = nodes[:, :width].copy(), far[:, :width].copy()
    active = np.arange(n)
    while len(active):
        rows = np.arange(len(active))
        found = np.full((len(active), FOLLOW, links.shape[1]), -1)
        for k in range(FOLLOW):
            # each query follows its nearest candidate that it hasn't followed yet
            pick = open_[:, :width].argmin(axis=1)
            some = open_[rows, pick] < np.inf
            found[some, k] = links[nodes[rows[some], pick[some]]]
            open_[rows, pick] = np.inf
        met = (found.reshape(len(active), -1) + active[:, None] * size).ravel()
        met = np.sort(met[~seen.take(met)])
        met = met[np.diff(met, prepend=-1) > 0]
        seen[met] = True
        query = met // size
        node = met - query * size
        score = -np.einsum("nd,nd->n", queries.take(query, axis=0), vectors.take(node, axis=0))
        # only nodes nearer than the farthest candidate take its place
        row = np.searchsorted(active, query)
        nearer = score < far[:, :width].max(axis=1)[row]
        row, node, score = row[nearer], node[nearer], score[nearer]
        if len(row):
            count = np.bincount(row, minlength=len(active))
            column = width + np.arange(len(row)) - (np.cumsum(count) - count)[row]
            upto = width + count.max()
            far[:, width:upto] = open_[:, width:upto] = np.inf
            nodes[row, column], far[row, column], open_[row, column] = node, score, score
            best = np.argpartition(far[:, :upto], width - 1, axis=1)[:, :width] + rows[:, None] * most
            for x in (nodes, far, open_):
                x[:, :width] = x.take(best)
        ended = open_[:, :width].min(axis=1) == np.inf
        if ended.any():
            all_nodes[active[ended]], all_far[active[ended]] = nodes[ended, :width], far[ended, :width]
            active, nodes, far, open_ = (x[~ended] for x in (active, nodes, far, open_))
    order = np.argsort(all_far, axis=1, kind="stable")
    near = -np.take_along_axis(all_far, order, 1)
    return np.where(near > -np.inf, np.take_along_axis(all_nodes, order, 1), -1), near


def _spread(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of candidates, nearest first, those that are nearer to the query than to any chosen before."""
    some = vectors[np.maximum(nodes, 0)]
    between = some @ some.transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, bool)
    closest = np.full(nodes.shape, -np.inf, np.float32)
    count = np.zeros(len(nodes), int)
    for c in range(nodes.shape[1]):
        take = (nodes[:, c] >= 0) & (near[:, c] > closest[:, c]) & (count < most)
        chosen[:, c] = take
        count += take
        closest = np.where(take[:, None], np.maximum(closest, between[:, c]), closest)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(chosen, order, 1), np.take_along_axis(nodes, order, 1), -1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, targets: np.ndarray) -> None:
    """Give each target a link to its new neighbour; a full list keeps the well-spread ones."""
    order = np.argsort(targets, kind="stable")
    new, targets = new[order], targets[order]
    first = np.searchsorted(targets, targets)
    turn = np.arange(len(targets)) - first
    for k in range(int(turn.max(initial=-1)) + 1):
        node, to = new[turn == k], targets[turn == k]
        free = (links[to] < 0).sum(axis=1)
        room = free > 0
        links[to[room], links.shape[1] - free[room]] = node[room]
        node, to = node[~room], to[~room]
        if len(to):
            both = np.concatenate((links[to], node[:, None]), 1)
            near = np.einsum("nd,nkd->nk", vectors[to], vectors[both])
            order = np.argsort(-near, axis=1)
            links[to] = _spread(vectors, np.take_along_axis(both, order, 1), np.take_along_axis(near, order, 1), links.shape[1])


def build(vectors: np.ndarray, seed: int = 1) -> tuple[Graph, np.ndarray]:
    """The graph of some vectors, and the order in which it holds them."""
    n = len(vectors)
    lengths = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))
    top = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS / 2)).astype(int)
    order = np.argsort(-top, kind="stable")
    top = top[order]
    vectors = np.concatenate((vectors, rest[:, None]), 1).astype(np.float32)[order]
    layers: list[np.ndarray] = []
    for layer in range(int(top.max(initial=0)), -1, -1):
        size = int((top >= layer).sum())
        links = np.full((size, LINKS if layer == 0 else LINKS // 2), -1)
        at = 1
        while at < size:
            upto = min(size, at + min(at, TOGETHER))
            own = vectors[at:upto]
            entries = _enter(vectors, layers, own)
            entries[entries >= at] = 0  # a node of the layer above that isn't in this one yet
            nodes, near = _search(vectors, links[:at], own, entries, min(BUILD_WIDTH, at))
            # nodes inserted together are candidates for each other, too
            among = own @ own.T
            among[np.triu_indices(len(own))] = -np.inf
            some = np.argsort(-among, axis=1)[:, :BUILD_WIDTH // 2]
            extra = np.take_along_axis(among, some, 1)
            nodes = np.concatenate((nodes, np.where(extra > -np.inf, some + at, -1)), 1)
            near = np.concatenate((near, extra), 1)
            best = np.argsort(-near, axis=1)[:, :BUILD_WIDTH]
            found = _spread(vectors, np.take_along_axis(nodes, best, 1), np.take_along_axis(near, best, 1), links.shape[1] // 2)
            links[at:upto, :found.shape[1]] = found
            row, column = np.nonzero(found >= 0)
            _link_back(vectors, links, row + at, found[row, column])
            at = upto
        layers.insert(0, links)
    return Graph(vectors, layers), order


def _enter(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest node that a narrow search down the given layers finds."""
    entries = np.zeros(len(queries), np.int64)
    for links in reversed(layers):
        entries = _search(vectors, links, queries, entries, min(FOLLOW, len(links)))[0][:, 0]
    return entries


def search(graph: Graph, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """Nodes near each query, nearest first, filled up with -1."""
    queries = np.concatenate((queries, np.zeros((len(queries), 1))), 1).astype(np.float32)
    found = [np.full((0, width), -1)]
    for at in range(0, len(queries), TOGETHER):
        some = queries[at:at + TOGETHER]
        nodes, _ = _search(graph.vectors, graph.layers[0], some, _enter(graph.vectors, graph.layers[1:], some),
                           min(width, len(graph.vectors)))
        found.append(np.pad(nodes, ((0, 0), (0, width - nodes.shape[1])), constant_values=-1))
    return np.concatenate(found)
