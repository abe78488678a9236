"""Hierarchical navigable small-world graphs of unit vectors, searched in batches.

Each layer holds a sixteenth of the one below. A search starts at the best nodes
of the small top layer and keeps, per query, a beam of the best nodes so far,
whose neighbours it looks at next. Neighbours are chosen to lie in different
directions, so that dense groups stay connected to the rest.
"""

from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 16  # chosen for a new node, and again when a node has twice as many
BUILD_BEAM = 32
EXACT = 1024  # up to so many nodes a layer is searched in full
_AT_ONCE = 4
_CELLS = 1 << 24
_ROWS = 256  # whose candidates are compared with each other at once


def _similar(x: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.matmul(x.take(nodes, 0), queries[:, :, None])[:, :, 0]


def _diverse(x: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to NEIGHBOURS of each row's candidates (-1: none), nearest first, skipping
    those nearer to a chosen one than to the row's own vector; free places are
    filled with the nearest skipped ones."""
    order = np.argsort(-near, 1)
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    rows, width = nodes.shape
    taken = np.zeros((rows, width), bool)
    step = max(1, min(_ROWS, _CELLS // (width * max(width, x.shape[1]))))  # a node that many point to has very many candidates
    for low in range(0, rows, step):
        vectors = x.take(nodes[low:low + step], 0)
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        some, own, chosen = nodes[low:low + step], near[low:low + step], taken[low:low + step]
        closest = np.full(some.shape, -2.0, np.float32)  # to any chosen neighbour
        count = np.zeros(len(some), int)
        for k in range(width):
            take = (some[:, k] >= 0) & (closest[:, k] < own[:, k]) & (count < NEIGHBOURS)
            chosen[take, k] = True
            count += take
            np.maximum(closest, between[:, k], out=closest, where=take[:, None])
    rank = np.argsort(np.where(taken, 0, np.where(nodes >= 0, 1, 2)), 1, kind="stable")[:, :NEIGHBOURS]
    out = np.full((rows, 2 * NEIGHBOURS), -1, np.int32)
    out[:, :rank.shape[1]] = np.take_along_axis(nodes, rank, 1)
    return out


@dataclass
class Graph:
    """``layers[0]`` has all nodes; each layer maps its nodes to neighbours."""
    x: np.ndarray
    layers: list[np.ndarray]
    tops: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query the best nodes found and their similarity, best first; -1 fills up."""
        step = max(1, min(512, _CELLS // max(1, len(self.x))))
        parts = [self._search(queries[i:i + step], beam) for i in range(0, len(queries), step)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries, beam):
        near = queries @ self.x[self.tops].T
        best = np.argsort(-near, 1)[:, :_AT_ONCE]
        nodes, near = self.tops[best].astype(np.int32), np.take_along_axis(near, best, 1)
        for level in range(len(self.layers) - 1, -1, -1):
            nodes, near = self._walk(self.layers[level], queries, nodes, near, beam if level == 0 else BUILD_BEAM)
        return nodes, near

    def _walk(self, layer, queries, nodes, near, beam):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.x) + 1), bool)
        seen[:, -1] = True
        seen[rows, nodes] = True
        opened = nodes < 0
        while not opened.all():
            pick = np.argsort(opened, 1, kind="stable")[:, :_AT_ONCE]
            fresh = ~np.take_along_axis(opened, pick, 1)
            np.put_along_axis(opened, pick, True, 1)
            found = np.where(fresh[:, :, None], layer[np.take_along_axis(nodes, pick, 1)], -1).reshape(len(queries), -1)
            found.sort(1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            score = np.where(found >= 0, _similar(self.x, queries, found), np.float32(-2))
            nodes, near = np.concatenate([nodes, found], 1), np.concatenate([near, score], 1)
            opened = np.concatenate([opened, found < 0], 1)
            order = np.argsort(-near, 1, kind="stable")[:, :beam]
            nodes, near, opened = (np.take_along_axis(a, order, 1) for a in (nodes, near, opened))
        return nodes, near


def build(x: np.ndarray, seed: int = 0) -> Graph:
    """The graph of unit vectors ``x``; equal input gives an equal graph."""
    order = np.random.default_rng(seed).permutation(len(x)).astype(np.int32)
    sizes = [len(x)]
    while sizes[-1] > EXACT:
        sizes.append(max(1, sizes[-1] // 16))
    graph = Graph(x, [], order[:sizes[-1]])
    layers: list[np.ndarray] = []
    for size in sizes[::-1][1:] if len(sizes) > 1 else []:
        layer = np.full((len(x), 2 * NEIGHBOURS), -1, np.int32)
        layers.insert(0, layer)
        graph.layers = layers
        done = 0
        while done < size:
            new = order[done:min(size, max(EXACT, 2 * done), done + 1024)]
            near = x[new] @ x[new].T
            np.fill_diagonal(near, -2)
            best = np.argsort(-near, 1)[:, :BUILD_BEAM]
            nodes, near = new[best], np.take_along_axis(near, best, 1)
            if done:
                old, score = graph.search(x[new], BUILD_BEAM)
                old = np.where((old == new[:, None]), -1, old)
                nodes, near = np.concatenate([nodes, old], 1), np.concatenate([near, np.where(old >= 0, score, -2)], 1)
            nodes[near <= -2] = -1
            nodes, near = _once(nodes, near)
            layer[new] = _diverse(x, nodes, near)
            _link_back(x, layer, new)
            done += len(new)
    return graph


def _once(nodes, near):
    """Each candidate once per row."""
    order = np.argsort(nodes, 1, kind="stable")
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    again = np.zeros(nodes.shape, bool)
    again[:, 1:] = nodes[:, 1:] == nodes[:, :-1]
    nodes = np.where(again, -1, nodes)
    return nodes, np.where(nodes < 0, np.float32(-2), near)


def _link_back(x, layer, new):
    """Neighbours of new nodes get a link to them; those with too many links keep the best."""
    links = layer[new]
    at, place = np.nonzero(links >= 0)
    source, target = new[at], links[at, place]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, begin, count = np.unique(target, return_index=True, return_counts=True)
    before = (layer[nodes] >= 0).sum(1)
    width = 2 * NEIGHBOURS
    wide = np.full((len(nodes), max(width, int((before + count).max(initial=0)))), -1, np.int32)
    wide[:, :width] = layer[nodes]
    wide[np.repeat(np.arange(len(nodes)), count), np.repeat(before - begin, count) + np.arange(len(target))] = source
    full = before + count > width
    layer[nodes[~full]] = wide[~full, :width]
    step = max(1, min(4096, _CELLS // (wide.shape[1] * x.shape[1])))
    for low in range(0, int(full.sum()), step):
        some, both = nodes[full][low:low + step], wide[full][low:low + step]
        layer[some] = _diverse(x, *_once(both, _similar(x, x[some], both)))
