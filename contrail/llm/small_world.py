"""Hierarchical navigable small-world graphs over unit vectors, searched many queries at a time.

Nodes are numbered by falling level, so every layer holds the first so many
nodes. Nodes enter a layer in groups; each finds its neighbours by a beam
search of the layer as it stands, from where the layers above lead to.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 48
EXPANDED = 4
QUERY_BLOCK = 512
FIRST_NODES = 64


def level_order(n: int, seed: int = 7) -> tuple[np.ndarray, list[int]]:
    """A seeded order of ``n`` nodes, and the number of nodes in each layer from the lowest up."""
    order = np.random.default_rng(seed).permutation(n)
    layers = [n]
    while layers[-1] > FIRST_NODES:
        layers.append(layers[-1] // NEIGHBOURS + 1)
    return order, layers


def beam_search(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """``(nodes, similarities)`` of the ``beam`` best nodes found per query; -1 where there are fewer."""
    q = len(queries)
    every = np.arange(q)[:, None]
    seen = np.zeros((q, len(links) + 1), bool)
    seen[:, -1] = True
    nodes = np.full((q, beam), -1)
    scores = np.full((q, beam), -np.inf, np.float32)
    done = np.ones((q, beam), bool)
    new = entries
    while True:
        fresh = ~seen[every, new]
        seen[every, new] = True
        # A node may come twice within one step.
        order = np.argsort(new, axis=1)
        ranked = np.take_along_axis(new, order, 1)
        repeats = np.zeros_like(fresh)
        np.put_along_axis(repeats, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
        found = np.where(fresh & ~repeats, np.einsum("qd,qmd->qm", queries, vectors[new]), -np.inf)
        scores, nodes = np.concatenate([scores, found], 1), np.concatenate([nodes, new], 1)
        done = np.concatenate([done, found == -np.inf], 1)
        best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        scores, nodes, done = (np.take_along_axis(x, best, 1) for x in (scores, nodes, done))
        waiting = np.where(done, -np.inf, scores)
        if not (~done).any():
            return np.where(scores > -np.inf, nodes, -1), scores
        width = min(EXPANDED, beam)
        at = np.argpartition(-waiting, width - 1, axis=1)[:, :width]
        chosen = np.take_along_axis(waiting, at, 1) > -np.inf
        np.put_along_axis(done, at, True, 1)
        nearest = np.where(chosen, np.take_along_axis(nodes, at, 1), len(links))
        new = np.concatenate([links, np.full((1, links.shape[1]), -1)])[nearest].reshape(q, -1)


def _descend(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Entry nodes for the layer below those given (top layer first)."""
    entries = np.zeros((len(queries), 1), int)
    for links in layers:
        entries = beam_search(links, vectors, queries, entries, 4)[0]
    return entries


def _connect(links: np.ndarray, vectors: np.ndarray, node: int, candidates: np.ndarray) -> None:
    """Give ``node`` its neighbours: near ones that are not nearer to one another."""
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != node)])
    near = vectors[candidates] @ vectors[node]
    order = np.argsort(-near, kind="stable")[:3 * NEIGHBOURS]
    candidates, near = candidates[order], near[order]
    between = vectors[candidates] @ vectors[candidates].T
    chosen: list[int] = []
    for i in range(len(candidates)):
        if len(chosen) < links.shape[1] and (not chosen or between[i, chosen].max() < near[i]):
            chosen.append(i)
    rest = [i for i in range(len(candidates)) if i not in set(chosen)]
    chosen += rest[:max(0, NEIGHBOURS // 2 - len(chosen))]
    links[node] = -1
    links[node, :len(chosen)] = candidates[chosen]


def build(vectors: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Neighbour tables, top layer first, for vectors in level order."""
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * NEIGHBOURS), -1)
        ready = min(size, FIRST_NODES)
        for node in range(ready):
            _connect(links, vectors, node, np.arange(ready))
        while ready < size:
            upto = min(size, ready + min(QUERY_BLOCK, max(16, ready // 2)))
            queries = vectors[ready:upto]
            found = beam_search(links[:ready], vectors, queries, _descend(layers, vectors, queries)
                                if layers and len(layers[-1]) <= ready else np.zeros((len(queries), 1), int), BUILD_BEAM)[0]
            # Nodes that enter together may be neighbours as well.
            beside = np.argsort(-(queries @ queries.T), axis=1)[:, :NEIGHBOURS + 1] + ready
            back: dict[int, list[int]] = {}
            for k in range(len(queries)):
                _connect(links, vectors, ready + k, np.concatenate([found[k], beside[k]]))
                for other in links[ready + k].tolist():
                    if other >= 0:
                        back.setdefault(other, []).append(ready + k)
            for other, more in back.items():
                have = links[other]
                have = have[have >= 0]
                more = [m for m in more if m not in set(have.tolist())]
                if len(have) + len(more) <= links.shape[1]:
                    links[other, len(have):len(have) + len(more)] = more
                else:
                    _connect(links, vectors, other, np.concatenate([have, more]))
            ready = upto
        layers.append(links)
    return layers


def near_nodes(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, least: float | np.ndarray,
               beam: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, node)`` pairs of similarity ``least`` or more that the search finds.

    ``least`` is one limit or one for each query.
    A query whose beam ends while still above ``least`` is searched again with
    a wider one. A beam as wide as a good part of the graph is a plain scan.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    least = np.broadcast_to(np.asarray(least, np.float32), len(queries))
    for start in range(0, len(queries), QUERY_BLOCK):
        open_, width = np.arange(start, min(start + QUERY_BLOCK, len(queries))), beam
        entries = _descend(layers[:-1], vectors, queries[open_]) if width * 8 < len(vectors) else None
        while len(open_) and width * 8 < len(vectors):
            nodes, scores = beam_search(layers[-1], vectors, queries[open_], entries, width)
            full = scores.min(1) >= least[open_]
            q, k = np.nonzero((scores >= least[open_, None]) & ~full[:, None])
            found.append((open_[q], nodes[q, k]))
            open_, entries, width = open_[full], entries[full], width * 4
        if len(open_):
            q, node = np.nonzero(queries[open_] @ vectors.T >= least[open_, None])
            found.append((open_[q], node))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2
