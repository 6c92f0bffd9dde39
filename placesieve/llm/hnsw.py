"""A hierarchical navigable small-world (HNSW) graph over the vectors of one shard (Malkov and Yashunin, 2018).

The graph is stored as two flat arrays. The adjacency list of node ``i`` is ``links[offsets[i]:offsets[i + 1]]``,
with ``2 * degree`` slots for level 0 and ``degree`` for each higher level; unused slots hold -1. Nodes are numbered
by descending level, so node 0 is always the entry point. Insertions and searches run in batches, which vectorizes
each hop into a few array operations.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# A beam entry packs the distance, node id and an "expanded" flag into one integer that sorts by distance.
_EMPTY_ENTRY = np.iinfo(np.int64).max
_BATCH_SIZE = 512


def _encode_entries(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distances = np.maximum(1 - similarities, 0).view(np.int32).astype(np.int64)
    return np.where(nodes < 0, _EMPTY_ENTRY, distances << 32 | nodes << 1)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale and add a dimension to give all vectors unit norm, so that maximum inner product is minimum distance."""
    vectors = vectors / np.abs(vectors).max()
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    return (
        np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        / np.sqrt(sq_norms.max())
    ).astype(np.float32)


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    queries = queries / np.abs(queries).max(1, keepdims=True)
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    ).astype(np.float32)


@dataclass(frozen=True)
class HnswGraph:
    """An index for approximate maximum inner product search. All vectors must be finite and non-zero."""

    points: np.ndarray
    offsets: np.ndarray
    links: np.ndarray
    degree: int

    @classmethod
    def load(
        cls, vectors: np.ndarray, offsets: np.ndarray, links: np.ndarray, degree: int
    ) -> Self:
        """Reconstruct a graph from its stored arrays."""
        return cls(_project_to_unit_sphere(vectors), offsets, links, degree)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build a graph from ``vectors``, which should be in random order.

        Levels are assigned by position: the first ``1 / degree`` of each level's nodes are promoted to the next.
        """
        levels = (
            np.log(len(vectors) / np.arange(1, len(vectors) + 1)) / np.log(degree)
        ).astype(int)
        offsets = np.append(0, np.cumsum((levels + 2) * degree))
        graph = cls.load(vectors, offsets, np.full(offsets[-1], -1, np.int32), degree)
        start = 1
        while start < len(vectors):
            batch = np.arange(
                start,
                min(start + min(start // 2 + 1, _BATCH_SIZE), len(vectors)),
                dtype=np.int32,
            )
            graph._insert(batch, levels[batch], beam)
            start += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found for each query, nearest first and padded with -1."""
        points = _normalize_queries(queries)
        entries = self._entrance(points)
        for level in range(self._top_level, -1, -1):
            entries = self._search_level(
                points, entries, level, self.degree if level else beam
            )
        return _decode_node_ids(entries)

    @property
    def _top_level(self) -> int:
        return self.offsets[1] // self.degree - 2

    def _slots(self, nodes: np.ndarray, level: int) -> np.ndarray:
        level_offset = (level + 1) * self.degree if level else 0
        return self.offsets[nodes][:, None] + np.arange(
            level_offset, (level + 2) * self.degree
        )

    def _measure(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _encode_entries(
            (self.points.take(nodes, 0) @ points[:, :, None])[:, :, 0], nodes
        )

    def _entrance(self, points: np.ndarray) -> np.ndarray:
        return self._measure(points, np.zeros((len(points), 1), np.int32))

    def _search_level(
        self, points: np.ndarray, entries: np.ndarray, level: int, beam_width: int
    ) -> np.ndarray:
        """Run a beam search for each point on one level, expanding the nearest unexpanded node until none remain."""
        beams = np.full((len(points), beam_width), _EMPTY_ENTRY)
        beams[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_ENTRY, entries, entries & ~1
        )[:, :beam_width]
        query_ids = np.arange(len(points))
        visited = np.zeros((len(points), len(self.points) + 1), bool)
        visited[query_ids[:, None], _decode_node_ids(beams)] = True
        active_beams = beams
        while True:
            nearest = (active_beams.astype(np.uint8) & 1).argmin(1)
            is_active = active_beams[np.arange(len(active_beams)), nearest] & 1 == 0
            if not is_active.all():
                beams[query_ids] = active_beams
                query_ids = query_ids[is_active]
                active_beams = active_beams[is_active]
                nearest = nearest[is_active]
            if not len(query_ids):
                return beams
            expand_idx = np.arange(len(active_beams)), nearest
            active_beams[expand_idx] |= 1
            neighbours = self.links[
                self._slots(_decode_node_ids(active_beams[expand_idx]), level)
            ]
            visited_idx = query_ids[:, None] * visited.shape[1] + neighbours
            candidates = self._measure(
                points[query_ids], np.where(visited.take(visited_idx), -1, neighbours)
            )
            visited.put(visited_idx, True)
            active_beams = np.sort(np.concatenate([active_beams, candidates], 1))[
                :, :beam_width
            ]

    def _insert(self, batch: np.ndarray, levels: np.ndarray, beam: int) -> None:
        """Insert a batch of nodes. They are not yet reachable in the graph, so they are also compared pairwise."""
        points = self.points[batch]
        batch_entries = _encode_entries(
            points @ points.T, np.where(np.eye(len(batch), dtype=bool), -1, batch)
        )
        entries = self._entrance(points)
        for level in range(self._top_level, -1, -1):
            num_nodes = np.count_nonzero(levels >= level)
            entries = self._search_level(
                points, entries, level, beam if num_nodes else 1
            )
            if num_nodes:
                candidates = np.sort(
                    np.concatenate(
                        [entries[:num_nodes], batch_entries[:num_nodes, :num_nodes]], 1
                    )
                )
                self._choose_links(batch[:num_nodes], candidates[:, :beam], level)
                self._link_back(batch[:num_nodes], level)

    def _choose_links(
        self, nodes: np.ndarray, candidates: np.ndarray, level: int
    ) -> None:
        """Link each node to its candidates using the HNSW neighbour selection heuristic.

        Candidates closer to the node than to any already selected neighbour are preferred. The nearest pruned
        candidates fill the remaining slots.
        """
        ids = _decode_node_ids(candidates)
        points = self.points.take(ids, 0)
        distances = (candidates >> 32).astype(np.int32).view(np.float32)
        dominates = points @ points.transpose(0, 2, 1) > 1 - distances[:, None, :]
        is_pruned = ids < 0
        for i in range(ids.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        slots = self._slots(nodes, level)[:, : ids.shape[1]]
        self.links[slots] = np.take_along_axis(
            ids, np.argsort(is_pruned, 1, kind="stable")[:, : slots.shape[1]], 1
        )

    def _link_back(self, nodes: np.ndarray, level: int) -> None:
        """Add reverse links: each neighbour of ``nodes`` reselects from its current links and nearest new nodes."""
        targets = self.links[self._slots(nodes, level)]
        max_links = targets.shape[1]
        backlinks = (
            self._measure(self.points[nodes], targets) >> 32 << 32 | nodes[:, None] << 1
        )[targets >= 0]
        targets = targets[targets >= 0]
        is_new = (
            self.links[self._slots(targets, level)]
            != _decode_node_ids(backlinks)[:, None]
        ).all(1)
        order = np.flatnonzero(is_new)[np.lexsort([backlinks[is_new], targets[is_new]])]
        neighbours, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(rows)) - group_starts[rows]
        incoming = np.full((len(neighbours), max_links), _EMPTY_ENTRY)
        incoming[rows[ranks < max_links], ranks[ranks < max_links]] = backlinks[order][
            ranks < max_links
        ]
        counts = np.bincount(rows)
        for batch in np.array_split(
            np.argsort(counts), len(neighbours) // _BATCH_SIZE + 1
        ):
            existing = self._measure(
                self.points[neighbours[batch]],
                self.links[self._slots(neighbours[batch], level)],
            )
            candidates = np.concatenate(
                [existing, incoming[batch, : counts[batch].max(initial=0)]], 1
            )
            self._choose_links(neighbours[batch], np.sort(candidates), level)
