"""Graph construction and search for one shard of a nearest-neighbour index.

Follows Subramanya et al., "DiskANN" (2019), but inserts points in batches of increasing size so
that NumPy can vectorize across searches. Edges are stored as a matrix of node indices, padded with
``NO_NODE``.
"""

import numpy as np

from crewledger.llm.tasks import positions_in_runs

NO_NODE = -1
SEARCH_BATCH_SIZE = 256

# Multiple entry points keep a search from getting stuck in one dense cluster.
_NUM_ENTRY_POINTS = 16


def build_graph(
    points: np.ndarray, degree: int, beam: int, relaxation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct, shuffled points and return its edges and entry-point mask.

    A beam search finds candidate neighbours for each new point. These are pruned to ``degree``, and
    reverse edges are added. A node may grow to 1.5 times ``degree`` before it is pruned again. Any
    node left unreachable becomes an entry point, so that every node can be found.
    """
    edges = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch_size = min(
            1 + num_inserted // 4, SEARCH_BATCH_SIZE, len(points) - num_inserted
        )
        batch = np.arange(num_inserted, num_inserted + batch_size)
        entry_points = np.arange(min(num_inserted, _NUM_ENTRY_POINTS))
        _, visited = beam_search(points, edges, entry_points, points[batch], beam)
        edges[batch, :degree] = robust_prune(points, batch, visited, degree, relaxation)
        _add_reverse_edges(points, edges, batch, degree, relaxation)
        num_inserted += batch_size
    is_entry = np.arange(len(points)) < _NUM_ENTRY_POINTS
    return edges, is_entry | ~_reachable_mask(edges, is_entry)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` nearest nodes found for each query, and the nodes visited.

    Each search expands the nearest unvisited node in its beam until none remain.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    nearest = np.full((len(queries), beam), NO_NODE, np.int32)
    distances = np.full(nearest.shape, np.inf, points.dtype)
    unvisited = np.zeros(nearest.shape, bool)
    visited = []
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        diffs = points[candidates[is_new]]
        diffs -= np.repeat(queries[active], is_new.sum(axis=1), axis=0)
        candidate_distances = np.full(candidates.shape, np.inf, points.dtype)
        candidate_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)
        top_idx = np.argsort(
            np.hstack([distances[active], candidate_distances]), kind="stable"
        )[:, :beam]
        for state, update in (
            (distances, candidate_distances),
            (nearest, candidates),
            (unvisited, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], update]), top_idx, axis=1
            )

        active = active[unvisited[active].any(axis=1)]
        next_idx = unvisited[active].argmax(axis=1)
        unvisited[active, next_idx] = False
        next_nodes = np.full(len(queries), NO_NODE, np.int32)
        next_nodes[active] = nearest[active, next_idx]
        visited.append(next_nodes)
        candidates = edges[next_nodes[active]]
    return nearest, np.stack(visited, axis=1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's distinct candidates, nearest first.

    A candidate is skipped if it is closer to an already selected neighbour than to the node, so
    that edges point in diverse directions. A second pass fills the remaining slots with candidates
    for which no selected neighbour is ``relaxation`` times closer than the node.
    """
    diffs = points[candidates] - points[nodes, None]
    gram = diffs @ diffs.transpose(0, 2, 1)
    sq_dist_to_node = np.einsum("nii->ni", gram).copy()
    sq_dist_to_selected = np.where(candidates == NO_NODE, -np.inf, np.inf)
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    num_selected = np.zeros(len(nodes), int)
    for factor in (1.0, relaxation**2):
        while (
            eligible := (factor * sq_dist_to_selected > sq_dist_to_node)
            & (num_selected < degree)[:, None]
        ).any():
            rows = np.flatnonzero(eligible.any(axis=1))
            best = np.where(eligible[rows], sq_dist_to_node[rows], np.inf).argmin(
                axis=1
            )
            selected[rows, num_selected[rows]] = candidates[rows, best]
            num_selected[rows] += 1
            sq_dist_to_best = (
                sq_dist_to_node[rows]
                + sq_dist_to_node[rows, best, None]
                - 2 * gram[rows, best]
            )
            sq_dist_to_selected[rows] = np.minimum(
                sq_dist_to_selected[rows], sq_dist_to_best
            )
            sq_dist_to_selected[rows, best] = -np.inf
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add edges back to new nodes from their neighbours, pruning any that exceed capacity."""
    new_idx, edge_idx = np.nonzero(edges[new_nodes] != NO_NODE)
    neighbours, neighbour_idx = np.unique(
        edges[new_nodes[new_idx], edge_idx], return_inverse=True
    )
    order = np.argsort(neighbour_idx, kind="stable")
    positions = positions_in_runs(neighbour_idx[order])
    reverse_edges = np.full((len(neighbours), positions.max() + 1), NO_NODE, np.int32)
    reverse_edges[neighbour_idx[order], positions] = new_nodes[new_idx[order]]
    candidates = -np.sort(-np.hstack([edges[neighbours], reverse_edges]))
    counts = (candidates != NO_NODE).sum(axis=1)
    capacity = edges.shape[1]
    edges[neighbours] = candidates[:, :capacity]
    overflow_idx = np.flatnonzero(counts > capacity)
    overflow_idx = overflow_idx[np.argsort(counts[overflow_idx], kind="stable")]
    for start in range(0, len(overflow_idx), SEARCH_BATCH_SIZE):
        batch = overflow_idx[start : start + SEARCH_BATCH_SIZE]
        batch_candidates = candidates[batch, : counts[batch].max()]
        edges[neighbours[batch], :degree] = robust_prune(
            points, neighbours[batch], batch_candidates, degree, relaxation
        )
        edges[neighbours[batch], degree:] = NO_NODE


def _reachable_mask(edges: np.ndarray, is_entry: np.ndarray) -> np.ndarray:
    reached = np.append(is_entry, True)
    frontier = np.flatnonzero(is_entry)
    while len(frontier):
        frontier = np.unique(edges[frontier])
        frontier = frontier[~reached[frontier]]
        reached[frontier] = True
    return reached[:-1]
