"""Tests for hierarchies and connected components, checked against a naive Python traversal."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from crewledger.operators.components import connected_components
from crewledger.operators.hierarchy import (
    find_ancestors,
    find_cycles,
    find_roots,
    subtree_totals,
)
from crewledger.plans.organisation import (
    PLACEHOLDER_THRESHOLD,
    cluster_duplicate_employees,
)
from crewledger.schemas import EMPLOYEES_SCHEMA
from tests.support import assert_rows, make_df


def generate_parent_map():
    """Generate chains and cycles sized near each iteration's depth limit, plus random branches."""
    rng, parents = Random(0), {}
    ids = iter(rng.sample(range(-500, 5000), 1000))
    for length in (1, 2, 4, 5, 6, 16, 17, 18, 66):
        parents |= dict(pairwise([*(next(ids) for _ in range(length)), None]))
    for length, tail_length in (
        (1, 0),
        (1, 20),
        (2, 1),
        (3, 70),
        (7, 0),
        (17, 5),
        (40, 3),
    ):
        nodes = [next(ids) for _ in range(tail_length + length)]
        parents |= dict(pairwise([*nodes, nodes[tail_length]]))
    for _ in range(150):
        parents[next(ids)] = rng.choice(list(parents))
    return parents


PARENTS = generate_parent_map()


def walk(node):
    """Return the node followed by its ancestors, stopping at a root or before revisiting a node."""
    path = [node]
    while PARENTS[path[-1]] not in (None, *path):
        path.append(PARENTS[path[-1]])
    return path


ANCESTOR_PATHS = [walk(node) for node in PARENTS]
ROOTED_PATHS = [path for path in ANCESTOR_PATHS if PARENTS[path[-1]] is None]
CYCLIC_PATHS = [path for path in ANCESTOR_PATHS if PARENTS[path[-1]] is not None]


@pytest.fixture
def links():
    rows = [
        (node, parent, node if node % 5 else None) for node, parent in PARENTS.items()
    ]
    return make_df("node bigint, parent bigint, weight bigint", rows)


def test_find_roots_returns_root_and_depth(links):
    rooted_rows = [(path[0], path[-1], len(path) - 1) for path in ROOTED_PATHS]
    assert_rows(
        find_roots(links),
        rooted_rows + [(path[0], None, None) for path in CYCLIC_PATHS],
    )


def test_find_cycles_returns_cycle_members_and_their_descendants(links):
    def build_expected_row(path):
        cycle = path[path.index(PARENTS[path[-1]]) :]
        return path[0], PARENTS[path[0]], min(cycle), path[0] in cycle

    assert_rows(find_cycles(links), map(build_expected_row, CYCLIC_PATHS))


def test_find_ancestors_returns_each_ancestor_once(links):
    expected = [
        (path[0], path[distance], distance)
        for path in ANCESTOR_PATHS
        for distance in range(1, len(path))
    ]
    assert_rows(find_ancestors(links), expected)


def test_subtree_totals_count_each_descendant_once_per_ancestor(links):
    descendant_distances = defaultdict(dict)
    for path in ROOTED_PATHS:
        for distance in range(1, len(path)):
            descendant_distances[path[distance]][path[0]] = distance

    def compute_totals(distances):
        weight = sum(node for node in distances if node % 5)
        return (
            list(distances.values()).count(1),
            len(distances),
            max(distances.values()),
            weight,
        )

    totals_df = subtree_totals(links, "weight")
    assert_rows(
        totals_df.select("node", "children", "descendants", "height", "weight"),
        [
            (node, *compute_totals(distances))
            for node, distances in descendant_distances.items()
        ],
    )


def test_connected_components_of_long_chain_clique_and_pair():
    chain = Random(0).sample(range(100, 1000), 60)
    clique = [5, 3, 9, 4]
    edges = [
        *pairwise(chain),
        *((a, b) for a in clique for b in clique),
        (1, 2),
        (7, 7),
        (8, None),
    ]
    assert_rows(
        connected_components(make_df("a bigint, b bigint", edges), "a", "b"),
        [(node, min(nodes)) for nodes in (chain, clique, [1, 2]) for node in nodes],
    )


def test_duplicate_matching_is_transitive_and_ignores_placeholders():
    # All names and email addresses are synthetic.
    employees = [
        {"employee_id": 1, "email": " Ann@staff.example"},
        {"employee_id": 2, "email": "ann@staff.example"},
        {"employee_id": 2, "full_name": "Ann B", "hire_date": "2020-01-01"},
        {"employee_id": 3, "full_name": "ann b ", "hire_date": "2020-01-01 08:00:00"},
        {"employee_id": 4, "full_name": "Ann B", "hire_date": "soon"},
        {"employee_id": 5, "full_name": "Ann B", "hire_date": "soon"},
    ]
    at_threshold = range(100, 100 + PLACEHOLDER_THRESHOLD)
    above_threshold = range(200, 201 + PLACEHOLDER_THRESHOLD)
    employees += [
        {"employee_id": id, "email": "team@staff.example"} for id in at_threshold
    ]
    employees += [
        {"employee_id": id, "email": "none@staff.example"} for id in above_threshold
    ]
    assert_rows(
        cluster_duplicate_employees(make_df(EMPLOYEES_SCHEMA, employees * 2)),
        [(id, min(ids), len(ids)) for ids in ([1, 2, 3], at_threshold) for id in ids],
    )
