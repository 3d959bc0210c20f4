import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from crewledger.llm.queries import near_duplicates
from crewledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    documents,
    generate_text,
    collect_dicts,
    load_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_sample_dir


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes))
    return int("".join(majority_bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "A",
        "a B",
        "a b c d e",
        "É\xa0é x\x0by\x1cz w",
        "a " * 70_000,
        generate_text(40_000),
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == compute_reference_simhash(text)


def test_near_duplicates_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"])
        for row in load_sample_table("documents")
    }
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    assert len(min_doc_ids) < len(components) < len(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(near_duplicates(spark, get_sample_dir()), expected)


@pytest.mark.parametrize(
    ("distance", "list_length"), [(4, 2048), (4, 16), (4, 4), (7, 4), (1, 4)]
)
def test_index_yields_same_components_as_brute_force(distance, list_length):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    while len(fingerprints) < 700:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = make_df("fingerprint long", [(value,) for value in fingerprints])
    edges = [
        tuple(edge.values())
        for edge in collect_dicts(
            find_near_duplicate_edges(fingerprints_df, distance, list_length)
        )
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_yields_few_edges():
    rows = [(1 << i | 1 << j,) for i, j in combinations(range(60), 2)]
    edges_df = find_near_duplicate_edges(make_df("fingerprint long", rows))
    assert len(rows) - 1 <= edges_df.count() < 5 * len(rows)


def test_groups_and_deduplicates_edge_case_rows():
    long_text = generate_text(50_000)
    short_text = generate_text(30, seed=1)
    unique_text = generate_text(30, seed=2)
    expected = [
        (5, long_text, 2),
        (2, long_text.upper() + " more", 2),
        (None, long_text, 2),
        (3, short_text, 3),
        (3, short_text, 3),
        (7, None, 7),
        (8, "", 7),
        (9, " \n", 7),
        (None, unique_text, None),
    ]
    docs_df = add_conflicting_columns(
        make_df("doc_id long, text string", [row[:2] for row in expected])
    )
    grouped_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_rows(grouped_df, [row[::2] for row in expected])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [expected[i][:2] for i in (1, 3, 5, 8)],
    )


def test_handles_empty_input():
    assert near_duplicate_groups(documents([])).count() == 0


def test_rejects_max_distance_without_guaranteed_matching_byte():
    with pytest.raises(ValueError, match="guaranteed"):
        find_near_duplicate_edges(make_df("fingerprint long", []), max_distance=8)
