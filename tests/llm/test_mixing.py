from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle
from statistics import mean

from pytest import approx

from crewledger.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from crewledger.llm.queries import source_mix
from crewledger.llm.queries_sql import WORDS_PER_DOCUMENT_AND_SOURCE
from tests.llm.support import (
    collect_by_key,
    documents,
    collect_dicts,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_multiset, make_df, get_sample_dir

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, weights=(5, 2, 1)):
    source_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weights))
    )
    capped_targets = {}
    while True:
        remaining_size = sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            name: weight
            for name, weight in source_weights.items()
            if name not in capped_targets
        }
        targets = {
            name: remaining_size * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_within_one_document(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    targets = compute_expected_targets(
        {
            name: sum(row["size"] for row in rows)
            for name, rows in rows_by_source.items()
        }
    )
    for name, rows in rows_by_source.items():
        assert [row["target"] for row in rows] == approx([targets[name]] * len(rows))
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - targets[name]) <= max(row["size"] for row in rows)
        sampling_rate = targets[name] / max(1, rows[0]["source_size"])
        assert all(
            abs(row["copies"] - sampling_rate) < 1 and row["copies"] <= 3
            for row in rows
        )


def test_source_mix_is_within_one_document_of_each_target(spark):
    mix = source_mix(spark, get_sample_dir()).toArrow()
    expected_sizes = run_corpus_sql(WORDS_PER_DOCUMENT_AND_SOURCE)
    assert_tables_equal(mix.select(expected_sizes.column_names), expected_sizes)
    assert all(row["taken"] == row["size"] * row["copies"] for row in mix.to_pylist())
    assert_within_one_document(mix.to_pylist())


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"B": 10, "a": 700, "b": 9000, "c": 1500, "é": 0, None: 300}
    sources_df = make_df("source string, source_size long", sizes.items())

    def collect_targets(config):
        return collect_by_key(
            compute_source_targets(sources_df, config), "target", key="source"
        )

    assert collect_targets(MixtureConfig((5, 2, 1))) == approx(
        compute_expected_targets(sizes)
    )
    capped_targets = dict.fromkeys(sizes, 0) | {"B": 30, None: 900}
    assert collect_targets(MixtureConfig({"B": 1, None: 2, "absent": 9})) == approx(
        capped_targets
    )


def test_deep_tree_sampling_is_exact_unbiased_and_deterministic():
    rows = [
        (i, "word " * (1, 20)[i % 2], "big" if i % 5 else "small") for i in range(3000)
    ]
    docs_df = make_df(SCHEMA, rows)
    config = MixtureConfig((5, 2, 1), fan_in=16)
    plan = collect_dicts(plan_mix(docs_df, config))
    assert_within_one_document(plan)
    for size in (1, 20):
        same_size_rows = [
            row for row in plan if row["size"] == size and row["source"] == "big"
        ]
        sampling_rate = same_size_rows[0]["target"] / same_size_rows[0]["source_size"]
        assert mean(row["copies"] for row in same_size_rows) == approx(
            sampling_rate, abs=0.03
        )
    copies = {row["doc_id"]: row["copies"] for row in plan}
    assert collect_by_key(plan_mix(docs_df.repartition(5), config), "copies") == copies
    assert (
        collect_by_key(plan_mix(docs_df, replace(config, seed=1)), "copies") != copies
    )


def test_replicates_edge_case_rows_according_to_plan():
    rows = [
        (1, "a b", "A"),
        (1, "a b", "A"),
        (None, "c", "A"),
        (2, None, "A"),
        (3, "", "wordless"),
        (4, "x\xa0y\tz " * 50_000, None),
    ]
    docs_df = add_conflicting_columns(make_df(SCHEMA, rows))
    config = MixtureConfig((5, 2, 1))
    plan = collect_dicts(plan_mix(docs_df, config))
    assert sorted(row["size"] for row in plan) == [0, 0, 1, 2, 2, 100_000]
    assert_within_one_document(plan)
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    planned_counts = Counter(
        (row["doc_id"],) for row in plan for _ in range(row["copies"])
    )
    assert (
        collect_multiset(mixed_df, "doc_id") == planned_counts
        and planned_counts[1,] == 6
    )


def test_handles_empty_input():
    assert plan_mix(documents([]), MixtureConfig([1])).count() == 0
