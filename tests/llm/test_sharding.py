from collections import defaultdict
from datetime import date
from zlib import crc32

import pytest

from crewledger.llm.queries import document_shards
from crewledger.llm.sharding import assign_slots, shard_documents, write_shards
from crewledger.operators.sequences import ROWS_PER_SLICE_SETTING
from tests.llm.support import (
    documents,
    collect_dicts,
    load_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_multiset, make_df, get_sample_dir


def group_by_shard(df):
    shards = defaultdict(list)
    for row in collect_dicts(df):
        shards[row["shard"]].append(row)
    return shards


def assert_contiguous_slots(shards):
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


def test_document_shards_stores_each_document_once_in_balanced_shards(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in load_sample_table("documents", "sf0.1")
    }
    shards = group_by_shard(document_shards(spark, get_sample_dir("sf0.1")))
    all_rows = [row for rows in shards.values() for row in rows]
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in all_rows)
    assert actual == sorted(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    )
    assert sorted(shards) == list(range(40))
    assert_contiguous_slots(shards)
    shard_sizes = [sum(row["size"] for row in rows) for rows in shards.values()]
    assert max(abs(size - sum(shard_sizes) / 40) for size in shard_sizes) <= max(
        map(len, texts.values())
    )


def test_partitions_grid_into_quadrants_of_target_size():
    rows = [(i, "", i % 20, i // 20 * 1000.0) for i in range(400)]
    grid_df = make_df("doc_id long, text string, x int, y double", rows)
    shards = group_by_shard(shard_documents(grid_df, ["x", "y"], target_bytes=100 * 16))
    quadrants = [
        {(row["x"] // 10, row["y"] // 10_000) for row in shards[shard_id]}
        for shard_id in range(4)
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}] and len(shards) == 4


@pytest.mark.parametrize(
    ("prefix", "rows_per_slice"),
    [("source_", 1000), ("https://example.org/" + "é/" * 20, 20)],
)
def test_partitions_strings_with_common_prefix_in_sort_order(
    configure, prefix, rows_per_slice
):
    configure({ROWS_PER_SLICE_SETTING: str(rows_per_slice)})
    # The source names and URLs are synthetic test data.
    rows = [(i, "", f"{prefix}{i // 2:03}" if i else None) for i in range(200)]
    docs_df = add_conflicting_columns(
        make_df("doc_id long, text string, origin string", rows)
    )
    sharded_df = shard_documents(docs_df, ["origin"], shards=4)
    assert_rows(
        sharded_df.select("doc_id", "shard"), [(i, i // 50) for i in range(200)]
    )


def test_distributes_rows_with_identical_keys_evenly():
    shards = group_by_shard(
        shard_documents(documents(["same"] * 600), ["lang", "n_chars"], shards=3)
    )
    assert [len(shards[shard_id]) for shard_id in range(3)] == [200, 200, 200]


def test_assigns_shard_and_slot_to_edge_case_rows(tmp_path):
    rows = [
        (None, None, None, None, None),
        (1, "", "", float("nan"), None),
        (2, "twice", "é", float("inf"), date(2024, 1, 1)),
        (2, "twice", "é", float("inf"), date(2024, 1, 1)),
        (3, "long " * 200_000, "z" * 99, None, date(1960, 1, 1)),
    ]
    docs_df = add_conflicting_columns(
        make_df("doc_id long, text string, a string, b double, c date", rows)
    )
    sharded_df = shard_documents(docs_df, ["a", "b", "c"], shards=4)
    slotted_df = assign_slots(write_shards(sharded_df, str(tmp_path / "shards")))
    assert sorted(slotted_df.columns) == sorted(docs_df.columns)
    assert collect_multiset(slotted_df, "doc_id", "text", "node") == collect_multiset(
        docs_df, "doc_id", "text", "node"
    )
    shards = group_by_shard(slotted_df)
    assert set(shards) <= set(range(4))
    assert_contiguous_slots(shards)


def test_handles_empty_input(tmp_path):
    sharded_df = shard_documents(documents([]), ["lang"], shards=5)
    assert assign_slots(write_shards(sharded_df, str(tmp_path / "shards"))).count() == 0


def test_rejects_too_many_shards():
    with pytest.raises(ValueError, match="number of shards"):
        shard_documents(documents(["a"]), ["lang"], shards=1 << 30)
