"""Tests for table storage: atomic commits, time travel, catalog registration and scratch storage."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from crewledger.operators.keyed import KeyedTable
from crewledger.operators.layout import (
    cluster_by_zorder,
    compact,
    estimate_filter_costs,
    rank_distinct_values,
)
from crewledger.parallel import run_concurrently
from crewledger.sources import files, scratch
from crewledger.sources.routing import Route, write_split
from crewledger.sources.versioned import Batch
from crewledger.workflows.drills import StopsBeforePublishing, failing
from tests.support import assert_rows, collect_multiset, make_df, get_query_plan


def numbers(*values):
    return make_df("n int", zip(values))


def test_previous_versions_remain_readable_after_self_overwrite(table):
    table.overwrite(numbers(1))
    table.append(numbers(2))
    table.overwrite(table.read().withColumn("n", col("n") * 10))
    assert [
        sorted(collect_multiset(table.read(version_number)))
        for version_number in range(3)
    ] == [
        [(1,)],
        [(1,), (2,)],
        [(10,), (20,)],
    ]
    assert table.version(0).published_at < table.version().published_at
    with pytest.raises(LookupError, match="no version 3"):
        table.read(3)


def test_resolves_latest_version_after_each_commit(table):
    schema = numbers().schema
    with pytest.raises(LookupError):
        table.version()
    for version_number in range(20):
        table.publish(schema, [])
        assert table.version().number == version_number


def test_failed_write_is_not_visible_to_readers(table):
    table.overwrite(numbers(1, 0))
    with pytest.raises(PySparkException):
        table.overwrite(table.read().select((1 / col("n")).alias("n")))
    assert_rows(table.read(), [(1,), (0,)])


def test_append_matches_columns_by_name_and_rejects_type_mismatch(table):
    table.append(make_df("a int, b string", [(1, "x")]))
    table.append(make_df("b string, a int", [("y", 2)]))
    with pytest.raises(ValueError, match="does not fit"):
        table.append(make_df("a string, b string", [("3", "z")]))
    assert_rows(table.read(), [(1, "x"), (2, "y")])


def test_batch_append_is_idempotent_per_source_across_compaction(table):
    table.append(numbers(1), Batch("north", 0))
    table.append(numbers(2), Batch("south", 0))
    compact(table)
    assert len(table.read().inputFiles()) == 1
    table.append(numbers(1), Batch("north", 0))
    table.append(numbers(3), Batch("north", 1))
    assert_rows(table.read(), [(1,), (2,), (3,)])
    assert_rows(table.read_appended(0, 0), [(1,)])
    assert_rows(table.read_appended(1, 3), [(2,), (3,)])


def test_rewrite_preserves_concurrent_appends_and_fails_on_conflicting_rewrite(table):
    table.append(numbers(1))
    snapshot = table.version()
    staged_folder = table.stage(table.read())
    table.append(numbers(2))
    table.publish(snapshot.schema, [staged_folder], replacing=snapshot.folders)
    with pytest.raises(RuntimeError, match="another job"):
        table.publish(snapshot.schema, [staged_folder], replacing=snapshot.folders)
    assert_rows(table.read(), [(1,), (2,)])


def test_compaction_skips_large_files(table):
    table.append(numbers(1))
    table.append(numbers(2))
    compact(table, target_bytes=100)
    assert table.version().number == 1


def test_zorder_preserves_rows_and_balances_files_on_skewed_data(table):
    distinct_rows = [
        (f"team {n % 97}", date.fromordinal(738_000 + n % 89)) for n in range(2000)
    ]
    rows = [*distinct_rows, *[("team 5", None)] * 1000, (None, None)]
    table.overwrite(make_df("team string, hired date", rows))
    cluster_by_zorder(table, ["team", "hired"], min_files=16)
    assert_rows(table.read(), rows)
    rows_per_file = collect_multiset(table.read(), "_metadata.file_path")
    assert len(rows_per_file) == 16 and max(rows_per_file.values()) < 2 * len(rows) / 16


def test_filter_costs_count_files_whose_min_max_range_contains_each_value(table):
    for values in ([1, 4], [2, 2], [3, 4], [None]):
        table.append(numbers(*values).coalesce(1))
    costs_df = estimate_filter_costs(
        table.read(), "n", rank_distinct_values(table.read(), "n")
    )
    assert_rows(
        costs_df.select("distinct_values", "total_files", "avg_files_read"),
        [(4, 4, 7 / 4)],
    )


def test_keyed_table_returns_latest_records_before_and_after_compaction(table):
    keyed_table = KeyedTable(table, ["id"], fold_after=2)
    expected = {}
    for batch_id, key in enumerate([1, None, 1, None]):
        keyed_table.upsert(
            make_df("id int, value int", [(key, -batch_id)]), Batch("feed", batch_id)
        )
        expected[key] = -batch_id
        assert_rows(keyed_table.read(), expected.items())
        assert len(table.version().folders) <= 2
    assert_rows(
        keyed_table.read(matching=make_df("id int", [(1,), (1,), (5,)])), [(1, -2)]
    )


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, table):
    keyed_table = KeyedTable(table, ["id"], fold_after=2)
    keyed_table.create_if_missing(spark.range(5000).withColumn("value", lit(0)))
    base_folder = table.version().folders[0]
    for value in (3, 2, 1):
        keyed_table.upsert(make_df("id bigint, value int", [(7, value)]))
    assert len(table.version().folders) == 2 and base_folder in table.version().folders
    assert collect_multiset(keyed_table.read(), "value") == {(0,): 4999, (1,): 1}


def test_split_write_retry_is_idempotent_after_partial_failure(warehouse):
    def run_split(target_warehouse):
        main_route, side_route = (
            Route(target_warehouse.table(name), ["n"])
            for name in ("silver.main", "silver.side")
        )
        write_split(
            numbers(1, -1, None),
            col("n") < 0,
            main_route,
            side_route,
            batch=Batch("feed", 0),
        )

    with failing(warehouse, "silver.main", StopsBeforePublishing) as faulty_warehouse:
        run_split(faulty_warehouse)
    run_split(warehouse)
    run_split(warehouse)
    assert_rows(warehouse.table("silver.main").read(), [(1,), (None,)])
    assert_rows(warehouse.table("silver.side").read(), [(-1,)])


def test_views_reflect_source_table_updates(spark, warehouse):
    warehouse.store("silver.numbers", numbers(1))
    warehouse.create_view(
        "gold.total", "SELECT sum(n) AS n FROM {source}", source="silver.numbers"
    )
    warehouse.store("silver.numbers", numbers(2, 3))
    assert_rows(spark.sql(f"SELECT * FROM {warehouse.prefix}gold.total"), [(5,)])


def test_register_excludes_uncommitted_folders_after_many_appends(warehouse):
    table = warehouse.table("silver.numbers")
    table.stage(numbers(-1))
    for value in range(10):
        table.append(numbers(value))
    warehouse.register("silver.numbers")
    assert_rows(warehouse.view("silver.numbers"), zip(range(10)))


def test_metadata_files_are_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "choice.json")
    assert [files.load_or_compute(spark, path, lambda n=n: n) for n in (1, 2)] == [1, 1]
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, 3)


def test_materialize_partitioned_writes_to_checkpoint_dir(spark):
    df, partition_values = scratch.materialize_partitioned(
        numbers(1, 3).withColumn("odd", lit(True)), "odd"
    )
    assert partition_values == {"true"}
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert df.inputFiles() and all(
        path.startswith(checkpoint_uri) for path in df.inputFiles()
    )


def test_materialize_bucketed_avoids_shuffle_and_leaves_no_catalog_entry(spark):
    counts_df = scratch.materialize_bucketed(numbers(1, 1, 2), "n").groupBy("n").count()
    assert_rows(counts_df, [(1, 2), (2, 1)])
    assert "Exchange" not in get_query_plan(counts_df) and not spark.catalog.listTables(
        "default"
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark, table):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: table.append(spark.range(1)))
    assert_rows(table.read(), [(0,)])
