"""Streaming tests for restarts, stops and micro-batch boundaries. All feed rows are synthetic."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_diff

from crewledger.plans.defaults import EXPORT_DATE
from crewledger.schemas import (
    EMPLOYEE_UPDATES_SCHEMA,
    EMPLOYEES_SCHEMA,
    LANDING_FILES_SCHEMA,
    SALARIES_SCHEMA,
    SALARY_UPDATES_SCHEMA,
)
from crewledger.sources.files import create_json
from crewledger.sources.raw import read_raw_table, read_raw_tables
from crewledger.sources.routing import get_quarantine_name
from crewledger.sources.uploads import read_uploads
from crewledger.sources.versioned import VersionedTable
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming import employees_sql, salaries, salaries_sql
from crewledger.streaming.employees import LiveHeadcount, LiveHistory
from crewledger.streaming.evolution import EvolvingFeed
from crewledger.streaming.flow import Flow
from crewledger.streaming.ingest import UPLOADED_SALARIES_TABLE, ingest_salary_uploads
from crewledger.streaming.ingest_sql import MALFORMED_SALARY_LINES, RESCUED_SALARY_LINES
from crewledger.streaming.live_payroll import LIVE_PAYROLL_VIEW, LivePayroll
from crewledger.streaming.pairing import PAIRS_TABLE, pair_feeds
from crewledger.streaming.replay import (
    Landing,
    replay_batches,
    replay,
    build_batch_filters,
)
from crewledger.workflows.drills import PlannedStop
from tests.awkward import EdgeCaseDataGenerator, write_tables
from tests.support import (
    assert_rows,
    assert_tables_equal,
    collect_multiset,
    make_df,
    run_sql,
)

NEW_YEAR = datetime(2024, 1, 1)


@dataclass(frozen=True)
class CrashingWarehouse(Warehouse):
    """Warehouse that fails the streaming query immediately after every micro-batch write."""

    crashes: list = field(default_factory=list)

    def table(self, name):
        crashes = self.crashes

        class CrashingTable(VersionedTable):
            def publish(self, *args, batch=None, **kwargs):
                super().publish(*args, batch=batch, **kwargs)
                if batch:
                    crashes.append((name, batch))
                    raise PlannedStop

        return CrashingTable(self.spark, super().table(name).path)

    def replay_through(self, job, feed_df):
        """Replay a feed through a job in two batches, restarting the job after every crash."""
        landing = Landing.of(feed_df)
        for batch_filter in build_batch_filters(feed_df, count=2):
            landing.land(batch_filter)
            while self._crashes_in(job(landing.stream())):
                assert len(set(self.crashes)) == len(
                    self.crashes
                ), "a batch was written twice"
        assert len(self.crashes) >= 2

    def _crashes_in(self, flow):
        try:
            flow.drain()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
            return True
        return False


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("feeds"), EdgeCaseDataGenerator(seed=2).tables()
    )


@pytest.fixture
def crashing(warehouse):
    return CrashingWarehouse(**vars(warehouse))


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_tables_equal(df.select(expected.column_names).toArrow(), expected)


def all_routed_updates(warehouse):
    late_df = (
        warehouse.table(salaries.LATE_UPDATES_TABLE)
        .read()
        .filter("status != 'on_time'")
    )
    on_time_df = (
        warehouse.table(salaries.ON_TIME_UPDATES_TABLE)
        .read()
        .filter("status = 'on_time'")
    )
    return on_time_df.unionByName(late_df, allowMissingColumns=True)


@pytest.mark.parametrize(
    "job, result, sql",
    [
        (
            salaries.store_each_record_once,
            lambda warehouse: warehouse.table(salaries.UNIQUE_RECORDS_TABLE).read(),
            salaries_sql.DEDUPLICATED_SALARY_UPDATES,
        ),
        (
            salaries.keep_latest_salaries,
            lambda warehouse: salaries.get_latest_salaries_table(warehouse).read(),
            salaries_sql.LATEST_STREAMED_SALARIES,
        ),
        (
            salaries.alert_on_pay_jumps,
            lambda warehouse: warehouse.table(salaries.PAY_ALERTS_TABLE).read(),
            salaries_sql.PAY_JUMP_ALERTS,
        ),
        (
            salaries.route_late_updates,
            all_routed_updates,
            salaries_sql.LATENESS_CLASSIFICATIONS,
        ),
    ],
    ids=["dedup", "latest", "alerts", "lateness"],
)
def test_salary_jobs_recover_from_crash_after_every_write(
    spark, crashing, data_dir, job, result, sql
):
    feed_df = read_raw_table(spark, data_dir, "salary_updates")
    crashing.replay_through(lambda stream_df: job(stream_df, crashing), feed_df)
    assert_matches_sql(result(crashing), sql, data_dir)


def test_upload_ingestion_recovers_from_crash_after_every_write(
    spark, crashing, data_dir
):
    uploads_df = read_raw_table(spark, data_dir, "landing_files")
    crashing.replay_through(
        lambda stream_df: ingest_salary_uploads(stream_df, crashing), uploads_df
    )
    assert_matches_sql(
        crashing.table(UPLOADED_SALARIES_TABLE).read(), RESCUED_SALARY_LINES, data_dir
    )
    quarantine_table = crashing.table(get_quarantine_name(UPLOADED_SALARIES_TABLE))
    assert_matches_sql(quarantine_table.read(), MALFORMED_SALARY_LINES, data_dir)


def test_live_history_recovers_from_crash_after_every_write(spark, crashing, data_dir):
    employees_df, feed_df = read_raw_tables(
        spark, data_dir, "employees", "employee_updates"
    )
    history = LiveHistory(crashing, EXPORT_DATE)
    history.start(employees_df)
    crashing.replay_through(history.follow, feed_df)
    history.start(employees_df)
    assert_matches_sql(
        history.versions.read(), employees_sql.STREAMED_HISTORY, data_dir
    )


def test_live_headcount_recovers_from_crash_after_every_write(
    spark, crashing, data_dir
):
    employees_df, feed_df = read_raw_tables(
        spark, data_dir, "employees", "employee_updates"
    )
    headcount = LiveHeadcount(crashing, read_raw_table(spark, data_dir, "departments"))
    headcount.start(employees_df)
    crashing.replay_through(headcount.follow, feed_df)
    headcount.start(employees_df)
    assert_matches_sql(headcount.report(), employees_sql.LIVE_HEADCOUNT, data_dir)


def test_out_of_order_row_is_compared_with_last_processed_row(warehouse):
    rows = (
        {
            "arrival_id": n,
            "landed_at": datetime(2024, 1, n),
            "employee_id": 1,
            "base_salary": salary,
        }
        for n, salary in [(1, "900"), (2, "100")]
    )
    landing = Landing.of(make_df(SALARY_UPDATES_SCHEMA, rows))
    newest_first_filters = [col("arrival_id") == n for n in (2, 1)]
    replay_batches(
        salaries.alert_on_pay_jumps(landing.stream(), warehouse),
        newest_first_filters,
        landing,
    )
    assert_rows(
        warehouse.table(salaries.PAY_ALERTS_TABLE).read(), [(1, 1, 2, 900, 100, "up")]
    )


def test_replay_delivers_rows_exactly_once_in_arrival_order(spark, warehouse, data_dir):
    feed_df = read_raw_table(spark, data_dir, "salary_updates").repartition(4)
    batches = []

    def collect_batch(batch_df, batch):
        batches.append(
            sorted(collect_multiset(batch_df, "landed_at", "arrival_id").elements())
        )

    replay(
        lambda stream_df: Flow(
            stream_df, warehouse.checkpoint("replay"), collect_batch
        ),
        feed_df,
    )
    assert len(batches) == 3 and all(batches)
    assert [row for batch_rows in batches for row in batch_rows] == sorted(
        collect_multiset(feed_df, "landed_at", "arrival_id")
    )


def test_live_payroll_view_is_current_before_and_after_each_batch(warehouse):
    def make_transfer(arrival_id, department_id):
        arrival_metadata = {"arrival_id": arrival_id, "landed_at": NEW_YEAR}
        return arrival_metadata | {"employee_id": 1, "department_id": department_id}

    payroll = LivePayroll(warehouse)
    salaries_df = make_df(
        SALARIES_SCHEMA, [(1, 1, Decimal(100), Decimal(0), "EUR", "2023-01-01")]
    )
    payroll.start(
        make_df(EMPLOYEES_SCHEMA, [{"employee_id": 1, "department_id": 7}]), salaries_df
    )
    assert_rows(warehouse.view(LIVE_PAYROLL_VIEW), [(7, 1, 100)])
    landing = Landing.of(
        make_df(EMPLOYEE_UPDATES_SCHEMA, [make_transfer(0, 8), make_transfer(1, None)])
    )
    query = payroll.follow_employees(landing.stream()).start(processingTime="0 seconds")
    try:
        for arrival_id, department_id in enumerate([8, None]):
            landing.land(col("arrival_id") == arrival_id)
            query.processAllAvailable()
            assert_rows(warehouse.view(LIVE_PAYROLL_VIEW), [(department_id, 1, 100)])
    finally:
        query.stop()


def test_inferred_schema_persists_and_evolves_across_restarts(
    spark, warehouse, tmp_path
):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    csv_files = {
        "a": "ID,pay\n1,10\ncut",
        "b": "pay,id,since,a.b\nmuch,2,2024-01-01,\n",
        "c": "",
    }
    for name, content in csv_files.items():
        (upload_dir / f"{name}.csv").write_text(content)
        feed = EvolvingFeed(warehouse, "salaries")
        feed.run(read_uploads(spark, str(upload_dir), "salaries", stream=True))
    assert_rows(
        warehouse.view(feed.name).select("id", "pay", "since", "_rescued.pay"),
        [(1, 10, None, None), (2, None, NEW_YEAR.date(), "much")],
    )
    assert_rows(feed.quarantine.read().select("_line_no", "_line"), [(3, "cut")])
    initial_column_profiles = [
        ("id", "bigint", 1, 2, 0, 0),
        ("pay", "bigint", 1, 1, 1, 1),
    ]
    assert_rows(
        feed.profile(),
        [
            *initial_column_profiles,
            ("since", "date", 2, 1, 1, 0),
            ("a.b", "string", 2, 0, 2, 0),
        ],
    )


def test_each_uploaded_file_is_parsed_with_its_own_header(spark, warehouse, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "north.csv").write_text("salary_id,base_salary\n1,10\n")
    (upload_dir / "south [2].csv").write_text("Base_Salary,grade,salary_id\nmuch,B,2")
    assert (
        read_uploads(spark, str(upload_dir), "salaries").columns
        == LANDING_FILES_SCHEMA.names
    )
    uploads_df = read_uploads(spark, str(upload_dir), "salaries", stream=True)
    ingest_salary_uploads(uploads_df, warehouse).drain()
    assert_rows(
        warehouse.table(UPLOADED_SALARIES_TABLE)
        .read()
        .select("salary_id", "base_salary", "rescued"),
        [(1, 10.0, None), (2, None, "base_salary=much;grade=B")],
    )


def test_salted_join_matches_once_across_batches_and_evicts_expired_state(
    spark, warehouse
):
    def make_feed(schema, *arrivals):
        rows = (
            {
                "arrival_id": n,
                "landed_at": NEW_YEAR + timedelta(hours=hours),
                "employee_id": id,
            }
            for n, (id, hours) in enumerate(arrivals)
        )
        return Landing.of(make_df(schema, rows))

    later_arrivals = [(9, 100), (9, 1000), (9, 2000)]
    employee_feed = make_feed(
        EMPLOYEE_UPDATES_SCHEMA, (1, 0), (1, 1), (2, 1), (None, 0), *later_arrivals
    )
    salary_feed = make_feed(
        SALARY_UPDATES_SCHEMA,
        (1, 0),
        (1, 168),
        (1, 168.001),
        (2, 2),
        (None, 0),
        *later_arrivals,
    )
    arrival_hour = timestamp_diff(
        "HOUR", lit(str(NEW_YEAR)).cast("timestamp_ntz"), "landed_at"
    )
    flow = pair_feeds(employee_feed.stream(), salary_feed.stream(), warehouse)
    for start_hour, end_hour in ((0, 100), (101, 1000), (1001, 2000)):
        replay_batches(
            flow,
            [arrival_hour.between(start_hour, end_hour)],
            employee_feed,
            salary_feed,
        )
    pairs_df = (
        warehouse.table(PAIRS_TABLE)
        .read()
        .select("employee_arrival_id", "salary_arrival_id")
    )
    assert_rows(
        pairs_df, [(0, 0), (0, 1), (1, 1), (1, 2), (2, 3), (4, 5), (5, 6), (6, 7)]
    )
    for side in ("left", "right"):
        state_df = spark.read.format("statestore").load(
            warehouse.checkpoint(PAIRS_TABLE), joinSide=side
        )
        assert set(collect_multiset(state_df, "value.employee_id")) == {(9,)}


def test_salted_join_spreads_undeclared_hot_key_across_partitions(spark, warehouse):
    rows = [
        {"arrival_id": n, "landed_at": NEW_YEAR, "employee_id": 1} for n in range(200)
    ]
    feeds = make_df(EMPLOYEE_UPDATES_SCHEMA, rows[:1]), make_df(
        SALARY_UPDATES_SCHEMA, rows
    )
    replay(lambda *streams: pair_feeds(*streams, warehouse), *feeds)
    assert warehouse.view(PAIRS_TABLE).count() == 200
    state_df = spark.read.format("statestore").load(
        warehouse.checkpoint(PAIRS_TABLE), joinSide="right"
    )
    partition_counts = collect_multiset(state_df, "partition_id")
    assert max(partition_counts.values()) < 0.9 * partition_counts.total()


def read_join_state(warehouse, side):
    return warehouse.spark.read.load(
        warehouse.checkpoint(PAIRS_TABLE), "statestore", joinSide=side
    )


def test_salted_join_limits_replication_and_splits_hot_key_eight_ways(warehouse):
    rows = [
        {"arrival_id": n, "landed_at": NEW_YEAR, "employee_id": 1} for n in range(200)
    ]
    feeds = make_df(EMPLOYEE_UPDATES_SCHEMA, rows[:1]), make_df(
        SALARY_UPDATES_SCHEMA, rows
    )
    replay(lambda *streams: pair_feeds(*streams, warehouse), *feeds)
    assert read_join_state(warehouse, "left").count() == 4
    key_counts = collect_multiset(read_join_state(warehouse, "right"), "key.*")
    assert (len(key_counts), key_counts.total()) == (8, 2 * 200)


@pytest.mark.parametrize(
    "saved, copies",
    [(None, 4), ({"employee_feed": 2, "salary_feed": 4}, 8)],
    ids=["new", "saved"],
)
def test_edge_case_rows_join_once_using_checkpoint_salt_config(
    spark, warehouse, saved, copies
):
    # The join's weekly time buckets start on Thursdays.
    bucket_start = datetime(2024, 1, 4)
    week = timedelta(weeks=1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        bucket_start + weeks * week + micros * microsecond
        for weeks in (-1, 0, 1)
        for micros in (-1, 0, 1)
    ]
    arrivals = list(enumerate((ts, id) for ts in timestamps for id in (1, 1, -2, None)))
    rows = [
        {"arrival_id": n, "landed_at": ts, "employee_id": id}
        for n, (ts, id) in arrivals
    ]
    feeds = [
        Landing.of(make_df(schema, rows))
        for schema in (EMPLOYEE_UPDATES_SCHEMA, SALARY_UPDATES_SCHEMA)
    ]
    if saved:
        create_json(spark, f"{warehouse.checkpoint(PAIRS_TABLE)}/salts.json", saved)
    is_first_half = col("arrival_id") < len(rows) // 2
    for batch_filter in (is_first_half, ~is_first_half):
        replay_batches(
            pair_feeds(*(feed.stream() for feed in feeds), warehouse),
            [batch_filter],
            *feeds,
        )
    assert_rows(
        warehouse.table(PAIRS_TABLE).read(),
        [
            (
                left_arrival_id,
                right_arrival_id,
                left_key,
                None,
                None,
                (right_ts - left_ts) // timedelta(seconds=1),
            )
            for left_arrival_id, (left_ts, left_key) in arrivals
            for right_arrival_id, (right_ts, right_key) in arrivals
            if left_key is not None
            and left_key == right_key
            and left_ts <= right_ts <= left_ts + week
        ],
    )
    replica_counts = collect_multiset(
        read_join_state(warehouse, "left"), "value.employee_arrival_id"
    )
    assert set(replica_counts.values()) == {copies}
