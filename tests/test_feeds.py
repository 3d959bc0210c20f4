"""Tests for CSV ingestion from landing folders. All data, valid or malformed, is synthetic."""

import gzip
import os
from datetime import datetime, timezone

import pytest

from crewledger.plans.current_state import latest_updates
from crewledger.schemas import EMPLOYEE_COLUMNS
from crewledger.sources.routing import get_quarantine_name
from crewledger.streaming.csv_feed import EXTRA_COLUMNS
from crewledger.streaming.ingest import EMPLOYEE_FEED_TABLE, EMPLOYEE_CSV_FEED
from tests.support import assert_rows

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def land(path, *lines, header=EMPLOYEE_COLUMNS, dated=NEW_YEAR):
    content = "\n".join([",".join(header), *lines]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    os.utime(path, (0, dated.replace(tzinfo=timezone.utc).timestamp()))


def test_each_file_is_ingested_once_with_its_modification_time(warehouse, folder):
    def ingest_and_read():
        EMPLOYEE_CSV_FEED.drain(warehouse, str(folder), files_per_batch=1)
        return warehouse.view(EMPLOYEE_FEED_TABLE).select(
            "source_file", "landed_at", "employee_id"
        )

    assert_rows(ingest_and_read(), [])
    land(folder / "a.csv", "1,,,,,,,")
    land(folder / "b.csv", "2,,,,,,,")
    expected = [("a.csv", NEW_YEAR, 1), ("b.csv", NEW_YEAR, 2)]
    for _ in range(2):
        assert_rows(ingest_and_read(), expected)
    old_mtime = datetime(2020, 1, 1)
    land(folder / "archived.csv", "3,,,,,,,", dated=old_mtime)
    assert_rows(ingest_and_read(), [*expected, ("archived.csv", old_mtime, 3)])


def test_feed_handles_schema_drift_and_malformed_lines_without_data_loss(
    warehouse, folder
):
    land(folder / "a.csv", '1,"Ann\nLee",,,,,,', "E17,Bo,,,,,,", "3,Cy")
    EMPLOYEE_CSV_FEED.drain(warehouse, str(folder))
    land(
        folder / "b [2]%.csv",
        ",,,,,,Di,4",
        header=map(str.upper, EMPLOYEE_COLUMNS[::-1]),
    )
    land(folder / "c.csv.gz", "5,Ed,,,,,,,B", header=[*EMPLOYEE_COLUMNS, "pay.grade"])
    land(folder / "d.csv", "6,Flo,,,,,", header=EMPLOYEE_COLUMNS[:-1])
    land(folder / "e.csv", "7,Gus,,,,,,")
    land(folder / "f.csv", header=[])
    for _ in range(2):
        EMPLOYEE_CSV_FEED.drain(warehouse, str(folder))
    assert_rows(
        warehouse.view(EMPLOYEE_FEED_TABLE).select(
            "employee_id", "full_name", EXTRA_COLUMNS
        ),
        [
            (1, "Ann\nLee", None),
            (4, "Di", None),
            (5, "Ed", '{"pay.grade":"B"}'),
            (7, "Gus", None),
        ],
    )
    assert_rows(
        warehouse.table(get_quarantine_name(EMPLOYEE_FEED_TABLE))
        .read()
        .select("reason", "record"),
        [
            ("malformed", "E17,Bo,,,,,,"),
            ("malformed", "3,Cy"),
            ("lacks manager_id", '{"employee_id":6,"full_name":"Flo"}'),
        ],
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_glob_characters_in_file_name_do_not_cause_duplicates(
    warehouse, folder, multi_line
):
    land(folder / "a.csv", "1,,,,,,,")
    land(folder / "empty [1].csv")
    EMPLOYEE_CSV_FEED.drain(warehouse, str(folder), multi_line=multi_line)
    assert_rows(warehouse.view(EMPLOYEE_FEED_TABLE).select("employee_id"), [(1,)])


def test_files_with_arrival_ids_and_standard_header_are_parsed_once(
    warehouse, folder, configure
):
    configure({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    standard_header = ["arrival_id", *EMPLOYEE_COLUMNS]
    landing_files = {
        "a [1]%.csv": (
            standard_header,
            "1,1,,,,,,,",
            "1,1,,,,,,,",
            ",,Bo,,,,,,",
            "cut",
        ),
        "b.csv": (standard_header[::-1], ",,,,,,Cy,3,2"),
        "c.csv": (standard_header,),
        "d.csv.gz": (standard_header, "3,4,Di,,,,,,"),
    }
    for day, (name, (header, *lines)) in enumerate(landing_files.items(), 1):
        land(folder / name, *lines, header=header, dated=datetime(2024, 1, day))
    (folder / "e.csv.gz").touch()
    stream = EMPLOYEE_CSV_FEED.follow(warehouse, str(folder), files_per_batch=1)
    query = stream.start(availableNow=True)
    query.awaitTermination()
    assert_rows(
        warehouse.view(EMPLOYEE_FEED_TABLE).select(
            "arrival_id", "employee_id", "full_name"
        ),
        [(1, 1, None), (1, 1, None), (None, None, "Bo"), (2, 3, "Cy"), (3, 4, "Di")],
    )
    assert_rows(
        warehouse.table(get_quarantine_name(EMPLOYEE_FEED_TABLE))
        .read()
        .select("record"),
        [("cut",)],
    )
    input_row_counts = dict(
        zip(landing_files, (batch.numInputRows for batch in query.recentProgress))
    )
    assert (input_row_counts["a [1]%.csv"], input_row_counts["d.csv.gz"]) == (4, 1)


def test_ingests_files_in_subfolders(warehouse, folder):
    for day in (1, 2):
        (folder / f"day{day}").mkdir()
        land(folder / f"day{day}" / "a.csv", f"{day},,,,,,,")
    EMPLOYEE_CSV_FEED.drain(warehouse, str(folder))
    assert_rows(warehouse.view(EMPLOYEE_FEED_TABLE).select("employee_id"), [(1,), (2,)])


@pytest.mark.parametrize("multi_line", [True, False])
def test_latest_update_follows_file_and_line_order(
    warehouse, folder, configure, multi_line
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    land(folder / "a.csv", *(f"{n % 2},,,,Trainee {999 - n},,," for n in range(200)))
    land(folder / "b.csv", "1,,,,Analyst,,,")
    EMPLOYEE_CSV_FEED.drain(warehouse, str(folder), multi_line=multi_line)
    ingested_df = warehouse.view(EMPLOYEE_FEED_TABLE)
    assert ingested_df.select("arrival_id").distinct().count() == 201
    latest_df = latest_updates(ingested_df).select("employee_id", "job_title")
    assert_rows(latest_df, [(0, "Trainee 801"), (1, "Analyst")])
