"""End-to-end tests for the workflow and CLI, using small CSV files of synthetic employee data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from crewledger.__main__ import main
from crewledger.operators.keyed import KeyedTable
from crewledger.plans import enrichment
from crewledger.plans.enrichment import ENRICHED_TABLE
from crewledger.plans.gold import (
    HEADCOUNT_VIEW,
    PAYROLL_VIEW,
    read_budget_report,
    gold_dept_payroll_summary,
    read_payroll_report,
)
from crewledger.plans.quality import TABLE_KEYS, layer_key_audit
from crewledger.plans.secure_views import SECURE_SUFFIX
from crewledger.plans.title_history import HISTORY_TABLE
from crewledger.sources.warehouse import SCRATCH_PREFIX_SETTING, Warehouse
from crewledger.workflows.drills import StopsBeforePublishing, failing
from crewledger.workflows.full_run import ENRICHED_CHANGES_TABLE, Journal, run_workflow
from crewledger.workflows.refreshes import workflow_change_capture
from crewledger.workflows.refreshes_sql import ENRICHED_CHANGES as CHANGES_SQL
from tests.awkward import EdgeCaseDataGenerator, write_tables
from tests.support import (
    assert_rows,
    assert_tables_equal,
    collect_multiset,
    run_sql,
    get_sample_dir,
)

RUN_DATE = date(2024, 2, 1)
EMPLOYEES_HEADER = "employee_id,full_name,email,department_id,job_title,hire_date,employment_type,manager_id"
SALARIES_HEADER = "salary_id,employee_id,base_salary,bonus_pct,currency,effective_date"
INPUT_FILES = {
    "raw/employees.csv": [
        EMPLOYEES_HEADER,
        "1,Ann,ann@staff.example,10,Clerk,2020-01-01,full_time,",
        "2,Bo,bo@staff.example,10,Clerk,2021-01-01,contract,1",
        "3,Cy,cy@staff.example,10,Clerk,2022-01-01,intern,1",
    ],
    "raw/salaries.csv": [
        SALARIES_HEADER,
        "1,1,1000,0.10,EUR,2023-01-01",
        "2,1,900,0.10,EUR,2020-01-01",
        "3,2,500,0,EUR,2021-01-01",
        "4,3,100,0,EUR,2022-01-01",
    ],
    "raw/departments.csv": [
        "department_id,department_name,location,head_count_budget",
        "10,Sales,Oslo,1",
    ],
    "raw/group_members.csv": ["user_name,group_name", "ann,hr_admin"],
    "raw/department_access.csv": ["user_name,department_id", "bo,10"],
    "landing/employees/a.csv": [
        EMPLOYEES_HEADER,
        "2,Bo,bo@staff.example,10,Lead,2021-01-01,contract,1",
    ],
    "landing/salaries/a.csv": [SALARIES_HEADER, "5,2,700,n/a,EUR,2024-01-15"],
}
EXPECTED_PAYROLL = [("Sales", "Oslo", 2, Decimal(1600), Decimal(800))]


@pytest.fixture
def input_dir(tmp_path):
    for relative_path, lines in INPUT_FILES.items():
        path = tmp_path / "input" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    return str(tmp_path / "input")


def test_warehouse_preserves_rows_across_optimize_rerun_and_reopen(
    warehouse, input_dir, capsys
):
    warehouse_args = [warehouse.root, "--prefix", warehouse.prefix]
    run_args = [
        "run",
        input_dir,
        *warehouse_args,
        "--run-date",
        str(RUN_DATE),
        "--export-date",
        "2024-01-01",
    ]
    for command in (
        run_args,
        ["optimize", *warehouse_args],
        [*run_args, "--no-multi-line"],
    ):
        main(command)
        row_counts = {
            name: warehouse.view(name).count() for name in (*TABLE_KEYS, HISTORY_TABLE)
        }
        assert row_counts == {
            "bronze.employees": 2,
            "bronze.salaries": 4,
            "bronze.departments": 1,
            "bronze.employees_updates": 1,
            "silver.employees": 3,
            "silver.employees_enriched": 2,
            "gold.live_salary_updates": 1,
        }
        assert_rows(read_payroll_report(warehouse), EXPECTED_PAYROLL)
    assert "1600.00" in capsys.readouterr().out

    for num_rows in (1, 2):
        KeyedTable(warehouse.table("gold.keyed"), ["id"]).upsert(
            warehouse.spark.range(num_rows)
        )
    new_prefix = f"new_{warehouse.prefix}"
    query = f"SELECT employment_type FROM {new_prefix}bronze.employees_quarantine"
    main(["sql", warehouse.root, query, "--prefix", new_prefix])
    assert "intern" in capsys.readouterr().out
    reopened_warehouse = replace(warehouse, prefix=new_prefix)
    assert_rows(read_payroll_report(reopened_warehouse), EXPECTED_PAYROLL)
    assert_rows(reopened_warehouse.view("gold.keyed"), [(0,), (1,)])
    assert_rows(reopened_warehouse.view(ENRICHED_CHANGES_TABLE), [])
    for source_name in (ENRICHED_TABLE, HISTORY_TABLE, PAYROLL_VIEW, HEADCOUNT_VIEW):
        assert_rows(reopened_warehouse.view(source_name + SECURE_SUFFIX), [])


def test_failed_run_resumes_with_empty_catalog(warehouse, input_dir):
    with failing(warehouse, ENRICHED_TABLE, StopsBeforePublishing) as faulty_warehouse:
        run_workflow(faulty_warehouse, input_dir, RUN_DATE)
    assert warehouse.table(ENRICHED_TABLE).latest() is None
    assert not warehouse.is_registered(PAYROLL_VIEW)

    reopened_warehouse = replace(warehouse, prefix=f"new_{warehouse.prefix}")
    run_workflow(reopened_warehouse, input_dir, RUN_DATE)
    failed_attempt, resumed_attempt = Journal(reopened_warehouse, RUN_DATE).attempts()
    assert (failed_attempt[ENRICHED_TABLE], resumed_attempt[ENRICHED_TABLE]) == (
        "failed",
        "succeeded",
    )
    assert (failed_attempt["bronze.salaries"], resumed_attempt["bronze.salaries"]) == (
        "succeeded",
        "skipped",
    )
    assert reopened_warehouse.table("bronze.salaries").version().number == 0
    assert_rows(
        read_budget_report(reopened_warehouse),
        [(10, "Sales", "Oslo", 1, 2, 1, "OVER BUDGET")],
    )


def test_refresh_from_employee_export_computes_latest_salaries_once(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path, EdgeCaseDataGenerator(seed=3).tables())
    with (
        patch.object(Warehouse, "scratch", return_value=warehouse),
        patch.object(
            enrichment, "latest_records", wraps=enrichment.latest_records
        ) as latest_records_spy,
    ):
        changes_df = workflow_change_capture(spark, data_dir)
    assert_tables_equal(changes_df.toArrow(), run_sql(CHANGES_SQL, data_dir))
    assert latest_records_spy.call_count == 1
    expected_commits = {
        "bronze.salaries": 1,
        "bronze.departments": 1,
        "bronze.employees": 2,
        ENRICHED_TABLE: 2,
    }
    assert {
        name: len(warehouse.table(name).history()) for name in expected_commits
    } == expected_commits
    refreshed_files = set(warehouse.table(ENRICHED_TABLE).read().inputFiles())
    for view_name in (PAYROLL_VIEW, HEADCOUNT_VIEW):
        assert refreshed_files and refreshed_files <= set(
            warehouse.view(view_name).inputFiles()
        )


def test_gold_view_persists_across_jobs_and_reflects_refresh(
    spark, warehouse, configure
):
    configure({SCRATCH_PREFIX_SETTING: warehouse.prefix})
    published_rows = collect_multiset(
        gold_dept_payroll_summary(spark, get_sample_dir("sf0.001"))
    )
    layer_key_audit(spark, get_sample_dir("sf0.001"))
    assert collect_multiset(warehouse.view(PAYROLL_VIEW)) == published_rows
    warehouse.store(ENRICHED_TABLE, warehouse.view(ENRICHED_TABLE).limit(1))
    assert_rows(warehouse.view(PAYROLL_VIEW).select("employee_count"), [(1,)])


def test_cli_lists_and_runs_jobs_by_name(spark, tmp_path, capsys):
    main(["jobs"])
    assert "latest_salary" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    main(["job", "latest_salary", get_sample_dir("sf0.001"), output_path])
    assert not spark.read.parquet(output_path).isEmpty()
