"""Live department payroll built from both feeds, queryable in SQL while the streams run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.keyed import KeyedTable
from crewledger.operators.keys import latest_per_key
from crewledger.parallel import run_concurrently
from crewledger.plans.current_state import deduplicate_employees
from crewledger.plans.enrichment import PAY_COLUMN, current_pay
from crewledger.plans.pay_refresh import get_latest_pay_terms
from crewledger.plans.salary_types import extract_pay_terms, filter_parseable_dates
from crewledger.schemas import ARRIVAL_ORDER, TOTAL_TYPE
from crewledger.sources.raw import read_raw_table, read_raw_tables
from crewledger.sources.versioned import Batch
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.flow import Flow
from crewledger.streaming.replay import replay

LIVE_STAFF_TABLE = "silver.live_staff"
LIVE_PAY_TABLE = "silver.live_pay"
LIVE_PAYROLL_VIEW = "gold.live_payroll"

_ASSIGNMENT_COLUMNS = ("employee_id", "department_id")
_PAYROLL_QUERY = f"""
    SELECT department_id, count(*) AS employee_count,
           CAST(sum({PAY_COLUMN}) AS {TOTAL_TYPE.simpleString()}) AS total_payroll
    FROM {{staff}} JOIN {{pay}} USING (employee_id)
    GROUP BY department_id
"""


class LivePayroll:
    """Maintains a department assignment table, a pay table and a view that joins them.

    Each feed writes to its own table, so neither blocks the other and they can run in any order.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.staff = KeyedTable(warehouse.table(LIVE_STAFF_TABLE), ["employee_id"])
        self.pay = KeyedTable(warehouse.table(LIVE_PAY_TABLE), ["employee_id"])

    def start(self, employees: DataFrame, salaries: DataFrame) -> None:
        """Initialise any missing tables from the exports and create the view."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.staff.create_if_missing(
                deduplicate_employees(employees).select(*_ASSIGNMENT_COLUMNS)
            ),
            lambda: self.pay.create_if_missing(current_pay(salaries)),
        )
        self.warehouse.register(LIVE_STAFF_TABLE)
        self.warehouse.register(LIVE_PAY_TABLE)
        self.warehouse.create_view(
            LIVE_PAYROLL_VIEW,
            _PAYROLL_QUERY,
            staff=LIVE_STAFF_TABLE,
            pay=LIVE_PAY_TABLE,
        )

    def follow_employees(self, updates: DataFrame) -> Flow:
        """Build a flow that upserts each employee's department from their latest update."""

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            latest_df = latest_per_key(batch_df, ["employee_id"], ARRIVAL_ORDER)
            self.staff.upsert(latest_df.select(*_ASSIGNMENT_COLUMNS), batch)

        assignments = updates.select(*_ASSIGNMENT_COLUMNS, *ARRIVAL_ORDER).dropna(
            subset="employee_id"
        )
        flow = Flow(
            assignments, self.warehouse.checkpoint(LIVE_STAFF_TABLE), write_batch
        )
        return flow.showing(self.warehouse, LIVE_STAFF_TABLE)

    def follow_salaries(self, updates: DataFrame) -> Flow:
        """Build a flow that upserts pay from dated updates, keeping the latest effective date."""

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            existing_df = self.pay.read(matching=batch_df.select("employee_id")).drop(
                PAY_COLUMN
            )
            self.pay.upsert(
                get_latest_pay_terms(
                    existing_df.unionByName(batch_df, allowMissingColumns=True)
                ),
                batch,
            )

        pay_terms = filter_parseable_dates(extract_pay_terms(updates))
        flow = Flow(pay_terms, self.warehouse.checkpoint(LIVE_PAY_TABLE), write_batch)
        return flow.showing(self.warehouse, LIVE_PAY_TABLE)


def stream_live_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return paid headcount and payroll per department from the live view.

    The view reflects every committed batch and never a partial one, so a dashboard can poll it.
    """
    warehouse = Warehouse.scratch(spark)
    payroll = LivePayroll(warehouse)
    payroll.start(*read_raw_tables(spark, data_dir, "employees", "salaries"))
    run_concurrently(
        spark,
        partial(
            replay,
            payroll.follow_employees,
            read_raw_table(spark, data_dir, "employee_updates"),
        ),
        partial(
            replay,
            payroll.follow_salaries,
            read_raw_table(spark, data_dir, "salary_updates"),
        ),
    )
    return warehouse.view(LIVE_PAYROLL_VIEW)
