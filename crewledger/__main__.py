"""Command-line interface: ``python -m crewledger --help``."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

import crewledger
from crewledger.jobs import discover_jobs
from crewledger.plans.gold import read_payroll_report
from crewledger.session import build_session
from crewledger.sources.warehouse import Warehouse
from crewledger.workflows.full_run import restore_catalog, run_workflow
from crewledger.workflows.maintenance import optimize


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.prefix)


def _run(options: Namespace) -> None:
    """Bring a warehouse up to date from CSV files, resuming the date's last run if it failed."""
    warehouse = _open_warehouse(options)
    dates = options.run_date, options.export_date
    run_workflow(warehouse, options.input, *dates, multi_line=options.multi_line)
    read_payroll_report(warehouse).show(truncate=False)


def _run_optimize(options: Namespace) -> None:
    """Cluster a warehouse's enriched table and compact its streamed tables."""
    optimize(_open_warehouse(options))


def _run_sql(options: Namespace) -> None:
    """Show the first rows of a SQL statement over a warehouse's tables and views."""
    warehouse = _open_warehouse(options)
    restore_catalog(warehouse)
    warehouse.spark.sql(options.statement).show(truncate=False)


def _run_job(options: Namespace) -> None:
    """Run one ready-made job over raw Parquet tables and save its result as Parquet."""
    discover_jobs()[options.name](build_session(), options.data_dir).write.parquet(
        options.output
    )


def _list_jobs(options: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34} {job.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("crewledger", description=crewledger.__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "input", help="folder with raw/*.csv and landing/{employees,salaries}"
    )
    run_parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    run_parser.add_argument(
        "--export-date",
        type=date.fromisoformat,
        help="start of a new history (the run date)",
    )
    run_parser.add_argument(
        "--multi-line",
        action=BooleanOptionalAction,
        default=True,
        help="allow line breaks in quoted values; without, large files are split over tasks",
    )
    sql_parser = add_command("sql", _run_sql)
    for warehouse_parser in (
        run_parser,
        sql_parser,
        add_command("optimize", _run_optimize),
    ):
        warehouse_parser.add_argument("warehouse", help="root folder of the warehouse")
        warehouse_parser.add_argument(
            "--prefix", default="", help="put before the layers' names"
        )
    sql_parser.add_argument("statement")
    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="as listed by 'jobs'"
    )
    job_parser.add_argument(
        "data_dir", help="folder with the raw tables, such as employees.parquet"
    )
    job_parser.add_argument("output", help="a new folder for the result")
    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.action(options)


if __name__ == "__main__":
    main()
