"""Data quality checks: rule violations, unparseable values, null or duplicate keys and orphans."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from crewledger.operators.joins import lookup_join, union_with_label
from crewledger.operators.keys import key_statistics
from crewledger.operators.rules import broken_rules, enforce_rules
from crewledger.plans.bronze import EXPORTS, employee_rules
from crewledger.plans.enrichment import ENRICHED_TABLE, build_enriched_warehouse
from crewledger.plans.salary_types import parse_salary_fields
from crewledger.schemas import RAW_TABLE_SCHEMAS, SALARY_COLUMNS
from crewledger.sources.raw import get_raw_path, read_raw_table
from crewledger.sources.routing import Route, get_quarantine_name, write_split
from crewledger.sources.warehouse import Warehouse

VALIDATED_SALARIES_TABLE = "silver.salary_updates"

# Maps each table of a fully built warehouse to its expected primary key.
TABLE_KEYS = {
    "bronze.employees": "employee_id",
    "bronze.salaries": "salary_id",
    "bronze.departments": "department_id",
    "bronze.employees_updates": "employee_id",
    ENRICHED_TABLE: "employee_id",
    "gold.live_salary_updates": "salary_id",
}
_RAW_SOURCE_BY_TABLE = {
    "bronze.employees": "employees",
    "bronze.salaries": "salaries",
    "bronze.departments": "departments",
    "bronze.employees_updates": "employee_updates",
    "gold.live_salary_updates": "salary_updates",
}

# Maps each foreign key to its parent columns. A value must exist in at least one of them.
FOREIGN_KEYS = {
    "employees.department_id": ["departments.department_id"],
    "employees.manager_id": ["employees.employee_id"],
    "salaries.employee_id": ["employees.employee_id"],
    "employee_updates.department_id": ["departments.department_id"],
    "employee_updates.manager_id": [
        "employees.employee_id",
        "employee_updates.employee_id",
    ],
    "salary_updates.employee_id": [
        "employees.employee_id",
        "employee_updates.employee_id",
    ],
}


def check_employment_types(
    tables: Mapping[str, DataFrame], *, strict: bool = False
) -> DataFrame:
    """Return the row count and validation result for each table and employment type.

    In ``strict`` mode, raise ``RuleViolation`` if any table has violations.
    """
    if strict:
        for name, df in tables.items():
            enforce_rules(df, employee_rules(), name)
    types_by_table = {name: df.select("employment_type") for name, df in tables.items()}
    type_counts = (
        union_with_label(types_by_table, "table_name")
        .groupBy("table_name", "employment_type")
        .agg(
            broken_rules(employee_rules()).isNull().alias("allowed"),
            count("*").alias("row_count"),
        )
    )
    violation_count = F.sum(when(~col("allowed"), col("row_count")))
    table_results = type_counts.groupBy("table_name").agg(
        violation_count.isNull().alias("table_passes")
    )
    return lookup_join(type_counts, table_results, ["table_name"])


def validate_salary_feed(warehouse: Warehouse, updates: DataFrame) -> None:
    """Write valid salary updates typed; quarantine the rest as ``raw`` text with failed columns."""
    metadata_columns = ["arrival_id", "source_file"]
    parsed_df = parse_salary_fields(updates.withColumn("raw", struct(*SALARY_COLUMNS)))
    validation_rules = {
        "employee_id": col("employee_id").isNotNull(),
        "base_salary": col("base_salary").isNotNull(),
        "bonus_pct": col("bonus_pct").isNotNull() | col("raw.bonus_pct").isNull(),
        "effective_date": col("effective_date").isNotNull(),
    }
    quarantine_table = warehouse.table(get_quarantine_name(VALIDATED_SALARIES_TABLE))
    write_split(
        parsed_df.withColumn("failed_columns", broken_rules(validation_rules)),
        col("failed_columns").isNotNull(),
        Route(warehouse.table(VALIDATED_SALARIES_TABLE), updates.columns),
        Route(quarantine_table, [*metadata_columns, "raw", "failed_columns"]),
        overwrite=True,
    )


def audit_keys(
    warehouse: Warehouse, table_keys: Mapping[str, str] = TABLE_KEYS
) -> DataFrame:
    """Count rows, null keys and duplicate keys per table. Raise if a table is not registered."""
    missing_tables = [name for name in table_keys if not warehouse.is_registered(name)]
    if missing_tables:
        raise LookupError(f"not registered: {', '.join(missing_tables)}")
    key_stats = {
        name: key_statistics(warehouse.view(name), key)
        for name, key in table_keys.items()
    }
    return union_with_label(key_stats, "table_name")


def find_orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, list[str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Return the IDs in each ``table.column`` that its parent columns lack, with their row counts.

    Both sides are reduced to one row per ID before the anti join, so hot keys cause no skew.
    """

    def select_ids(*columns: str) -> DataFrame:
        column_refs = (column.split(".") for column in columns)
        id_dfs = (
            tables[table].select(col(name).alias("missing_id"))
            for table, name in column_refs
        )
        return reduce(DataFrame.union, id_dfs).filter(col("missing_id").isNotNull())

    def find_missing_ids(column: str, parent_columns: list[str]) -> DataFrame:
        id_counts = (
            select_ids(column).groupBy("missing_id").agg(count("*").alias("row_count"))
        )
        return id_counts.join(
            select_ids(*parent_columns).distinct(), "missing_id", "anti"
        )

    orphans = {
        column: find_missing_ids(column, parents)
        for column, parents in foreign_keys.items()
    }
    return union_with_label(orphans, "source_column")


def employment_type_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the employee tables against the employment type rule and flag invalid values.

    Returns one row per table and value, showing what must be cleaned before enforcing the rule.
    """
    table_names = ("employees", "employee_updates", "employee_snapshots")
    tables = {name: read_raw_table(spark, data_dir, name) for name in table_names}
    return check_employment_types(tables, strict=strict)


def salary_cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary updates quarantined for a missing key or an unparseable value.

    Each row keeps its raw text and lists every failed column, so it can be fixed in one pass. Only
    the bonus may be null. Valid updates are stored with typed columns.
    """
    warehouse = Warehouse.scratch(spark)
    validate_salary_feed(warehouse, read_raw_table(spark, data_dir, "salary_updates"))
    quarantined_df = warehouse.table(
        get_quarantine_name(VALIDATED_SALARIES_TABLE)
    ).read()
    return quarantined_df.select("arrival_id", "source_file", "raw.*", "failed_columns")


def layer_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of null and duplicate keys, which make joins drop or fan out rows.

    To run standalone, this builds the enriched table and registers the raw files in place.
    """
    warehouse = build_enriched_warehouse(spark, data_dir)
    for name, source in _RAW_SOURCE_BY_TABLE.items():
        warehouse.register_files(
            name, RAW_TABLE_SCHEMAS[source].names, get_raw_path(data_dir, source)
        )
    return audit_keys(warehouse)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of salaries, employees and their update feeds.

    Returns one row per foreign key column and missing ID. A feed may reference an employee who
    exists only in the employee feed. Null foreign keys are ignored.
    """
    table_names = (*EXPORTS, "employee_updates", "salary_updates")
    return find_orphans(
        {name: read_raw_table(spark, data_dir, name) for name in table_names}
    )
