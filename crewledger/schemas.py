"""Declared schemas of the raw inputs. Dates, and the amounts in feeds, arrive as strings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(18, 2)
FRACTION_TYPE = DecimalType(4, 2)
COMPENSATION_TYPE = DecimalType(22, 2)
TOTAL_TYPE = DecimalType(38, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


DEPARTMENTS_SCHEMA = _build_schema(
    department_id=LongType(),
    department_name=StringType(),
    location=StringType(),
    head_count_budget=LongType(),
)
EMPLOYEES_SCHEMA = _build_schema(
    employee_id=LongType(),
    full_name=StringType(),
    email=StringType(),
    department_id=LongType(),
    job_title=StringType(),
    hire_date=StringType(),
    employment_type=StringType(),
    manager_id=LongType(),
)
SALARIES_SCHEMA = _build_schema(
    salary_id=LongType(),
    employee_id=LongType(),
    base_salary=AMOUNT_TYPE,
    bonus_pct=FRACTION_TYPE,
    currency=StringType(),
    effective_date=StringType(),
)
_ARRIVAL_METADATA_SCHEMA = _build_schema(
    arrival_id=LongType(), source_file=StringType(), landed_at=TimestampNTZType()
)
_RAW_SALARIES_SCHEMA = _build_schema(
    salary_id=LongType(),
    employee_id=LongType(),
    base_salary=StringType(),
    bonus_pct=StringType(),
    currency=StringType(),
    effective_date=StringType(),
)
EMPLOYEE_UPDATES_SCHEMA = StructType([*_ARRIVAL_METADATA_SCHEMA, *EMPLOYEES_SCHEMA])
SALARY_UPDATES_SCHEMA = StructType([*_ARRIVAL_METADATA_SCHEMA, *_RAW_SALARIES_SCHEMA])
EMPLOYEE_SNAPSHOTS_SCHEMA = StructType(
    [*EMPLOYEES_SCHEMA, StructField("snapshot_date", DateType())]
)
LANDING_FILES_SCHEMA = _build_schema(
    file_path=StringType(),
    feed=StringType(),
    landed_at=TimestampNTZType(),
    csv_text=StringType(),
)
GROUP_MEMBERS_SCHEMA = _build_schema(user_name=StringType(), group_name=StringType())
DEPARTMENT_ACCESS_SCHEMA = _build_schema(
    user_name=StringType(), department_id=LongType()
)

RAW_TABLE_SCHEMAS = {
    "departments": DEPARTMENTS_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "salaries": SALARIES_SCHEMA,
    "employee_updates": EMPLOYEE_UPDATES_SCHEMA,
    "salary_updates": SALARY_UPDATES_SCHEMA,
    "employee_snapshots": EMPLOYEE_SNAPSHOTS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "group_members": GROUP_MEMBERS_SCHEMA,
    "department_access": DEPARTMENT_ACCESS_SCHEMA,
}

EMPLOYEE_COLUMNS = tuple(EMPLOYEES_SCHEMA.names)
SALARY_COLUMNS = tuple(SALARIES_SCHEMA.names)
ARRIVAL_ORDER = ("landed_at", "arrival_id")
