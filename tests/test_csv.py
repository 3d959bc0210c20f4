"""Tests for CSV exports, uploads and bronze validation. All data, valid or malformed, is synthetic."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from crewledger.operators.rules import RuleViolation
from crewledger.plans import bronze, intake
from crewledger.plans.quality import (
    VALIDATED_SALARIES_TABLE,
    audit_keys,
    check_employment_types,
    validate_salary_feed,
)
from crewledger.schemas import (
    DEPARTMENTS_SCHEMA,
    EMPLOYEE_UPDATES_SCHEMA,
    EMPLOYEES_SCHEMA,
    LANDING_FILES_SCHEMA,
    SALARY_UPDATES_SCHEMA,
)
from crewledger.sources.csv_files import read_csv, write_csv
from crewledger.sources.routing import get_quarantine_name
from crewledger.sources.uploads import data_lines, parse_lines
from tests.awkward import BYTE_ORDER_MARK, TEXTS
from tests.support import assert_rows, make_df


def uploads(*contents):
    landed_at = datetime(2024, 1, 1)
    return make_df(
        LANDING_FILES_SCHEMA,
        [(f"{n}.csv", "employees", landed_at, text) for n, text in enumerate(contents)],
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        *TEXTS,
        *[
            '""',
            '"a"',
            'a""b',
            '",',
            '\\"',
            "\t",
            "\0",
            "😀",
            "x" * 100_000,
            BYTE_ORDER_MARK + "a",
        ],
        *["a\nb", "a\r\nb", "a\rb", "\n", "\r", "a\n\n#b"],
    ]
    df = make_df("first string, last string", [(text, text) for text in texts])
    write_csv(df, str(tmp_path))
    reloaded_df = read_csv(spark, str(tmp_path), df.schema)
    assert_rows(reloaded_df, [(text or None,) * 2 for text in texts])


def test_read_csv_maps_columns_by_header_and_fails_on_schema_mismatch(spark, tmp_path):
    def read_departments(text):
        path = tmp_path / f"{len(text)}.csv"
        path.write_bytes(text.encode())
        return read_csv(spark, str(path), DEPARTMENTS_SCHEMA).select(
            *DEPARTMENTS_SCHEMA.names
        )

    header = "location,head_count_budget,department_name,department_id"
    assert_rows(
        read_departments(f"{header}\r\nOslo,,Sales,1\r\n"), [(1, "Sales", "Oslo", None)]
    )
    with pytest.raises(
        ValueError, match="lacks the columns location, head_count_budget"
    ):
        read_departments("department_id,department_name\n1,Sales\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_departments(f"{header}\nOslo,many,Sales,1\n").collect()


def test_multi_line_option_controls_file_splitting_and_embedded_newlines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    plain_path = tmp_path / "plain.csv"
    quoted_path = tmp_path / "quoted.csv"
    plain_path.write_text("\n".join(["n", *map(str, range(2000))]))
    df = read_csv(spark, str(plain_path), multi_line=False)
    assert_rows(df, zip(range(2000)))
    assert df.rdd.getNumPartitions() > 5
    quoted_path.write_text("note\n" + '"two\nlines"\n' * 2000)
    assert_rows(read_csv(spark, str(quoted_path)), [("two\nlines",)] * 2000)


def test_compares_inferred_types_with_declared_schema(spark, tmp_path):
    path = tmp_path / "departments.csv"
    path.write_text("department_id,head_count_budget,opened\n1,n/a,2020-01-01\n2,5,\n")
    assert_rows(
        bronze.compare_inferred_types(spark, "departments", str(path)),
        [
            ("department_id", "int", "bigint", 2, 2),
            ("head_count_budget", "string", "bigint", 2, 2),
            ("opened", "date", None, 2, 1),
        ],
    )


def test_reload_overwrites_table_and_quarantine(warehouse, tmp_path):
    path = str(tmp_path / "employees.csv")
    employment_types = ["contract", "contract", "Contract", None]
    write_csv(
        make_df(
            EMPLOYEES_SCHEMA, [{"employment_type": value} for value in employment_types]
        ),
        path,
    )
    for _ in range(2):
        bronze.load_export(warehouse, "employees", path)
    bronze_df = warehouse.view("bronze.employees").select(
        "employment_type", "_source_file"
    )
    assert_rows(bronze_df, [("contract", "employees.csv")] * 2)
    quarantined_df = warehouse.table("bronze.employees_quarantine").read()
    assert_rows(
        quarantined_df.select("employment_type", "broken_rules"),
        [("Contract", "valid_employment_type"), (None, "valid_employment_type")],
    )


def test_append_deliveries_is_atomic_per_file_idempotent_and_accepts_corrections(
    warehouse,
):
    def ingest(*rows):
        rows = [
            {"source_file": name, "employment_type": employment_type}
            for name, employment_type in rows
        ]
        bronze.append_deliveries(
            warehouse, make_df(EMPLOYEE_UPDATES_SCHEMA, rows), bronze.employee_rules()
        )

    def read_source_files(table_name):
        return warehouse.table(table_name).read().select("source_file")

    for _ in range(2):
        ingest(("good", "contract"), ("bad", "contract"), ("bad", None))
    assert_rows(read_source_files(bronze.DELIVERIES_TABLE), [("good",)])
    assert_rows(
        read_source_files(get_quarantine_name(bronze.DELIVERIES_TABLE)),
        [("bad",), ("bad",)],
    )
    ingest(("bad", "contract"))
    assert_rows(read_source_files(bronze.DELIVERIES_TABLE), [("good",), ("bad",)])


def test_strict_mode_raises_on_rule_violations():
    employees = make_df("employment_type string", zip(["contract", "temp", None]))
    with pytest.raises(RuleViolation) as exc_info:
        check_employment_types({"staff": employees}, strict=True)
    assert exc_info.value.counts == {"valid_employment_type": 2}


def test_key_audit_fails_on_missing_table(warehouse):
    with pytest.raises(LookupError, match="bronze.employees"):
        audit_keys(warehouse)


def test_salary_updates_are_cast_or_quarantined_with_all_failed_columns(warehouse):
    rows = [
        {
            "arrival_id": 1,
            "employee_id": 1,
            "base_salary": " -5 ",
            "effective_date": "2024-01-02",
        },
        {"arrival_id": 2, "base_salary": "5,00", "bonus_pct": ""},
    ]
    validate_salary_feed(warehouse, make_df(SALARY_UPDATES_SCHEMA, rows))
    valid_df = warehouse.table(VALIDATED_SALARIES_TABLE).read()
    assert_rows(
        valid_df.select("base_salary", "effective_date"), [(-5.0, datetime(2024, 1, 2))]
    )
    quarantined_df = warehouse.table(
        get_quarantine_name(VALIDATED_SALARIES_TABLE)
    ).read()
    assert_rows(
        quarantined_df.select("raw.base_salary", "failed_columns"),
        [("5,00", "employee_id,base_salary,bonus_pct,effective_date")],
    )


def test_uploaded_lines_are_numbered_unquoted_and_validated():
    long_field = 'ab"",' * 20_000
    fields_by_line = {
        '"x,""y""",': ['x,"y"', None],
        '"", z ': [None, " z "],
        f'"{long_field}",1': [long_field.replace('""', '"'), "1"],
        "short": None,
        "too,many,fields": None,
        'in"side,1': None,
        '"open,1': None,
        '"closed"early,1': None,
    }
    text = BYTE_ORDER_MARK + "\r\n A ,b\n\n" + "\r\n".join(fields_by_line)
    parsed = data_lines(uploads(text, None, "", "only,header"), "employees").collect()
    assert {row.line_no: row.fields for row in parsed} == dict(
        enumerate(fields_by_line.values(), 4)
    )
    assert all(row.header == ["a", "b"] for row in parsed)


def test_intake_preserves_raw_text_of_quarantined_lines(warehouse):
    text = "hire_date,EMPLOYEE_ID,employee_id\n2020-01-02,1,x\nsoon,2,2\n3"
    intake.load_employee_uploads(warehouse, uploads(text))
    valid_df = warehouse.table(intake.UPLOADED_EMPLOYEES_TABLE).read()
    assert_rows(
        valid_df.select("employee_id", "hire_date", "email"),
        [(1, date(2020, 1, 2), None)],
    )
    quarantined_df = warehouse.table(
        get_quarantine_name(intake.UPLOADED_EMPLOYEES_TABLE)
    ).read()
    assert_rows(
        quarantined_df.select("status", "line"),
        [("bad_value", "soon,2,2"), ("malformed", "3")],
    )


def test_schema_inference_widens_types_across_files(warehouse):
    files = uploads(
        "a,b,c,d,e,f\n1,1,2024-01-01,2024-01-01,1,",
        "e,d,b\nx,2024-01-01 10:00:00,1.5\nmalformed",
    )
    warehouse.table(intake.FEED_SCHEMAS_TABLE).overwrite(
        intake.infer_column_types(parse_lines(files))
    )
    saved_schema = intake.load_feed_schema(warehouse, "employees")
    assert (
        saved_schema.simpleString()
        == "struct<a:bigint,b:double,c:date,d:timestamp,e:string,f:string>"
    )
