"""Small raw tables with nulls, duplicates, ties, malformed values and a skewed employee ID.

The skewed ID appears on a third of the rows. All people, addresses and corrupted values are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from crewledger.schemas import EMPLOYEE_COLUMNS, RAW_TABLE_SCHEMAS, SALARY_COLUMNS
from tests.support import make_arrow_table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SKEWED_ID = 7
IDS = [None, -3, 0, 2**63 - 1, *range(1, 60)]
DEPARTMENT_IDS = [None, -1, 0, 1, 1, 1, 2, 3, 4, 99]
TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    " padded ",
    "Żółć İ",
    "#1",
    "null",
]
TITLES = [
    None,
    "",
    "Clerk",
    "Clerk",
    "Clerk",
    "clerk",
    "Clerk ",
    "Lead Buyer",
    "long " * 300,
]
TYPES = [
    None,
    "",
    "Full_Time",
    " contract",
    *["full_time", "part_time", "contract"] * 3,
]
CURRENCIES = [None, "", " ", "EUR", "EUR", " eur", "USD", "ßfr"]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2023-02-29",
    "2023-1-5",
    "2023-05-06T00:00",
    "2024-03-01 24:00:00",
]
AMOUNTS = [
    None,
    "0.00",
    "-120.50",
    "0.05",
    "100.10",
    "100.10",
    "300.30",
    "9999999999999999.99",
]
BONUS_PCTS = [None, "0.00", "0.05", "0.05", "0.10", "-1.00", "99.99"]
EDGE_CASE_NUMBERS = [
    "",
    "5%",
    "4250,00",
    "1e3",
    ".5",
    "+1",
    " 12.345 ",
    "-0.005",
    "1" * 20,
    "99.995",
]
SNAPSHOT_DATES = [
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2024, 10, 15),
    date(2024, 12, 31),
]
# Timestamps cluster around the time boundaries at which job behaviour changes.
INGESTION_TIMESTAMPS = [
    datetime.fromisoformat(day) + timedelta(**offset)
    for day in [
        "2024-01-01",
        "2024-03-10",
        "2024-03-31",
        "2024-07-01",
        "2024-10-01",
        "2025-01-01",
    ]
    for offset in [{"microseconds": -1}, {}, {"hours": 2.5}, {"days": 1}, {"days": 7}]
]


class EdgeCaseDataGenerator:
    """Generates random raw tables, deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        """Generate the rows of every raw table, keyed by table name."""
        employees = [
            self.employee(employee_id)
            for employee_id in IDS
            if self.random.random() < 0.9
        ]
        users = ["ann", "bo", "cy", "di", "1", "01", "-1", "0", "99", "2 "]
        groups = ["hr_admin", "HR_Admin", "pii_hr_access", "staff", "staff", "staff"]
        return {
            "departments": [
                (-1, None, None, None),
                (0, "", " Oslo ", 0),
                (1, "Sales", "Oslo", 3),
                (2, "Sales", "Oslo", 100),
                (3, 'R&D, "new"', "Łódź", None),
                (4, "sales", None, 1),
                (5, "Unstaffed", "Oslo", 2),
            ],
            "employees": self.export(employees),
            "salaries": self.with_copies(
                [self.salary(salary_id) for salary_id in self.shuffled(400)]
            ),
            "employee_updates": self.feed(
                [self.employee(self.employee_id()) for _ in range(300)]
            ),
            "salary_updates": self.feed([self.salary_update() for _ in range(300)]),
            "employee_snapshots": [
                (*row, day)
                for day in SNAPSHOT_DATES
                for row in self.export(self.churned(employees))
            ],
            "landing_files": self.uploads(),
            "group_members": [(self.pick(users), self.pick(groups)) for _ in range(25)],
            "department_access": [
                (self.pick([None, "gone", *users]), self.pick(DEPARTMENT_IDS))
                for _ in range(30)
            ],
        }

    def shuffled(self, count: int) -> list[int]:
        return self.random.sample(range(count), count)

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def employee_id(self) -> int | None:
        return self.pick([SKEWED_ID, self.pick(IDS), self.pick(IDS)])

    def day(self, first_year: int, last_year: int) -> str | None:
        year = self.random.randint(first_year, last_year)
        date_str = f"{year}-{self.pick(['01-01', '01-31', '03-10', '06-30', '07-01', '12-31'])}"
        return self.pick(
            [
                date_str,
                date_str,
                date_str,
                f" {date_str} ",
                f"{date_str} 02:30:00",
                self.pick(BAD_DATES),
            ]
        )

    def employee(self, employee_id: int | None) -> tuple:
        email = self.pick([None, "", f" P{self.random.randrange(25)}@staff.example"])
        return (
            employee_id,
            self.pick(TEXTS),
            email and self.pick([email, email.strip().lower()]),
            self.pick(DEPARTMENT_IDS),
            self.pick(TITLES),
            self.day(2012, 2024),
            self.pick(TYPES),
            self.pick(IDS),
        )

    def export(self, employees: list[tuple]) -> list[tuple]:
        conflicting_rows = [self.employee(self.pick(IDS)) for _ in range(4)]
        return (
            self.with_copies(employees)
            + conflicting_rows
            + [(None,) * len(EMPLOYEE_COLUMNS)]
        )

    def churned(self, employees: list[tuple]) -> list[tuple]:
        retained_rows = (row for row in employees if self.random.random() < 0.8)
        return [self.pick([row, row, self.employee(row[0])]) for row in retained_rows]

    def salary(self, salary_id: int) -> tuple:
        amount, bonus = (
            text and Decimal(text) for text in map(self.pick, (AMOUNTS, BONUS_PCTS))
        )
        return (
            salary_id,
            self.employee_id(),
            amount,
            bonus,
            self.pick(CURRENCIES),
            self.day(2020, 2024),
        )

    def salary_update(self) -> tuple:
        return (
            self.pick([None, 1, self.random.randrange(100)]),
            self.employee_id(),
            self.pick(AMOUNTS * 3 + EDGE_CASE_NUMBERS),
            self.pick(BONUS_PCTS * 4 + EDGE_CASE_NUMBERS),
            self.pick(CURRENCIES),
            self.day(2023, 2024),
        )

    def feed(self, rows: list[tuple]) -> list[tuple]:
        return [
            (
                update_id,
                f"delivery_{self.random.randrange(100)}.csv",
                self.pick(INGESTION_TIMESTAMPS),
                *row,
            )
            for update_id, row in zip(self.shuffled(len(rows)), rows)
        ]

    def uploads(self) -> list[tuple]:
        contents = [
            ("employees", None),
            ("salaries", ""),
            ("salaries", BYTE_ORDER_MARK + "\r\n\n"),
        ]
        for _ in range(20):
            employees = [
                self.employee(self.employee_id())
                for _ in range(self.random.randrange(8))
            ]
            salaries = [self.salary_update() for _ in range(self.random.randrange(8))]
            contents.append(("employees", self.csv_text(EMPLOYEE_COLUMNS, employees)))
            contents.append(("salaries", self.csv_text(SALARY_COLUMNS, salaries)))
        contents.append(
            ("shifts", "day,start,hours,unused\n2024-01-02,2024-01-02 08:00:00,7.5,")
        )
        return [
            (f"landing/upload_{index}.csv", feed, self.pick(INGESTION_TIMESTAMPS), text)
            for index, (feed, text) in enumerate(
                self.with_copies(contents) + contents[:2]
            )
        ]

    def csv_text(self, columns: tuple[str, ...], rows: list[tuple]) -> str:
        reordered = self.random.sample(columns, len(columns))
        header = self.pick(
            [columns, reordered, reordered[1:], [*columns, "note", columns[0]]]
        )
        lines = [
            self.pick(["", "\n"])
            + ",".join(self.pick([name, f" {name.upper()}"]) for name in header)
        ]
        for row in rows:
            values = {"note": self.pick(TEXTS), **dict(zip(columns, row))}
            line = ",".join(self.csv_field(values[name]) for name in header)
            malformed_lines = ["", line[: len(line) // 2], line + ",", line + '"']
            lines.append(self.pick([line] * 8 + malformed_lines))
        line_ending = self.pick(["\n", "\r\n"])
        return (
            self.pick(["", BYTE_ORDER_MARK])
            + line_ending.join(lines)
            + self.pick(["", line_ending])
        )

    def csv_field(self, value: object) -> str:
        text = "" if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if {'"', ","} & set(text) else self.pick([text, text, quoted])


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every raw table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in RAW_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
