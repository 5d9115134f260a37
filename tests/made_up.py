"""Small synthetic tables covering edge cases. All student records and malformed CSV and JSON are generated for tests."""

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rollbook.operators.columns import to_arrow_table
from rollbook.schemas import ACTIVITY_HOURS, DAILY_HOURS, FIELDS
from rollbook.sources.tables import TABLE_SCHEMAS
from tests.support import NAN

HOT_STUDENT_ID = 77
STUDENT_IDS = [1, 2001, -3, 0, 2**40, 2**63 - 1, *range(5, 30)]
HOURS = [None, NAN, -1.0, 0.0, 4.9, 5.0, 5.1, 7.25, 24.0, 24.5, 420.0]
GRADES = [None, NAN, -1.0, 0.0, 2.0, 2.01, 3.0, 3.01, 6.99, 7.0, 9.74, 9.75, 10.0, 85.0]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'say "so", twice',
    "back\\slash\\",
    "Élevé",
    "Élevé",
    "高 😀",
]
STRESS_LEVELS = ["Low", "Moderate", "High"] * 5 + [
    "high",
    "High ",
    "Medium",
    "two\nlines",
    "dos\r\nend",
    *EDGE_CASE_LABELS,
]
GENDERS = ["Male", "Female"] * 6 + [
    "female",
    " Male",
    "long, " * 400,
    *EDGE_CASE_LABELS,
]
CHANGE_TYPES = (
    ["insert", "update", "replace", "delete"] * 4
    + ["insert", "update"] * 4
    + ["UPDATE", "archive", None]
)
EDGE_CASE_NUMBERS = [
    "",
    "NA",
    "N/A",
    "NaN",
    "None",
    "null",
    " 7.5 ",
    "9,8",
    "1e1",
    ".5",
    "+5.",
    "6d",
    "Infinity",
    " NA",
]
EDGE_CASE_IDS = [
    "",
    "NA",
    " 12 ",
    "12.0",
    "-4",
    "9223372036854775807",
    "9223372036854775808",
    "S-1",
    "1e3",
]


def write_tables(output_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all ten tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def format_csv_line(fields: Iterable[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate randomly ordered tables with nulls, NaN, boundary values, duplicates, orphan rows and one hot key."""
    generator = _RandomDataGenerator(seed)
    known_ids = [HOT_STUDENT_ID, *STUDENT_IDS[:-6]]
    tables = {
        "student_records": generator.numbered(
            "record_no", [generator.record() for _ in range(150)] + [{}]
        ),
        "student_docs": generator.numbered(
            "doc_id", [generator.record() for _ in range(40)]
        ),
        "genders": [
            {"gender_id": key, "gender_name": name}
            for key, name in [
                (1, "Female"),
                (2, "Male"),
                (4, None),
                (6, "Male"),
                (7, ""),
                (9, "Unused"),
            ]
        ],
        "students": [generator.student(student_id) for student_id in known_ids],
        "student_grades": generator.numbered(
            "grade_id",
            [
                {"student_id": generator.student_id(), "grade_value": generator.grade()}
                for _ in range(50)
            ],
        ),
        "daily_activities": generator.numbered(
            "activity_id",
            [
                {
                    "student_id": generator.student_id(),
                    **{name: generator.hours() for name in ACTIVITY_HOURS},
                }
                for _ in range(90)
            ],
        ),
        "student_changes": generator.redelivered(
            [generator.change(change_id) for change_id in range(300)]
        ),
        "doc_feed": generator.redelivered(
            [
                {
                    "message_id": i,
                    "sent_at": generator.moment(),
                    "doc_json": generator.message(),
                }
                for i in range(120)
            ]
        ),
        "doc_store_files": [
            {"file_id": i, "file_text": text}
            for i, text in enumerate(generator.store_files())
        ],
        "intake_lines": [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, lines in enumerate(generator.csv_files())
            for line_no, text in enumerate(lines, start=1)
            if text is not None
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    def student_id(self) -> int | None:
        return (
            HOT_STUDENT_ID
            if self.random() < 1 / 3
            else self.choice([None, None, *STUDENT_IDS])
        )

    def hours(self) -> float | None:
        return (
            self.choice(HOURS) if self.random() < 0.3 else round(self.uniform(0, 10), 1)
        )

    def grade(self) -> float | None:
        return self.choice(GRADES) if self.random() < 0.6 else self.uniform(0, 10)

    def moment(self) -> datetime:
        return datetime(2025, 9, 1, 23, 30) + timedelta(hours=self.randrange(60))

    def record(self) -> dict:
        values = [
            self.student_id(),
            *(self.hours() for _ in DAILY_HOURS),
            self.choice(STRESS_LEVELS),
            self.choice(GENDERS),
        ]
        return dict(zip(FIELDS, [*values, self.grade()]))

    def student(self, student_id: int | None) -> dict:
        gender_id = (
            1
            if student_id == HOT_STUDENT_ID
            else self.choice([1, 1, 1, 2, 2, 2, 4, 6, 7, 50, None])
        )
        return {
            "student_id": student_id,
            "gender_id": gender_id,
            "stress_level": self.choice(STRESS_LEVELS),
        }

    def change(self, change_id: int) -> dict:
        metadata = {
            "change_id": change_id,
            "changed_at": self.moment(),
            "change_kind": self.choice(CHANGE_TYPES),
        }
        return self.student(None) | metadata | {"student_id": self.student_id()}

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def numbered(self, id_col: str, rows: list[dict]) -> list[dict]:
        return [
            row | {id_col: 3 * i + self.randrange(3)}
            for i, row in enumerate(self.redelivered(rows))
        ]

    def document(self) -> dict:
        document = self.record()
        for name in self.sample(FIELDS, self.randrange(3)):
            document[name] = self.choice(
                ["7", " 8.5", "high", True, [1], {"grades": 1}, 5, 2.5, 2**64, None]
            )
        if self.random() < 0.3:
            document |= {
                "Grades": document.pop("grades"),
                "note": {"student_id": 1, "text": '"}, {"'},
            }
        return document

    def message(self) -> str | None:
        text = json.dumps(self.document(), ensure_ascii=self.random() < 0.5)
        malformed = [
            None,
            "",
            "null",
            "17",
            f"[{text}]",
            text[:-1],
            text[:30],
            text + " x",
            text + text,
            json.dumps(text),
        ]
        return self.choice(malformed) if self.random() < 0.25 else text

    def store_files(self) -> list[str]:
        def generate_table_json(count: int) -> str:
            values = [self.document() for _ in range(count)] + [
                None,
                5,
                [{}],
                json.dumps(self.document()),
                {},
            ]
            self.shuffle(values)
            return (
                "{"
                + ", ".join(
                    f'"{self.randrange(2 * count)}": {json.dumps(value)}'
                    for value in values
                )
                + "}"
            )

        store_json = f'{{"archive": {generate_table_json(3)},\n "_default": {generate_table_json(40)}}}'
        edge_cases = [
            "",
            "{}",
            "[]",
            '{"_default": {}}',
            '{"_default": [{}]}',
            f'{{"_Default": {generate_table_json(2)}}}',
        ]
        return [
            store_json,
            store_json,
            store_json[:-1],
            store_json + "}",
            f'{{"_default": {generate_table_json(5)}}}',
            *edge_cases,
        ]

    def csv_files(self) -> list[list[str | None]]:
        default_header = [name.title() for name in FIELDS]
        headers = [
            default_header,
            self.sample(FIELDS, 9),
            ["extra", *default_header],
            default_header[:1] + default_header[3:],
            [*default_header, "GRADES"],
        ]
        files = [
            [format_csv_line(header), *self.csv_rows(header, 20)] for header in headers
        ]
        files[0] += self.csv_rows(default_header, 100)
        rows = self.csv_rows(default_header, 3)
        return [
            *files,
            files[0][:1],
            *(
                [header_line, *rows]
                for header_line in (
                    format_csv_line(default_header, csv.QUOTE_ALL),
                    None,
                    "",
                    '"a',
                )
            ),
        ]

    def csv_rows(self, header: list[str], count: int) -> list[str]:
        lines = []
        for _ in range(count):
            record = self.record()
            if self.random() < 0.4:
                record[self.choice(["grades", "sleep_hours_per_day"])] = self.choice(
                    EDGE_CASE_NUMBERS
                )
            if self.random() < 0.2:
                record["student_id"] = self.choice(EDGE_CASE_IDS)
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line = " ".join(
                format_csv_line(
                    [record.get(name.lower(), 1) for name in header], quoting
                ).splitlines()
            )
            malformed = [
                "",
                " ",
                line + ",",
                line + '"',
                '"' + line,
                'a"b' + line,
                line.partition(",")[2],
            ]
            lines.append(self.choice(malformed) if self.random() < 0.15 else line)
        return lines
