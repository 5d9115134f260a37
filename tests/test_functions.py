"""Tests for column expressions, checked against Python's own parsers. All malformed input is synthetic."""

import csv
import json
import math
import random

import numpy as np
from pyspark.sql import functions as F

from rollbook.functions.csv_text import split_fields
from rollbook.functions.numbers import parse_decimal, parse_integer
from rollbook.functions.values import above, at_least, round_half_even
from rollbook.plans.json_intake import validate_messages, import_store_files
from rollbook.schemas import DOC_STORE_FILES_SCHEMA
from tests.made_up import format_csv_line
from tests.support import NAN, column, create_df


def evaluate_expression(spark, expression, values, value_type="string"):
    df = create_df(spark, enumerate(values), f"no long, value {value_type}")
    return [
        row[1] for row in sorted(df.select("no", expression(F.col("value"))).collect())
    ]


def collect_checked_messages(spark, payloads):
    return sorted(
        validate_messages(
            create_df(spark, enumerate(payloads), "no long, doc_json string")
        ).collect()
    )


def test_nan_and_null_never_meet_threshold(spark):
    values = [4.9, 5.0, 5.1, math.inf, NAN, None]
    assert evaluate_expression(
        spark, lambda col: at_least(col, 5), values, "double"
    ) == [False, True, True, True, False, None]
    assert evaluate_expression(spark, lambda col: above(col, 5), values, "double") == [
        False,
        False,
        True,
        True,
        False,
        None,
    ]


def test_rounding_matches_numpy(spark):
    values = [
        0.125,
        1.015,
        7.125,
        8.345,
        -0.125,
        *(number / 1000 for number in range(7000, 8000, 5)),
    ]
    assert (
        evaluate_expression(
            spark, lambda col: round_half_even(col, 2), values, "double"
        )
        == np.round(values, 2).tolist()
    )


def test_parse_integer_accepts_only_valid_64_bit_integers(spark):
    cases = {
        "7": 7,
        " -7 ": -7,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [str(2**63), "7.0", "7.", "1e3", "", "-", "7\n", "\t7", "٧", "1 2", None]
    )
    assert evaluate_expression(spark, parse_integer, cases) == list(cases.values())


def test_parse_decimal_accepts_only_valid_decimals(spark):
    cases = {"7": 7.0, " 7.5 ": 7.5, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    cases |= dict.fromkeys(
        [
            "9,8",
            "8..1",
            "6d",
            "6f",
            "0x1p3",
            "NaN",
            "Infinity",
            ".",
            "1e",
            "1_0",
            "",
            None,
        ]
    )
    assert evaluate_expression(spark, parse_decimal, cases) == list(cases.values())


def test_split_fields_parses_quoted_csv(spark):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('a,"\\ é😀', k=rng.randrange(5)))
            for _ in range(2 + i % 4)
        ]
        for i in range(400)
    ]
    rows.append(['"' * 50_000, "x," * 50_000, *["y"] * 20_000])
    lines = [
        format_csv_line(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for row in rows
    ]
    assert evaluate_expression(spark, split_fields, lines) == rows


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"a', 'a"', 'a"b"', '"a"b', '"a" ,b', ' "a",b', '"a""', 'a,"']
    assert evaluate_expression(spark, split_fields, lines) == [None] * len(lines)


def test_message_must_be_single_complete_json_object(spark):
    valid_json = '{"student_id": 1}'
    payloads = [
        None,
        "",
        "null",
        "1",
        f"[{valid_json}]",
        json.dumps(valid_json),
        "{'student_id': 1}",
        '{"student_id": 1,}',
    ]
    payloads += [
        valid_json + suffix
        for suffix in (" x", "}", valid_json, f",{valid_json}", "]}", ',{"end":true}]}')
    ]
    assert {row.status for row in collect_checked_messages(spark, payloads)} == {
        "malformed"
    }


def test_nan_is_the_only_nonstandard_json_literal_accepted(spark, out):
    invalid = [
        f'{{"student_id":1,"x":"\\\\","grades":{literal}}}'
        for literal in ("Infinity", "-Infinity", "+INF", "[-INF]")
    ]
    valid = [
        '{"student_id":1,"grades":NaN}',
        '{"student_id":1,"Infinity":"a \\" -INF"}',
    ]
    assert [row.status for row in collect_checked_messages(spark, invalid + valid)] == [
        "malformed"
    ] * 4 + ["loaded"] * 2
    files_df = create_df(
        spark,
        enumerate(f'{{"_default":{{"1":{payload}}}}}' for payload in invalid + valid),
        DOC_STORE_FILES_SCHEMA,
    )
    assert [
        sorted(column(df, "file_id")) for df in import_store_files(files_df, out)
    ] == [[4, 5], [0, 1, 2, 3]]


def test_corrupted_json_validation_matches_python_parser(spark):
    rng = random.Random(2)
    valid_json = json.dumps(
        {
            "student_id": 12,
            "grades": NAN,
            "note": {"a": [1.5, None, 'q"\\']},
            "gender": 'é "x"',
        }
    )

    def corrupt_json() -> str:
        pos = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:pos]
            + rng.choice(['"', "\\", ",", ":", "{", "}", "]", " ", ""])
            + valid_json[pos + pos % 2 :]
        )

    def parse_with_python(payload: str) -> tuple[bool, str | None]:
        try:
            return False, json.loads(payload).get("gender")
        except ValueError:
            return True, None

    payloads = [corrupt_json() for _ in range(1500)]
    assert [
        (row.status == "malformed", row.gender)
        for row in collect_checked_messages(spark, payloads)
    ] == list(map(parse_with_python, payloads))


def test_escaped_json_strings_round_trip(spark):
    rng = random.Random(7)
    labels = [
        "".join(
            rng.choices(['"', "\\", " ", "u0022", "7", "é", "\n"], k=rng.randrange(6))
        )
        for _ in range(600)
    ]
    payloads = [
        json.dumps({"student_id": 1, label: label, "gender": label}) for label in labels
    ]
    assert [row.gender for row in collect_checked_messages(spark, payloads)] == labels


def test_json_fields_are_cast_independently(spark):
    document = {
        "student_id": "9007199254740993",
        "study_hours_per_day": "6.5",
        "sleep_hours_per_day": NAN,
        "social_hours_per_day": [4.5],
        "extracurricular_hours_per_day": True,
        "physical_activity_hours_per_day": 2,
        "stress_level": 3,
        "gender": "_",
        "Grades": 9.0,
        "note": {"grades": 8.0},
    }
    [row] = collect_checked_messages(spark, [json.dumps(document)])
    assert row[2:] == (
        "loaded",
        9007199254740993,
        6.5,
        None,
        None,
        None,
        2.0,
        None,
        "_",
        None,
    )


def test_student_id_must_be_64_bit_integer(spark):
    payloads = [
        "{}",
        *(
            json.dumps({"student_id": value})
            for value in (None, 1.5, 2**63, "x", "", True, [1], NAN)
        ),
    ]
    assert {row.status for row in collect_checked_messages(spark, payloads)} == {
        "bad_id"
    }
