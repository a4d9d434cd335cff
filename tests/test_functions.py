"""Tests for column expressions. All test data is synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.functions import csv_text, names, sql_text, times, values
from tests.support.compare import collect_rows
from tests.support.made_up import utc_datetime


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x`` for each input value."""

    def evaluate_expression(expression, inputs, data_type="string"):
        column = F.expr(expression) if isinstance(expression, str) else expression
        return [
            row[0]
            for row in collect_rows(
                spark.createDataFrame([(x,) for x in inputs], f"x {data_type}").select(
                    column
                )
            )
        ]

    return evaluate_expression


records = st.lists(
    st.lists(st.text('ab,"\r\n \\é', max_size=4), min_size=1, max_size=4), max_size=5
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(records, min_size=30, max_size=30))
def test_csv_split_and_join_match_csv_module(evaluate, files):
    def to_csv(rows):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(rows)
        return buffer.getvalue()

    lines_per_file = evaluate(csv_text.split_lines("x"), map(to_csv, files))
    rows = [row for file in files for row in file]
    all_lines = [line for file in lines_per_file for line in file]
    assert list(map(len, lines_per_file)) == list(map(len, files))
    assert evaluate(csv_text.split_fields("x"), all_lines) == rows
    assert evaluate(csv_text.join_fields("x"), rows, "array<string>") == all_lines


def test_very_long_quoted_fields_are_parsed_intact(evaluate):
    note = 'a "made-up" note,\n' * 100_000
    record = 'x,"' + note.replace('"', '""') + '",'
    assert evaluate(csv_text.count_records("x"), [f"a,b,c\n{record}\n\n{record}"]) == [
        2
    ]
    assert evaluate(csv_text.split_fields("x"), [record]) == [["x", note, ""]]


def test_header_names_strips_bom_and_line_ending(evaluate):
    texts = ["\ufeffa,b\r\n1,2", "a", "", "\ufeff"]
    assert evaluate(csv_text.header_names("x"), texts) == [["a", "b"], ["a"], [], []]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "double",
            {"-1.5": -1.5, "007": 7.0},
            ["1e3", "1d", " 7.1", "7,1", "NaN", "5\n", "1.", ""],
        ),
        (
            "bigint",
            {"8.0": 8, "9007199254740993": 2**53 + 1},
            ["8.5", "8.00", "1" * 19],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "8302-2", "0000-01-01", "2024-02-29 "],
        ),
        (
            "timestamp",
            {"2024-03-10T02:30:00Z": utc_datetime("2024-03-10 02:30")},
            ["2024-03-10T24:00:00Z", "2024-03-10"],
        ),
        ("string", {"None": "None", "01930": "01930"}, [""]),
    ],
)
def test_parse_column_casts_valid_values_and_nulls_malformed_values(
    evaluate, data_type, readable, unreadable
):
    parsed = evaluate(values.parse_column("x", data_type), [*readable, *unreadable])
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_values_are_formatted_for_round_trip_parsing(evaluate):
    numbers = {
        0.0: "0.0",
        19.99: "19.99",
        1e7: "10000000.0",
        -12345678.9: "-12345678.9",
        -1e-5: "-0.00001",
    }
    numbers |= {
        1.5e300: "15" + "0" * 299 + ".0",
        1.25e-30: "0." + "0" * 29 + "125",
        123456789.0: "123456789.0",
    }
    assert evaluate(
        values.format_sql("x", "double"), [*numbers, float("nan")], "double"
    ) == [*numbers.values(), None]
    formatted = evaluate(
        values.format_sql("x", "timestamp"),
        [utc_datetime("2023-11-05 04:00"), utc_datetime("1969-12-31 23:59:59")],
        "timestamp",
    )
    assert formatted == ["2023-11-05T04:00:00Z", "1969-12-31T23:59:59Z"]


def test_codes_drop_one_decimal_zero_suffix_and_blanks_become_null(evaluate):
    assert evaluate(values.clean_code("x"), ["8.0", "8.0.0", "80", "8302-2", None]) == [
        "8",
        "8.0",
        "80",
        "8302-2",
        None,
    ]
    assert evaluate(values.blank_to_null_sql("x", "string"), ["", " ", "NA"]) == [
        None,
        " ",
        "NA",
    ]
    assert evaluate(
        values.blank_to_null_sql("x", "double"), [float("nan"), 0.0], "double"
    ) == [None, 0.0]


def test_searches_are_case_insensitive_for_ascii_only(evaluate):
    texts = ["Basal INSULIN", "İnsulin", "insul\nin", None]
    assert evaluate(values.matches_like("x", "%insulin%"), texts) == [
        True,
        False,
        False,
        None,
    ]
    assert evaluate(values.matches_like("x", "a\\_"), ["A\\b", "a_"]) == [True, False]
    assert evaluate(
        values.contains_any("x", "1%", "é"), ["1% cream", "10 mg", "É"]
    ) == [True, False, False]


def test_prefixes_are_applied_once_and_match_whole_resource_names(evaluate):
    header = ["CODE", "a.b_CODE", "a.b_a.b_CODE", "aXb_CODE", "ID", "Id", "PATIENT"]
    expected = [*["a.b_CODE"] * 3, "a.b_aXb_CODE", "a.b_ID", "Id", "PATIENT"]
    assert evaluate(names.prefixed_name(F.col("x"), F.lit("a.b")), header) == expected
    double_prefixed = [
        "claims_transactions_claims_transactions_ID",
        "patients_conditions_X",
    ]
    assert evaluate(names.single_prefix(F.col("x")), double_prefixed) == [
        "claims_transactions_ID",
        "patients_conditions_X",
    ]


def test_patient_ids_round_trip_through_path_encoding(evaluate):
    patient_ids = ["patient_1", "../x", "50%2F", "a\\b"]
    paths = evaluate(names.patient_file_path("x", F.lit("f.csv")), patient_ids)
    assert all(path.count("/") == 2 for path in paths)
    assert evaluate(names.decode_patient_id_from_path("x"), paths) == patient_ids
    assert evaluate(
        names.patient_id_from_path("x"),
        ["patients/patient_1/old/f.csv", "patients/f.csv"],
    ) == [None, None]


def test_string_array_literal_preserves_special_characters(evaluate):
    texts = ["it's", "back\\slash", "${spark.master}", "new\nline"]
    assert evaluate(names.string_array_literal(texts), [""]) == [texts]


def test_sql_names_and_literals(evaluate):
    assert evaluate(names.table_name("x"), ["mrn-1 a.b"]) == ["patient_mrn_1_a.b"]
    fields = ["it's\ntwo", "", None, "8"]
    assert evaluate(sql_text.sql_literal(F.col("x"), F.lit(sql_text.TEXT)), fields) == [
        "'it''s two'",
        "NULL",
        "NULL",
        "'8'",
    ]
    assert evaluate(
        sql_text.sql_literal(F.col("x"), F.lit(sql_text.REAL)), ["8", ""]
    ) == ["8", "NULL"]


def test_dates_use_utc_and_ages_count_completed_years(evaluate):
    timestamps = [utc_datetime("1969-12-31 23:59:59"), utc_datetime("2025-01-01 00:00")]
    assert evaluate(times.utc_date("x"), timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 1, 1),
    ]
    birth_dates = [date(2000, 2, 28), date(2000, 2, 29), date(2000, 3, 1)]
    assert evaluate(
        times.age_in_years("x", date(2025, 2, 28)), birth_dates, "date"
    ) == [25, 24, 24]
