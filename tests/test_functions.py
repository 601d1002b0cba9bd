import csv
import io
import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import encoded, table
from weirline.functions import delimited, forms, numbers, payloads, text, times

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
edge_case_text = st.text(alphabet='ab1-.,:"\\{} \né\U0001f600', max_size=12)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = table(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column_fn(col("x")).alias("y")).toArrow()["y"].to_pylist()


def assert_evaluates_to(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_integer_and_number_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        [
            None,
            "",
            " 1",
            "1\n",
            "+1",
            "1e3",
            "1.",
            ".5",
            "NaN",
            "1,5",
            "\u0661",
            "9" * 19,
        ]
    )
    assert_evaluates_to(
        spark,
        forms.as_integer,
        {"-007": -7, "9" * 18: int("9" * 18), "1.0": None, **invalid},
    )
    assert_evaluates_to(
        spark, forms.as_number, {"-1.50": -1.5, "9" * 16: None, **invalid}
    )


def test_datetime_parsing_rejects_invalid_values_and_formats(spark):
    invalid = [
        "2024-06-31 10:00:00",
        "2023-02-29 00:00:00",
        "2024-06-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-06-01",
    ]
    invalid += [
        "2024-06-01T10:00:00",
        "2024-6-1 10:00:00",
        "2024-06-01 10:00:00.0",
        " 2024-06-01 10:00:00",
    ]
    assert_evaluates_to(
        spark,
        forms.as_datetime,
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30), **dict.fromkeys(invalid)},
    )


def test_timestamps_are_converted_to_utc(spark):
    cases = {
        "2024-06-01": datetime(2024, 6, 1),
        "2024-06-01T23:30:00.25-01:30": datetime(2024, 6, 2, 1, 0, 0, 250000),
        "2024-06-01 00:10:00+00:30": datetime(2024, 5, 31, 23, 40),
        "2024-06-01 10:00:00-00:30": datetime(2024, 6, 1, 10, 30),
        "2024-06-01 10:00:00 UTC": datetime(2024, 6, 1, 10),
        "2024-06-01 10:00:00Z": datetime(2024, 6, 1, 10),
        "2024-06-01Z": None,
        "2024-06-01 10:00": None,
        "2024-06-01 10:00:00.1234567": None,
    }
    assert_evaluates_to(spark, forms.as_time, cases)


def test_timestamp_conversions_ignore_session_time_zone(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    assert_evaluates_to(
        spark, times.epoch_seconds, {new_york_dst_gap: 1710037800}, "timestamp_ntz"
    )
    round_tripped = evaluate(
        spark,
        lambda x: times.from_zoned_timestamp(times.to_zoned_timestamp(x)),
        [new_york_dst_gap],
        "timestamp_ntz",
    )
    assert round_tripped == [new_york_dst_gap]


def test_periods_include_start_and_exclude_end(spark):
    boundary_cases = {
        datetime(1997, 12, 31): True,
        datetime(1997, 12, 31, 23, 59, 59, 999999): True,
        datetime(1998, 1, 1): False,
    }
    assert_evaluates_to(
        spark,
        lambda x: times.on_day(x, date(1997, 12, 31)),
        boundary_cases,
        "timestamp_ntz",
    )
    assert_evaluates_to(
        spark, lambda x: times.in_month(x, 1997, 12), boundary_cases, "timestamp_ntz"
    )


@few_examples
@given(
    st.lists(
        st.decimals(-(10**13), 10**13, places=3) | st.decimals(-9, 9, places=3),
        min_size=50,
        max_size=50,
    )
)
def test_hundredths_rounds_half_away_from_zero(spark, amounts):
    doubles = [1.005, -0.125, *map(float, amounts)]
    expected = [
        int((Decimal(repr(value)) * 100).to_integral_value(ROUND_HALF_UP))
        for value in doubles
    ]
    assert evaluate(spark, numbers.hundredths, doubles, "double") == expected


@pytest.mark.parametrize("expression", [numbers.finite, numbers.hundredths])
def test_non_finite_numbers_become_null(spark, expression):
    assert (
        evaluate(
            spark,
            expression,
            [None, float("nan"), float("inf"), float("-inf")],
            "double",
        )
        == [None] * 4
    )


def test_bins_include_upper_bound(spark):
    assert_evaluates_to(
        spark,
        lambda x: numbers.bin_index(x, [0, 25, 100]),
        {0: None, 1: 0, 25: 0, 26: 1, 101: None, None: None},
        "int",
    )


def test_text_helpers(spark):
    assert_evaluates_to(
        spark,
        text.capitalise,
        {"new YORK": "New york", "éLAN": "Élan", "": "", None: None},
    )
    assert_evaluates_to(
        spark,
        lambda x: text.digits_as_integer(x, "$, "),
        {"$1, 200": 1200, "$1-$2": None, "$": None},
    )
    assert_evaluates_to(spark, text.split_list, {" a,,b ,a": ["a", "b", "a"], None: []})


@few_examples
@given(
    st.lists(st.lists(edge_case_text, min_size=2, max_size=5), min_size=30, max_size=30)
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    def to_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerow(fields)
        return buffer.getvalue()[:-1]

    records = [*records, ['"' * 50_000, "x," * 50_000]]
    assert (
        evaluate(spark, delimited.split_record, map(to_csv_record, records)) == records
    )


def test_base64_decodes_strictly_and_encodes_without_line_breaks(spark):
    long_text = "é" * 300
    assert_evaluates_to(
        spark,
        payloads.decode_base64,
        {
            encoded(long_text): long_text,
            "e30": None,
            "e3 0=": None,
            "%%": None,
            "//79": None,
        },
    )
    assert_evaluates_to(spark, payloads.encode_base64, {long_text: encoded(long_text)})


@st.composite
def documents(draw) -> str:
    """Generate JSON objects with varied whitespace, some corrupted by truncation or inserted text."""
    values = (
        edge_case_text
        | st.none()
        | st.integers()
        | st.floats(allow_nan=False, allow_infinity=False)
    )
    separators = draw(
        st.sampled_from([(", ", ": "), (",", ":"), (" ,", " : "), (",\n", "\t:")])
    )
    document = json.dumps(
        draw(st.dictionaries(edge_case_text, values, max_size=4)),
        separators=separators,
        ensure_ascii=False,
    )
    pos = draw(st.integers(0, len(document)))
    return draw(
        st.sampled_from(
            [
                document,
                document,
                document[:pos],
                document[:pos] + draw(edge_case_text) + document[pos:],
            ]
        )
    )


@few_examples
@given(st.lists(documents(), min_size=30, max_size=30))
def test_json_object_matches_json_loads(spark, texts):
    def parse_with_stdlib(document: str):
        try:
            parsed = json.loads(document, parse_int=str, parse_float=str)
        except ValueError:
            return None
        return list(parsed.items()) if isinstance(parsed, dict) else None

    texts = [
        *texts,
        '{"a": 1.50, "b": ": 1.50,"}',
        '{": ": 1.50}',
        '{"a": "b"} x',
        "{}{}",
        "{},{}",
        "[{}]",
        "{1: 2}",
    ]
    assert evaluate(spark, payloads.json_object, texts) == list(
        map(parse_with_stdlib, texts)
    )


def test_is_json_string_distinguishes_strings_from_other_types(spark):
    literals = {
        '"5"': True,
        "5": False,
        '"true"': True,
        "true": False,
        '"[1]"': True,
        "[1]": False,
        "null": False,
        '"x"': True,
    }
    cases = {
        f'{{"a": {value}}}': is_string for value, is_string in literals.items()
    } | {"{}": False, "broken": False}
    for other_fields in (
        '"x": 1, "x": "\\": 2"',
        '"a": "5"',
        '"a": 5',
        '"b": {"a": "5", "a": 5}',
    ):
        cases |= {
            f'{{{other_fields}, "a": {value}}}': is_string
            for value, is_string in literals.items()
        }
    assert_evaluates_to(
        spark, lambda x: payloads.is_json_string(x, payloads.json_object(x), "a"), cases
    )


def test_json_object_rejects_trailing_content_and_handles_nesting_and_duplicate_keys(
    spark,
):
    cases = {
        '{"a":"1"},null] junk': None,
        '{"a":"1"},{"b":""}] junk': None,
        '{"a":{"x":1,"y":["2",0.10]}}': [("a", '{"x":1,"y":["2",0.10]}')],
        '{"a":"first","b":1,"a":"last"}': [("b", "1"), ("a", "last")],
    }
    assert_evaluates_to(spark, payloads.json_object, cases)
    projected_cases = {
        document: fields and {"a": dict(fields)["a"]}
        for document, fields in cases.items()
    }
    assert_evaluates_to(
        spark, lambda x: payloads.json_object(x, ["a"]), projected_cases
    )


def test_hundredths_raises_on_out_of_range_amount(spark):
    with pytest.raises(Exception, match="too large an amount"):
        evaluate(spark, numbers.hundredths, [1e16], "double")
