"""Tests for column functions against Python reference implementations and known outputs.

The malformed dates, lines and JSON strings are synthetic test data.
"""

import itertools
import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from recallgap.functions import complaints, dates, delimited, json_values, text
from recallgap.operators.narratives import mentions
from tests.support import make_df

T = "text"


def evaluate_expression(spark, expression, inputs) -> dict:
    df = make_df(spark, f"{T} string", [(value,) for value in inputs])
    return dict(df.select(T, expression).collect())


def assert_cases(spark, expression, cases: dict) -> None:
    assert evaluate_expression(spark, expression, cases) == cases


def test_parse_date_requires_valid_date_and_exact_format(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "20000229": date(2000, 2, 29),
        "00010101": date(1, 1, 1),
        "99991231": date(9999, 12, 31),
        "15821010": date(1582, 10, 10),
        "03/04/2023": date(2023, 3, 4),
        "2023-12-31 23:59:59": date(2023, 12, 31),
    }
    invalid = [
        "20230229",
        "19000229",
        "20230431",
        "20230100",
        "20231301",
        "00000101",
        "00000000",
    ]
    invalid += [
        "20230101\n",
        " 2030101",
        "+0230101",
        "2023011 ",
        "2023.101",
        "２０２３０１０１",
        "",
        None,
    ]
    invalid += [
        "3/4/2023",
        "13/01/2023",
        "03-04-2023",
        "2023-01-01",
        "2023-01-01T00:00:00",
    ]
    invalid += [
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "-1/04/2023",
        "03/04/ 023",
    ]
    assert_cases(spark, dates.parse_date(T), valid | dict.fromkeys(invalid))


def test_custom_date_formats_are_parsed_and_detected(spark):
    formats = ["dd.MM.yyyy", "MM.dd.yyyy"]
    cases = {
        "01.02.2020": date(2020, 2, 1),
        "01.13.2020": date(2020, 1, 13),
        "01x02x2020": None,
    }
    assert_cases(spark, dates.parse_date(T, formats), cases)
    assert_cases(
        spark, dates.detect_date_format(T, formats), dict(zip(cases, [*formats, None]))
    )


def test_dates_and_timestamps_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    assert_cases(session, dates.parse_date(T), {"20111230": date(2011, 12, 30)})
    timestamp = datetime(
        2026, 1, 5, 9, 0, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert_cases(
        session, dates.utc_literal(timestamp), {"": datetime(2026, 1, 5, 3, 30)}
    )


def reference_split_fields(line: str) -> list | None:
    fields, rest = [], line + "|"
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition("|")
        else:
            segments = []
            while rest.startswith('"'):
                segment, closing_quote, rest = rest[1:].partition('"')
                if not closing_quote:
                    return None
                segments.append(segment)
            if not rest.startswith("|"):
                return None
            field, rest = '"'.join(segments), rest[1:]
        fields.append(field or None)
    return fields


def test_split_fields_matches_reference_implementation(spark):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('"|é\\', repeat=n)
    ]
    lines += ['"' + 'a""|' * 200_000 + '"|b', "|" * 50_000 + '"', 'a\r|"b\nc"']
    values = F.transform(delimited.split_fields(F.col(T)), delimited.field_value)
    assert_cases(spark, values, {line: reference_split_fields(line) for line in lines})


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    valid = '{"a": [1, {"b": "}"}], "c": null}'
    invalid = [valid[:end] for end in range(len(valid))]
    invalid += [valid + suffix for suffix in ("x", "}", "]", valid, f",{valid}", ",0]")]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "[{}]",
        "null",
        '"{}"',
        None,
    ]
    invalid += [
        "{null: 1}",
        '{"a": nullx}',
        '{"a": [1 2], "b": 3}',
        '{}], "b": [{}',
        '{"a": "\\x"}',
    ]
    cases = {valid: True, f" \n{valid}\r\n": True, "{}": True} | dict.fromkeys(
        invalid, False
    )
    assert_cases(spark, json_values.parse_object(F.col(T), ["a"]).isNotNull(), cases)


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            lambda field: json_values.json_integer(field, absent=0),
            {None: 0, "null": None, "-7": -7, "2.5": None, '"2"': None, "true": None},
        ),
        (
            lambda field: json_values.json_text(field, absent="?"),
            {None: "?", "null": None, "12": "12", '" \\u00e9\\n"': " é\n", '""': ""},
        ),
        (
            json_values.json_flag,
            {
                None: "N",
                "null": "N",
                "true": "Y",
                "false": "N",
                '"true"': "N",
                "1": "N",
            },
        ),
    ],
    ids=["integer", "text", "flag"],
)
def test_missing_and_null_json_field_handling(spark, read, cases):
    field = json_values.get_member(json_values.parse_object(F.col(T), ["a"]), "a")
    bodies = {
        '{"A": 1}' if v is None else f'{{"a": {v}}}': expected
        for v, expected in cases.items()
    }
    assert_cases(spark, read(field), bodies)


def test_parse_text_list_accepts_only_well_formed_json_arrays(spark):
    large_list = [str(n) for n in range(100_000)]
    cases = {
        '["a", 12, null]': ["a", "12"],
        "[]": [],
        json.dumps(large_list): large_list,
    }
    cases |= {'["1", true, {"a": 1}, [3], "true", "null"]': ["1", "true", "null"]}
    cases |= dict.fromkeys(
        ['["a"', '["a"] x', '["a"]]', "['a']", '{"a": 1}', '"a"', "", None]
    )
    assert_cases(spark, json_values.parse_text_list(F.col(T)), cases)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.tidy_name,
            {"  coupé   gt ": "COUPÉ GT", "\ta": "\tA", "  ": None, None: None},
        ),
        (
            text.whole_number,
            {"007": 7, "9" * 18: int("9" * 18), "9" * 19: None, "-1": None},
        ),
        (
            text.spreadsheet_count,
            {"2.0": 2, "2": 2, "2.00": None, "NA": None, "2\n": None},
        ),
        (
            text.exact_model_year,
            {"2021": 2021, "9999": None, "2021.0": None, " 2021": None},
        ),
        (
            text.tidy_model_year,
            {" 2021.0 ": 2021, "9999.0": None, "21": None, "": None},
        ),
        (
            text.dollars,
            {"0": "$0", "9007199254740993": "$9,007,199,254,740,993", None: None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_functions(spark, function, cases):
    input_col = F.col(T).cast("long") if function is text.dollars else F.col(T)
    assert_cases(spark, function(input_col), cases)


def test_component_systems_and_levels(spark):
    assert_cases(
        spark, complaints.extract_system(T), {" a b :c": "A B", ":c": None, "a": "A"}
    )
    assert_cases(
        spark,
        complaints.split_component_levels(T),
        {"a: b ::c": ["A", "B", "C"], " :": []},
    )


def test_keywords_match_word_prefixes(spark):
    matches = [
        "FIRE",
        "a fireball",
        "misfire, then fire",
        "_fire",
        "😟fire",
        "x" * 50_000 + " fire",
    ]
    non_matches = ["misfire", "éfire", "3fire", "\U0001d400fire", "fıre", "fi re"]
    cases = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert_cases(spark, mentions(F.col(T), "fire"), cases)
    phrase_cases = {
        "Brake \r\n\tFailure": True,
        "brakefailure": False,
        "brake, failure": False,
    }
    assert_cases(spark, mentions(F.col(T), "brake failure"), phrase_cases)
