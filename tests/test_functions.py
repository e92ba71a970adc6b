import csv
import io
import json
from datetime import date, datetime
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotunda.functions import bills, csv_text, display, json_text, text, times

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_bill_key_removes_only_spaces(spark):
    cases = {"A B 12": "AB12", "ab\t1": "ab\t1", "AB 1": "AB 1", None: None}
    assert_function_outputs(spark, bills.bill_key, cases)


def test_status_code_returns_number_or_null(spark):
    valid_cases = {"4": 4.0, "4.0": 4.0, "4e0": 4.0, "-1": -1.0}
    invalid_cases = dict.fromkeys(["4d", "NaN", "inf", "", "0x4p0", None])
    assert_function_outputs(spark, bills.status_code, valid_cases | invalid_cases)


def test_contains_any_matches_case_sensitive_substrings(spark):
    cases = {
        "Climate": False,
        "remission": True,
        "climate": True,
        "": False,
        None: False,
    }
    assert_function_outputs(
        spark, lambda value: text.contains_any(value, ["climate", "emission"]), cases
    )


def test_keywords_are_matched_literally(spark):
    assert_function_outputs(
        spark,
        lambda value: text.count_word_prefix_matches(value, "a.b"),
        {"a.b xa.b a.b": 2, "axb": 0},
    )


def test_drops_keywords_containing_another_keyword():
    keywords = ["emission", "zero-emission", "air", "air"]
    assert text.drop_redundant_keywords(keywords) == ["emission", "air"]


def test_words_extracts_ascii_letter_runs(spark):
    cases = {
        "Zero-Emission x2y": ["zero", "emission", "x", "y"],
        "CLİMATE": ["cl", "mate"],
    }
    assert_function_outputs(
        spark, text.words, cases | {"\N{KELVIN SIGN}m café": ["m", "caf"]}
    )


def test_calendar_date_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2023-1-05",
        "2023-01-05\n",
        "2023",
        "",
    ]
    assert_function_outputs(
        spark,
        times.calendar_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_iso_timestamp_matches_python_isoformat(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30, 5, micros) for micros in (0, 1, 120_000)]
    assert_function_outputs(
        spark,
        times.iso_timestamp,
        {ts: ts.isoformat() for ts in timestamps},
        "timestamp_ntz",
    )


def test_utc_literal_converts_to_utc(spark):
    timestamps = [
        datetime.fromisoformat(f"2024-03-10T{time}")
        for time in ("02:30", "04:30+02:00")
    ]
    assert set(spark.range(1).select(*map(times.utc_literal, timestamps)).first()) == {
        timestamps[0]
    }


def test_repair_image_url_is_idempotent(spark):
    cases = {
        "https://a.h.example/x/https://h.example/p.jpg": "https://www.h.example/p.jpg",
        "https://cdn.example/?u=h.example/q.png": "https://www.h.example/q.png",
        "https://www.h.example/p.jpg": "https://www.h.example/p.jpg",
        "h.example": "https://www.h.example",
        "https://H.EXAMPLE/p.jpg": "https://H.EXAMPLE/p.jpg",
        None: None,
    }
    assert_function_outputs(
        spark, lambda url: display.repair_image_url(url, "h.example"), cases
    )


def test_fallbacks_apply_only_to_null_and_empty_values(spark):
    assert_function_outputs(
        spark, display.or_fallback, {None: "N/A", "": "N/A", " ": " ", "0": "0"}
    )
    assert_function_outputs(
        spark,
        display.email_url,
        {None: None, "": None, "a@example.org": "mailto:a@example.org"},
    )
    assert_function_outputs(
        spark,
        lambda title: display.format_bill_heading(F.lit("AB1"), title),
        {None: "AB1: null"},
    )
    results = apply_column_function(
        spark, display.list_or_fallback, [None, [], ["Air"]], "array<string>"
    )
    assert results == [["No committees listed"], ["No committees listed"], ["Air"]]


@fast_hypothesis_settings
@given(st.lists(st.text(min_size=1), min_size=10))
def test_map_url_encodes_address_as_uri_component(spark, addresses):
    addresses = [*addresses, "1 O'Neil St (A+B), #2", "~*!%21"]
    expected = [
        display.MAP_URL_PREFIX + quote(address, safe="!*'()") for address in addresses
    ]
    assert apply_column_function(spark, display.map_url, addresses) == expected


@fast_hypothesis_settings
@given(
    st.lists(st.lists(st.text('a ,"\n\\$é', max_size=6), min_size=1), min_size=20),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip(spark, records, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    assert parse_csv(spark, buffer.getvalue()) == records


def test_csv_edge_cases(spark):
    assert parse_csv(spark, 'a,b\r\n\r\n\n5" tall,"x\r\ny"\n,\n"cut, o') == [
        ["a", "b"],
        ['5" tall', "x\r\ny"],
        ["", ""],
        ["cut, o"],
    ]


def test_csv_parses_very_long_cells(spark):
    assert parse_csv(spark, '"' + 'x""\n' * 100_000 + '",1') == [
        ['x"\n' * 100_000, "1"]
    ]


def parse_csv(spark, content):
    def parse_records(value):
        return F.transform(csv_text.split_csv_records(value), csv_text.csv_cells)

    return apply_column_function(spark, parse_records, [content])[0]


def test_parse_json_object_accepts_only_single_complete_object(spark):
    # Synthetic response bodies that are deliberately invalid.
    invalid_bodies = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}}',
        '{"a":1',
        "{'a':1}",
    ]
    invalid_bodies += [
        '[{"a":1}]',
        '{"a":1,}',
        '{"b":NaN}',
        '{"a":1}]}',
        "null",
        "5",
        "",
        "<html>",
        None,
    ]
    invalid_bodies += [
        '{"a":1}],"x":[1',
        '{"a":1}],"complete":true} junk',
        '{}],"items":[{"a":1}',
    ]
    invalid_bodies += ['{"a":1},{}]} ', '{"a":1},{}],"x":[{}']
    valid_cases = {' {"a":1,"b":[{}]}\n': (1,), "{}": (None,)}
    assert_function_outputs(
        spark,
        lambda body: json_text.parse_json_object(body, "a: int"),
        valid_cases | dict.fromkeys(invalid_bodies),
    )


def test_to_json_record_emits_strict_json_for_nested_values(spark):
    df = spark.sql(
        """SELECT CAST(NULL AS STRING) AS a, double('NaN') AS b, array(double('inf'), 1.5D) AS c,
                  named_struct('at', TIMESTAMP_NTZ '2025-01-02 03:04:05') AS d,
                  map('k', float('NaN')) AS e, DATE '2025-01-02' AS f, 9007199254740993 AS g,
                  TIMESTAMP '2025-01-02 03:04:05Z' AS h"""
    )
    assert json.loads(df.select(json_text.to_json_record(df)).first()[0]) == {
        "a": None,
        "b": None,
        "c": [None, 1.5],
        "d": {"at": "2025-01-02T03:04:05"},
        "e": {"k": None},
        "f": "2025-01-02",
        "g": 9007199254740993,
        "h": "2025-01-01T19:04:05-08:00",
    }
