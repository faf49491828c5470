"""Test column expressions on edge-case values. The malformed text is synthetic test data."""

import csv
import io
import json
import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_seconds

from epilake.functions.cleaning import parse_double, parse_bigint
from epilake.functions.dates import parse_date, utc_date, utc_hour, utc_month
from epilake.functions.measures import rate
from epilake.functions.text import get_csv_field, split_csv_line, to_json_record
from epilake.operators.correlation import group_correlations
from epilake.plans.reports import hdi_band
from tests.rows import make_df, collect_tuples

property_test_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)
numeric_strings = st.from_regex(
    r" ?[+-]?[019]{0,20}\.?[05]{0,3}(e-?[012]{1,2})? ?", fullmatch=True
)


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.usefixtures("either_mode")
def test_parse_bigint_accepts_only_exact_integers_in_range(spark):
    valid = {
        "41128772.0": 41128772,
        " +57. ": 57,
        "5.7E1": 57,
        "5700e-2": 57,
        ".0": 0,
        "0e99999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807E18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 60 + "1e1": 10,
        "1" + "0" * 60 + "e-60": 1,
    }
    invalid = [
        "9223372036854775808",
        "1e19",
        "1e99999999999",
        "1e-400",
        "1." + "0" * 40 + "1",
    ]
    invalid += [None, "", " ", "12.5", "1,204", "NaN", "1e", "1\n", "\t1", "١٢"]
    assert_maps(spark, parse_bigint("value"), valid | dict.fromkeys(invalid))


@property_test_settings
@given(st.lists(numeric_strings, min_size=40))
def test_numeric_parsers_match_exact_arithmetic(spark, texts):
    decimals = [
        Decimal(t) if re.search("[0-9]", t.partition("e")[0]) else None for t in texts
    ]
    expected_doubles = [None if n is None else float(n) for n in decimals]
    bigint_mask = [
        n is not None and n == int(n) and -(2**63) <= n < 2**63 for n in decimals
    ]
    expected_bigints = [
        int(n) if is_bigint else None for n, is_bigint in zip(decimals, bigint_mask)
    ]
    assert evaluate(spark, parse_bigint("value"), texts) == expected_bigints
    assert evaluate(spark, parse_double("value"), texts) == expected_doubles


@pytest.mark.usefixtures("either_mode")
def test_parse_double_is_stricter_than_cast(spark):
    invalid = dict.fromkeys(
        ["NaN", "inf", "Infinity", "1d", "2f", "0x1p3", "1e999", "12,5"]
    )
    assert_maps(
        spark, parse_double("value"), {" 1.25E1 ": 12.5, "-.5": -0.5, **invalid}
    )


@pytest.mark.usefixtures("either_mode")
def test_parse_date_requires_valid_date_in_exact_format(spark):
    valid = {
        "2024/08/4": date(2024, 8, 4),
        "2024/08/04": date(2024, 8, 4),
        "2024/02/29": date(2024, 2, 29),
    }
    invalid = [
        "2024/8/4",
        "2023/02/29",
        "2024/08/0",
        "2024/08/004",
        "2024-08-04",
        "0000/01/1",
    ]
    invalid += [
        None,
        "",
        "junk",
        " 2024/08/4",
        "2024/08/4\n",
        "2024/08/4 00:00",
        "12024/08/4",
    ]
    assert_maps(spark, parse_date("value"), valid | dict.fromkeys(invalid))


def test_parse_date_rejects_format_with_month_names():
    with pytest.raises(ValueError, match="MMM"):
        parse_date("value", "d MMM yyyy")


def test_utc_calendar_fields_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    assert evaluate(spark, utc_date("value"), timestamps, "timestamp") == [
        date(1969, 12, 31)
    ]
    assert evaluate(spark, utc_month("value"), timestamps, "timestamp") == [
        date(1969, 12, 1)
    ]
    assert evaluate(
        spark, unix_seconds(utc_hour("value")), timestamps, "timestamp"
    ) == [-3600]


@pytest.mark.usefixtures("either_mode")
def test_rate_is_null_for_zero_or_null_population(spark):
    assert_maps(
        spark, rate(lit(7), "value"), {3: 7 / 3 * 1000, 0: None, None: None}, "bigint"
    )


def test_hdi_band_lower_bound_is_inclusive(spark):
    expected = {
        511.0: "Very High HDI (≥0.8)",
        0.8: "Very High HDI (≥0.8)",
        0.7: "High HDI (0.7-0.8)",
        0.55: "Medium HDI (0.55-0.7)",
        math.nextafter(0.55, 0): "Low HDI (<0.55)",
        None: None,
    }
    assert_maps(spark, hdi_band(col("value")), expected, "double")


@pytest.mark.usefixtures("either_mode")
def test_constant_column_has_null_correlation_across_partitions(spark):
    range_df = spark.range(0, 1000, numPartitions=7)
    df = range_df.selectExpr("id", "0.1D AS constant", "-2 * id AS line")
    result = group_correlations(df, [], "id", {"a": "constant", "b": "line"}, "rows")
    assert collect_tuples(result) == [(None, pytest.approx(-1), 1000)]


@property_test_settings
@given(st.lists(st.lists(st.text('a ,"\\\né'), min_size=3, max_size=3), min_size=20))
def test_csv_parsing_round_trips_csv_writer_output(spark, records):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    fields_df = make_df(spark, "line string", lines).select(
        split_csv_line("line").alias("fields")
    )
    parsed_df = fields_df.select(
        [get_csv_field("fields", position) for position in range(4)]
    )
    assert collect_tuples(parsed_df) == [
        (*(cell or None for cell in record), None) for record in records
    ]


def test_split_csv_line_returns_null_for_malformed_quoting(spark):
    malformed = ['"open', 'in"side', '"closed"early', ' "spaced"', '"' + "x," * 100_000]
    assert evaluate(spark, split_csv_line("value"), malformed) == [None] * len(
        malformed
    )


def test_to_json_record_casts_values_to_strings_and_preserves_nulls(spark):
    text = 'a "b" \\ \n\x01 ≥ 😀 /'
    df = make_df(spark, "`the.name` string, n bigint, gone date", [(text, 57, None)])
    record = df.select(to_json_record(df.columns)).first()[0]
    expected = {"the.name": text, "n": "57", "gone": None}
    assert record == json.dumps(expected, ensure_ascii=False, separators=(",", ":"))
