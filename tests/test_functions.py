"""Tests for column expressions. All malformed strings and bytes here are synthetic."""

import gzip
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanline.functions.binary import gunzip, read_unsigned, unsigned
from spanline.functions.dates import to_utc_date, parse_year
from spanline.functions.strict_json import parse_object
from spanline.functions.text import fold_case_and_accents, trim_ascii
from tests.support import collect_by_key, create_df, settings


def evaluate_expression(spark, sql_type, values, expression):
    df = create_df(spark, f"x {sql_type}", [(value,) for value in values])
    return collect_by_key(df.withColumn("result", expression), "x", "result")


def test_parse_year_requires_four_leading_ascii_digits(spark):
    cases = {"1992": 1992, "1980-05-17": 1980, "0742": 742, "19999": 1999}
    cases |= dict.fromkeys(
        ["????-03", "199", "+199", " 1990", "", "１９９０", "x\n1990", None]
    )
    assert evaluate_expression(spark, "string", cases, parse_year("x")) == cases


def test_to_utc_date_ignores_session_time_zone(spark):
    df = create_df(
        spark, "x timestamp", [(datetime(2026, 9, 10, 23, 59, 59, tzinfo=UTC),)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert df.select(to_utc_date("x")).first()[0] == date(2026, 9, 10)


def test_folding_normalises_case_and_accents_and_preserves_letters(spark):
    cases = {"RÚBO": "rubo", "Ru\u0301bo": "rubo", "Bøla": "bøla", "ЙОД": "иод"}
    cases |= {"": "", None: None}
    assert (
        evaluate_expression(spark, "string", cases, fold_case_and_accents("x")) == cases
    )


def test_trim_ascii_preserves_non_ascii_whitespace(spark):
    cases = {" \t\x0b\x0c{a }\r\n": "{a }", "\u2028a\u00a0": "\u2028a\u00a0"}
    assert evaluate_expression(spark, "string", cases, trim_ascii("x")) == cases


def test_parse_object_requires_exactly_one_valid_json_object(spark):
    cases = {'{"a": [1]}': [1], ' {"b": 2,\n"a": []} ': [], '{"a": [1], "a": [2]}': [2]}
    cases |= dict.fromkeys(
        [
            '{"a": [1]} x',
            '{"a": [1]}{"a": [1]}',
            '{"a": [1]},{"a": [1]}',
            '{"a": [1]}]}',
            '{"a": [1], "b',
            "{'a': [1]}",
            "{a: [1]}",
            '{"a": [1],}',
            '{"a": [1], "b": NaN}',
            '{"a": [1], "b": "\t"}',
            '[{"a": [1]}]',
            "null",
            "",
            None,
        ]
    )
    expression = parse_object(F.col("x"), "a array<int>")["a"]
    assert evaluate_expression(spark, "string", cases, expression) == cases


@pytest.mark.parametrize("n_bytes", [1, 2, 4])
def test_unsigned_integers_round_trip_as_little_endian(spark, n_bytes):
    values = [0, 1, 0x12345678 % 256**n_bytes, 256**n_bytes - 1]
    encoded = unsigned(F.col("x"), n_bytes)
    expected = {value: value.to_bytes(n_bytes, "little") for value in values}
    assert evaluate_expression(spark, "bigint", values, encoded) == expected
    decoded = read_unsigned(F.concat(F.lit(b"..."), encoded), 3, n_bytes)
    assert evaluate_expression(spark, "bigint", values, decoded) == {
        v: v for v in values
    }


@pytest.mark.parametrize("value", [-1, 65536, None])
def test_unsigned_raises_on_out_of_range_or_null_value(spark, value):
    with pytest.raises(PySparkException, match="does not fit"):
        evaluate_expression(spark, "bigint", [value], unsigned(F.col("x"), 2))


def test_gunzip_returns_null_for_corrupt_input(spark):
    compressed = gzip.compress(b"payload")
    cases = {
        compressed: b"payload",
        compressed[:-3]: None,
        b"plain": None,
        b"": None,
        None: None,
    }
    assert evaluate_expression(spark, "binary", cases, gunzip("x")) == cases


def test_parse_object_rejects_json_wrapper_injection(spark):
    suffixes = ['],"x":[1', '],"closed":true}', ',null],"x":[1', ",{}]}", "]}"]
    payloads = ['{"id":"a","type":"Group"}' + suffix for suffix in suffixes]
    parsed = parse_object(F.col("x"), "id string, type string")
    assert evaluate_expression(spark, "string", payloads, parsed) == dict.fromkeys(
        payloads
    )


def test_folding_normalises_greek_sigma_variants(spark):
    cases = dict.fromkeys(["ΟΔΟΣ", "Οδός", "οδος"], "οδοσ")
    assert (
        evaluate_expression(spark, "string", cases, fold_case_and_accents("x")) == cases
    )
