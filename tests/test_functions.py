"""Tests for column expressions and payload decoding. All malformed inputs are synthetic."""

import json
import math
from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from emberlake.functions.documents import parse_object, get_string_field
from emberlake.functions.network import in_networks
from emberlake.functions.numbers import is_finite
from emberlake.functions.times import (
    HOUR,
    parse_iso_time,
    parse_utc_second,
    period_start,
    utc_date,
)
from emberlake.session import session_settings
from emberlake.sources.schemas import TEXT_MAP, build_json_struct, to_snake_case
from tests.support import assert_rows, at, make_dataframe, payload


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def any_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(spark, expression, cases, input_type="string"):
    df = make_dataframe(spark, [(value,) for value in cases], f"value {input_type}")
    assert_rows(df.select("value", expression(F.col("value"))), cases.items())


def test_parse_utc_second_accepts_only_whole_second_utc_timestamps(spark):
    invalid_inputs = [
        None,
        "",
        "2025-03-04T00:00:01.5Z",
        "2025-03-04T00:00:01+02:00",
        "2025-03-04 00:00:01Z",
        "2025-03-04T00:00:01Z\n",
        "2025-02-29T00:00:00Z",
        "2025-03-04T24:00:00Z",
        "2025-03-04T23:59:60Z",
    ]
    assert_maps(
        spark,
        parse_utc_second,
        {"2025-03-04T00:00:01Z": at(1), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_iso_time_defaults_to_utc_without_offset(spark):
    valid_cases = {
        "2025-03-04 00:00:01": at(1),
        "2025-03-04T00:00:01.25": at(1.25),
        "2025-03-04T00:00:01.000001999Z": at(1.000001),
        "2025-03-04 02:00:00+02:00": at(0),
        "2025-03-03T18:30:00-0530": at(0),
    }
    invalid_inputs = [
        None,
        "now",
        "2025",
        "12:00:00",
        "1741046400",
        "2025-13-01 00:00:00",
        "2025-03-04 00:00:00 CET",
    ]
    assert_maps(spark, parse_iso_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_periods_and_dates_use_utc_including_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    hour_cases = {
        at(HOUR - 1e-6): at(0),
        at(HOUR): at(HOUR),
        pre_epoch: datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    }
    assert_maps(
        spark, lambda timestamp: period_start(timestamp, HOUR), hour_cases, "timestamp"
    )
    date_cases = {
        at(-1): date(2025, 3, 3),
        at(0): date(2025, 3, 4),
        pre_epoch: date(1969, 12, 31),
        None: None,
    }
    assert_maps(spark, utc_date, date_cases, "timestamp")


def test_is_finite_rejects_infinity_and_nan(spark):
    cases = {
        0.0: True,
        -1e308: True,
        math.inf: False,
        -math.inf: False,
        math.nan: False,
    }
    assert_maps(spark, is_finite, cases, "double")


def test_in_networks_matches_only_canonical_ipv4_addresses_in_range(spark):
    matching = ["192.0.2.0", "192.0.2.127", "10.255.0.1"]
    non_matching = [
        "192.0.2.128",
        "192.0.2.01",
        "192.0.2.256",
        " 192.0.2.1",
        "192.0.2.1\n",
        "10.1.1",
        "::1",
        "host",
        None,
    ]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_maps(
        spark,
        lambda address: in_networks(address, ["192.0.2.0/25", "10.0.0.0/8"]),
        cases,
    )


def test_parse_object_requires_entire_input_to_be_one_json_object(spark):
    valid_inputs = ["{}", ' {"a": 1} ', '{"b": [1, {"a": "}"}]}']
    invalid_inputs = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        '{"a": 1',
        "{} {}",
        "{}}",
        "{} x",
        "{'a': 1}",
    ]
    injection_inputs = ['{}, "b": 1', '{}, "body": {}', "{}}]", '{}}, {"body": {}']
    injection_inputs += [
        "{},null]} junk",
        "{},{}]}",
        '{},{}],"x":[1',
        '{}],"three":[{},{}',
        '{},{"_seal":"guessed"}]}',
    ]
    cases = dict.fromkeys(valid_inputs, True) | dict.fromkeys(
        invalid_inputs + injection_inputs, False
    )
    assert_maps(
        spark,
        lambda text: parse_object(text, build_json_struct("a")).isNotNull(),
        cases,
    )


@pytest.mark.parametrize(
    "schema", [TEXT_MAP, build_json_struct(extra=build_json_struct("a", b=TEXT_MAP))]
)
def test_parse_object_agrees_with_json_loads_on_fuzzed_input(spark, schema):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = '{"timestamp": "a\\nb", "extra": {"a": [1, true], "b": {"c": null}}, "deviceId": 5, "temperature": 1.5}'
    rng, fuzzed_inputs = Random(8), set()
    for _ in range(20_000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[],:"\\x1 '])
                + text[index + rng.choice((0, 0, 1, 1, 5, 99)) :]
            )
        fuzzed_inputs.add(text)
    assert_maps(
        spark,
        lambda text: parse_object(text, schema).isNotNull(),
        {text: is_json_object(text) for text in fuzzed_inputs},
    )


def test_get_string_field_returns_null_for_missing_or_non_string_values(spark):
    invalid_inputs = [
        '{"a": 1}',
        '{"a": ["x"]}',
        '{"a": null}',
        '{"A": "x"}',
        '[{"a": "x"}]',
        None,
    ]
    cases = {'{"a": "x"}': "x", '{"a": "1"}': "1", **dict.fromkeys(invalid_inputs)}
    assert_maps(spark, lambda text: get_string_field(text, "a"), cases)


def test_to_snake_case_does_not_split_acronyms():
    names = ["sourceIPAddress", "eventID", "ARN", "webIdFederationData"]
    assert [to_snake_case(name) for name in names] == [
        "source_ip_address",
        "event_id",
        "arn",
        "web_id_federation_data",
    ]
