"""Tests for message encoding, decoding and validation. All malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from barlane.functions.plain_messages import is_plain
from barlane.operators.codec import decode_messages, encode_messages
from barlane.operators.validation import (
    Policy,
    RecordType,
    apply_error_policy,
    validate_decoded,
    classify_messages,
)
from barlane.schemas import BAR_FIELDS, BAR_SCHEMA, MESSAGE_SCHEMA
from tests import payloads
from tests.building import BAR, make_df, make_messages, payload
from tests.comparing import assert_same_rows, collect_rows

LOADED_VALUE_EXPRS = [f"if(reason IS NULL, record.{name}, NULL)" for name in BAR_FIELDS]
OUTCOME_EXPRS = ["msg_offset", "reason", *LOADED_VALUE_EXPRS]


def classify_payloads(spark, values, *classify_args):
    return classify_messages(
        make_df(spark, make_messages(values), MESSAGE_SCHEMA), *classify_args
    )


def get_reject_reasons(spark, values, *classify_args):
    return [
        row.reason
        for row in classify_payloads(spark, values, *classify_args)
        .sort("msg_offset")
        .collect()
    ]


def assert_matches_reference(classified_df, values, policy):
    validated = policy is not Policy.PASSTHROUGH
    for offset, *actual in collect_rows(classified_df.selectExpr(*OUTCOME_EXPRS)):
        value = values[offset]
        assert_same_rows(
            [(value, *actual)], [(value, *payloads.outcome(value, validated=validated))]
        )


def test_parses_valid_prices(spark):
    values = [payload(open=text) for text in payloads.PARSEABLE_PRICES]
    valid_df = apply_error_policy(classify_payloads(spark, values)).selectExpr(
        "msg_offset", "record.open"
    )
    assert_same_rows(valid_df, enumerate(payloads.PARSEABLE_PRICES.values()))


def test_json_formatting_and_extra_keys_do_not_affect_parsed_bar(spark):
    valid_df = apply_error_policy(
        classify_payloads(spark, payloads.PARSEABLE_EDGE_CASE_PAYLOADS)
    )
    assert_same_rows(
        valid_df.select("record.*"), [BAR] * len(payloads.PARSEABLE_EDGE_CASE_PAYLOADS)
    )


def test_valid_messages_parse_regardless_of_size(spark):
    long_key = 'é"\\😀k' * 12_000
    oversized = [
        payload(deep="[" * 1_100 + "]" * 1_100),
        payload(deep='{"a":' * 50_000 + "1" + "}" * 50_000),
        payload(**{"k" * 60_000: "1"}),
        payload(meta=json.dumps({long_key: {long_key: 1}}, ensure_ascii=False)),
        payload(volume="9" * 5_000),
        payload(open="100.5" + "0" * 1_200),
        payload(note='"' + "x" * 21_000_000 + '"'),
    ]
    values = [value + suffix for value in oversized for suffix in (b"", b" ")]
    classified_df = (
        classify_payloads(spark, values).sort("msg_offset").select("reason", "record.*")
    )
    assert collect_rows(classified_df) == [(None, *BAR)] * len(values)
    malformed = [
        oversized[0].replace(b"[]", b"[}"),
        oversized[2].replace(b'k":', b'\\q":'),
    ]
    assert get_reject_reasons(spark, malformed) == ["bad_json"] * 2


def test_non_string_symbol_preserves_numeric_literals(spark):
    raw_symbols = [
        "[NaN]",
        '["NaN"]',
        "1e400",
        "12345678.5",
        "1.50",
        "-0",
        '{"1":[-Infinity,"~2",3E0]}',
    ]
    classified_df = classify_payloads(
        spark, [payload(symbol=text) for text in raw_symbols]
    ).sort("msg_offset")
    assert [row.record.symbol for row in classified_df.collect()] == raw_symbols


@pytest.mark.parametrize(
    ("sent", "price"), [("-0", "0.0"), ("-0.0", "-0.0"), ('"-0"', "-0.0")]
)
def test_fast_path_matches_full_parser_on_signed_zero(spark, sent, price):
    classified_df = classify_payloads(
        spark, [payload(open=sent), payload(open=sent) + b" "]
    )
    assert [repr(row.record.open) for row in classified_df.collect()] == [price] * 2


@pytest.mark.parametrize(
    ("reason", "values"),
    [
        ("null_payload", [None]),
        ("bad_utf8", [b"\xff\xfe", payload().replace(b"AAA", b"\xc0\x80")]),
        ("bad_json", payloads.MALFORMED_JSON_PAYLOADS),
        ("not_object", [b"5", b"null", b"true", b" NaN "]),
        ("missing_field", [b"{}", b"[]", b'"x"', payload(vwap=None, open='"n/a"')]),
        (
            "bad_number",
            [payload(open=text, date="5") for text in payloads.UNPARSEABLE_PRICES],
        ),
        ("bad_date", [payload(date=text) for text in payloads.UNPARSEABLE_DATES]),
    ],
)
def test_reports_first_applicable_reject_reason(spark, reason, values):
    assert list(zip(values, get_reject_reasons(spark, values))) == [
        (value, reason) for value in values
    ]


def test_passthrough_allows_missing_fields_and_rejects_schema_violations(spark):
    expected = {
        b"{}": None,
        payload(vwap=None, open="null"): None,
        payload(open='" 5 "'): None,
        b"[]": "not_object",
        payload(open="true"): "bad_number",
        payload(open='"1_000"', volume="7"): "bad_number",
        payload(volume="7", date="5"): "unknown_field",
    }
    assert get_reject_reasons(spark, expected, Policy.PASSTHROUGH) == list(
        expected.values()
    )


@pytest.mark.parametrize("policy", [Policy.PASSTHROUGH, Policy.TOLERANT])
def test_fuzzed_messages_match_python_reference(spark, policy):
    rng = Random(1)
    seed_payloads = [
        value for value in payloads.ALL_PAYLOADS if value and len(value) < 500
    ]
    tokens = [bytes([byte]) for byte in b'{}[]",:\\~ \n.-+_eE0139IN\xc3']
    tokens += [b"", b"", b"null", b'""']
    values = list(payloads.ALL_PAYLOADS)
    for _ in range(20_000):
        value = rng.choice([payload(), rng.choice(seed_payloads)])
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(value) + 1)
            value = (
                value[:index]
                + rng.choice(tokens)
                + value[index + rng.choice([0, 0, 1, 2]) :]
            )
        values.append(value)
    assert_matches_reference(classify_payloads(spark, values, policy), values, policy)


@pytest.mark.parametrize("policy", [Policy.PASSTHROUGH, Policy.TOLERANT])
def test_decode_then_validate_matches_python_reference(spark, policy):
    decoded_df = decode_messages(
        make_df(spark, make_messages(payloads.ALL_PAYLOADS), MESSAGE_SCHEMA)
    )
    assert_matches_reference(
        validate_decoded(decoded_df, policy), payloads.ALL_PAYLOADS, policy
    )


def test_date_validation_matches_calendar_for_every_month_and_day(spark):
    values = [
        payload(date=f'"{year}-{month:02}-{day:02}"')
        for year in (1900, 2000, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    assert_matches_reference(classify_payloads(spark, values), values, Policy.TOLERANT)


@pytest.mark.parametrize("policy", [Policy.PASSTHROUGH, Policy.VALIDATED])
def test_fail_fast_policy_raises_even_if_no_column_is_read(spark, policy):
    with pytest.raises(SparkRuntimeException, match="bars/0/1: bad_json"):
        apply_error_policy(
            classify_payloads(spark, [payload(), b"{"], policy), policy
        ).count()


def test_validated_policy_silently_drops_messages_with_missing_fields(spark):
    classified_df = classify_payloads(
        spark, [payload(), payload(vwap=None, open='"n/a"')], Policy.VALIDATED
    )
    assert apply_error_policy(classified_df, Policy.VALIDATED).count() == 1


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.dates(),
            *[st.none() | st.floats()] * 5,
        ),
        min_size=40,
        max_size=60,
    )
)
def test_encode_and_ingest_round_trip_is_lossless(spark, bars):
    messages_df = encode_messages(make_df(spark, bars, BAR_SCHEMA))
    classified_df = classify_messages(messages_df, Policy.PASSTHROUGH).select(
        "reason", "record.*"
    )
    assert repr(collect_rows(classified_df)) == repr([(None, *bar) for bar in bars])


def test_encoding_preserves_field_order_and_null_fields(spark):
    bars_df = make_df(spark, [("É", None, 1.5)], BAR_SCHEMA)
    ((key, value),) = collect_rows(encode_messages(bars_df, key="symbol"))
    assert key == "É".encode()
    assert list(json.loads(value).items()) == list(
        zip(BAR_FIELDS, ["É", None, 1.5, *[None] * 4])
    )
    ((key, value),) = collect_rows(encode_messages(bars_df, keep_nulls=False))
    assert (key, json.loads(value)) == (None, {"symbol": "É", "open": 1.5})


def test_custom_record_type_round_trips(spark):
    schema = StructType.fromDDL(
        "id bigint, `a.b` int, reason string, keys boolean, at timestamp, local timestamp_ntz,"
        " amount decimal(12,2), ratio float"
    )
    timestamp = datetime(2024, 3, 31, 1, 30, 0, 123456)
    rows = [
        (
            2**63 - 1,
            -7,
            '{"k": 1}',
            True,
            timestamp.replace(tzinfo=UTC),
            timestamp,
            Decimal("12.30"),
            0.5,
        ),
        (0, *[None] * 7),
    ]
    messages_df = encode_messages(
        make_df(spark, [*rows, (None, 1)], schema), keep_nulls=False
    )
    classified_df = classify_messages(
        messages_df, Policy.VALIDATED, RecordType(schema, ["id"])
    )
    assert (
        collect_rows(
            apply_error_policy(classified_df, Policy.VALIDATED).select("record.*")
        )
        == rows
    )


def test_fast_path_matches_full_parser_on_all_supported_types(spark):
    schema = StructType.fromDDL(
        "a bigint, b int, c string, d timestamp, e timestamp_ntz, f double"
    )
    record_type = RecordType(schema, ["a"])
    rng = Random(4)
    valid_payload = (
        b'{"a":-922337203685477580,"b":214748364,"c":"{\\"k\\": 1}",'
        b'"d":"2024-02-28T23:59:59.123456Z","e":"1999-12-31T00:30:00","f":10.25}'
    )
    values = [valid_payload]
    for _ in range(5_000):
        index = rng.randrange(len(valid_payload))
        byte = rng.choice(b'0123456789-.:"\\')
        values.append(
            valid_payload[:index]
            + bytes([byte])
            + valid_payload[index + rng.choice([0, 1]) :]
        )
    messages_df = make_df(spark, make_messages(values), MESSAGE_SCHEMA)
    fast_path_df = classify_messages(messages_df, Policy.TOLERANT, record_type)
    full_parser_df = validate_decoded(
        decode_messages(messages_df), Policy.TOLERANT, record_type
    )
    outcome_exprs = "msg_offset", "reason", "if(reason IS NULL, record, NULL)"
    assert collect_rows(fast_path_df.selectExpr(*outcome_exprs)) == collect_rows(
        full_parser_df.selectExpr(*outcome_exprs)
    )
    assert messages_df.filter(is_plain("string(msg_value)", schema)).count() > 500


def test_custom_record_type_rejects_invalid_values(spark):
    record_type = RecordType(
        StructType.fromDDL("id int, live boolean, at timestamp_ntz"), ["id"]
    )
    expected = {
        b'{"id": " 7 ", "live": "TRUE", "at": "2024-10-01 09:30"}': None,
        b'{"id": 1.5}': "bad_number",
        b'{"id": 3000000000}': "bad_number",
        b'{"id": null}': "bad_number",
        b'{"id": 1, "at": "noon"}': "bad_date",
        b'{"id": 1, "live": 1}': "bad_value",
    }
    assert get_reject_reasons(spark, expected, Policy.TOLERANT, record_type) == list(
        expected.values()
    )


def test_required_field_must_exist_in_schema():
    with pytest.raises(ValueError, match="volume"):
        RecordType(BAR_SCHEMA, ["symbol", "volume"])
