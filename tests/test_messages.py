"""Tests for JSON message parsing and serialization. The malformed payloads are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime, timezone

from tests.support import at, collect_dicts, records, collect_tuples
from tripline import config, dashboard
from tripline.functions.payloads import MICROSECOND_TIMESTAMP_FORMAT
from tripline.plans.landing import privilege_accounts, validate_records
from tripline.plans.log_health import profile_fields
from tripline.sources import messages
from tripline.sources.alert_sinks import decode_alerts, encode_alerts

INVALID_JSON_PAYLOADS = [
    None,
    "",
    "  ",
    "geo Oskuria",
    '{"geo": "Oskuria"',
    '{"geo": "Oskuria", ',
    '{"geo": "Oskuria",}',
    '{"geo": "Oskuria"} trailing',
    '{"geo": "Oskuria"}{"geo": "Oskuria"}',
    '{"geo": "Oskuria"},{"geo": "Oskuria"}',
    '{"geo": "Oskuria"}]}',
    '{"geo": "Oskuria"},null]}',
    '{"geo": "Oskuria"}], "more": [1',
    '{"geo":"X"},null],"x":[2',
    '{}],"_enclosed":[{"geo":"X"}',
    '{"geo":"X"},null],"_sealed":true}junk',
    "{'geo': 'Oskuria'}",
    '{geo: "Oskuria"}',
    '{"geo": "Oskuria\n}',
    '{"geo": "Oskuria", "other": "\\q"}',
    '{"geo": "Oskuria", "other": NaN}',
    '{"geo": "Oskuria", "other": 007}',
]
NON_OBJECT_PAYLOADS = [
    "null",
    "42",
    "true",
    '""',
    '"ping"',
    "[]",
    '[{"geo": "Oskuria"}]',
]


def parse_login_payloads(spark, payloads):
    return collect_dicts(
        messages.parse_logins(records(spark, config.LOGIN_TOPIC, payloads)).orderBy(
            "record_id"
        )
    )


def test_invalid_and_non_object_payloads_have_no_fields(spark):
    rows = parse_login_payloads(spark, INVALID_JSON_PAYLOADS + NON_OBJECT_PAYLOADS)
    assert len(rows) == len(INVALID_JSON_PAYLOADS + NON_OBJECT_PAYLOADS)
    assert [
        row["payload"] for row in rows if row["is_object"] or row["geo"] is not None
    ] == []


def test_classifies_payload_kinds(spark):
    kinds = {
        "text": INVALID_JSON_PAYLOADS,
        "value": NON_OBJECT_PAYLOADS,
        "object": ["{}", ' \n{"a": {"b": 1, "b": 2}}\t'],
    }
    expected = [
        (payload, kind) for kind, payloads in kinds.items() for payload in payloads
    ]
    decoded_df = dashboard.add_payload_metadata(
        records(spark, "any", [payload for payload, _ in expected])
    )
    assert Counter(collect_tuples(decoded_df, "payload", "payload_kind")) == Counter(
        expected
    )


def test_fields_are_parsed_independently(spark):
    cases = {
        '{"EventCode": 4624, "success": false, "geo": "\\u00dc"}': ("4624", False, "Ü"),
        '{"success": "false", "EventCode": "4624", "geo": ""}': ("4624", None, ""),
        '{"success": [true], "EventCode": true, "geo": null}': ("true", None, None),
        '{"success": 0, "eventcode": 1, "agent": {"geo": "X"}}': (None, None, None),
        '{"geo": "A", "success": true, "geo": "B", "success": "no"}': (None, None, "B"),
        '{"geo": "A", "geo": null, "EventCode": ["a"]}': ('["a"]', None, None),
    }
    rows = parse_login_payloads(spark, cases)
    assert [(row["EventCode"], row["success"], row["geo"]) for row in rows] == list(
        cases.values()
    )


def test_pathological_value_does_not_affect_other_fields(spark):
    duplicate_keys = '{"a":1,"a":2}'
    deep_array = "[" * 1100 + "]" * 1100
    fields = [
        f'"success":{duplicate_keys}',
        f'"severity":{duplicate_keys}',
        f'"AccountName":["x",{duplicate_keys}]',
        f'"other":{deep_array}',
    ]
    fields += [f'"other":{"7" * 5000}']
    payloads = [
        f'{{"geo":"Oskuria",{field},"ComputerName":"WKS-1"}}' for field in fields
    ]
    assert {
        (row["geo"], row["success"], row["ComputerName"])
        for row in parse_login_payloads(spark, payloads)
    } == {("Oskuria", None, "WKS-1")}
    input_df = records(spark, config.PRIVILEGE_TOPIC, payloads)
    assert set(
        collect_tuples(
            dashboard.add_payload_metadata(input_df), "payload_kind", "severity"
        )
    ) == {("object", None)}
    assert collect_tuples(
        privilege_accounts(input_df).filter("account_no > 0"), "account_name"
    ) == [("x",), (duplicate_keys,)]


def test_declared_field_exceeding_spark_nesting_limit_is_quarantined(spark):
    payloads = [
        f'{{"geo":"Oskuria","success":{"[" * depth}{"]" * depth}}}'
        for depth in (1000, 1001)
    ]
    assert [row["geo"] for row in parse_login_payloads(spark, payloads)] == [
        "Oskuria",
        None,
    ]
    validated_df = validate_records(records(spark, config.LOGIN_TOPIC, payloads))
    assert collect_tuples(validated_df, "record_id", "reason") == [
        (0, "bad_code"),
        (1, "not_json"),
    ]


def test_field_name_exceeding_spark_length_limit_is_quarantined(spark):
    validated_df = validate_records(
        records(
            spark,
            config.LOGIN_TOPIC,
            [{"n" * length: 1} for length in (50_000, 50_001)],
        )
    )
    assert collect_tuples(validated_df, "record_id", "reason") == [
        (0, "bad_code"),
        (1, "not_json"),
    ]


def test_distinguishes_strings_from_booleans_regardless_of_escaping(spark):
    cases = {
        '{"succ\\u0065ss" :\n"true"}': (None, None),
        '{"succ\\u0065ss": true}': (True, None),
        '{"success": "tru\\u0065"}': (None, None),
        '{"success": "true", "success": false}': (False, None),
        '{"success": true, "geo": {"success": "false"}}': (True, '{"success":"false"}'),
        '{"success": true, "geo": "\\"success\\": \\"x"}': (True, '"success": "x'),
    }
    assert [
        (row["success"], row["geo"]) for row in parse_login_payloads(spark, cases)
    ] == list(cases.values())


def test_payload_prefilter_keeps_escaped_values(spark):
    input_df = records(
        spark,
        config.LOGIN_TOPIC,
        [{"EventCode": 4624}, '{"EventCode": "462\\u0034"}', {"EventCode": 1}],
    )
    assert (
        collect_tuples(messages.parse_logins(input_df, mentioning="4624"), "EventCode")
        == [("4624",)] * 2
    )


def test_event_time_is_strict_iso_in_utc(spark):
    cases = {
        "2026-03-30T08:00:00": at(0),
        "2026-03-30T08:00:00.5Z": at(0.5),
        "2026-03-30T10:00:01+02:00": at(1),
        "2026-03-30T02:30:00.000001999-05:30": at(0.000001),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc),
    }
    invalid_timestamps = [
        "2026-02-30T10:00:00",
        "2026-03-30T24:00:01",
        "2026-03-30",
        "2026",
        "now",
        "",
        1774857600,
    ]
    invalid_timestamps += [
        "2026-03-30 08:00:00",
        " 2026-03-30T08:00:00",
        "2026-03-30T08:00:00\n",
        None,
    ]
    cases |= dict.fromkeys(invalid_timestamps)
    rows = parse_login_payloads(
        spark, [{"timestamp": timestamp} for timestamp in cases]
    )
    assert [row["event_time"] for row in rows] == list(cases.values())


def generate_corrupted_payloads():
    rng = random.Random(3)
    payload = '{"a": [1, -2.5e3, null], "b\\"": {"a": true, "a": "x"}, "severity": "high", "a": "\\u00e9\\\\"}'
    for _ in range(3000):
        start = rng.randrange(len(payload))
        yield payload[:start] + rng.choice(
            ['"', "", "", ",", "}", "]", "\\", " "]
        ) + payload[start + rng.randrange(9) :]


def test_corrupted_payload_parsing_matches_strict_parser(spark):
    payloads = list(generate_corrupted_payloads())
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    valid_ids, field_counts = [], Counter()
    for record_id, payload in enumerate(payloads):
        try:
            parsed = json.loads(payload)
        except ValueError:
            continue
        valid_ids.append((record_id,))
        field_counts.update(
            (name, type_names.get(type(value), "null"))
            for name, value in parsed.items()
        )
    input_df = records(spark, "any", payloads)
    assert len(valid_ids) > 100
    assert (
        collect_tuples(
            dashboard.add_payload_metadata(input_df).filter("payload_kind != 'text'"),
            "record_id",
        )
        == valid_ids
    )
    field_profile = collect_tuples(
        profile_fields(input_df), "field_name", "json_type", "records"
    )
    assert field_profile == sorted(
        (*field, count) for field, count in field_counts.items()
    )


def test_account_names_may_be_an_array_or_a_string(spark):
    account_names = [["a", None, "a", 5], "b", '["c"]', [], None, 7, {"name": "d"}]
    input_df = records(
        spark,
        config.PRIVILEGE_TOPIC,
        [{"AccountName": name} for name in account_names] + ["[]"],
    )
    assert collect_tuples(
        privilege_accounts(input_df), "record_id", "account_no", "account_name"
    ) == [
        *[
            (0, 1, "a"),
            (0, 2, None),
            (0, 3, "a"),
            (0, 4, "5"),
            (1, 1, "b"),
            (2, 1, '["c"]'),
        ],
        *[(record_id, 0, None) for record_id in range(3, 7)],
    ]


def test_validation_reports_first_rejection_reason(spark):
    valid_payload = {
        "EventCode": 4625,
        "timestamp": "2026-03-30T08:00:00",
        "ComputerName": "",
    }
    payloads = [
        "",
        " ",
        "null",
        {},
        valid_payload | {"EventCode": 4688},
        {"EventCode": "4634"},
    ]
    payloads += [valid_payload | {"ComputerName": None}, valid_payload]
    validated_df = validate_records(records(spark, config.LOGIN_TOPIC, payloads))
    reasons = [
        reason for _, reason in collect_tuples(validated_df, "record_id", "reason")
    ]
    assert reasons == [
        "empty",
        "not_json",
        "not_object",
        "bad_code",
        "bad_code",
        "bad_time",
        "no_host",
        None,
    ]


def test_alerts_are_compact_json_without_nulls(spark):
    schema = "text string, missing string, at timestamp, n bigint"
    alerts_df = spark.createDataFrame(
        [('Ü "資" \\ \t\x01 😀', None, at(0.120999), 5)], schema
    )
    assert collect_tuples(encode_alerts(alerts_df)) == [
        (
            '{"text":"Ü \\"資\\" \\\\ \\t\\u0001 😀","at":"2026-03-30T08:00:00.120Z","n":5}',
        )
    ]
    assert collect_tuples(
        decode_alerts(
            encode_alerts(alerts_df, MICROSECOND_TIMESTAMP_FORMAT), alerts_df.schema
        )
    ) == collect_tuples(alerts_df)
