"""Tests for archive threat hunting edge cases that the dense log dataset does not cover."""

import base64
import random

from tests.support import at, collect_column, events, read_table_rows, collect_tuples
from tripline.plans import guessing, log_health, persistence, processes


def reference_decode(command_line):
    tokens = [
        token for token in (command_line or "").replace("\t", " ").split(" ") if token
    ]
    encoded = next(
        (
            argument
            for flag, argument in zip(tokens, tokens[1:])
            if flag.lower() == "-enc"
        ),
        None,
    )
    if encoded is None:
        return None
    try:
        has_valid_padding = len(encoded) % 4 == 0 and not encoded.endswith("===")
        return encoded, (
            base64.b64decode(encoded, validate=True).decode("utf-16-le")
            if has_valid_padding
            else None
        )
    except ValueError:
        return encoded, None


def assert_decoded_like_python(result_df, rows):
    expected = {
        (row["event_id"], *parsed)
        for row in rows
        if (parsed := reference_decode(row["process_command_line"]))
    }
    assert {decoded is None for _, _, decoded in expected} == {False, True}
    assert collect_tuples(result_df, "event_id", "encoded", "decoded") == sorted(
        expected
    )


def test_decodes_encoded_commands_in_archive(spark, company_logs):
    result_df = processes.decode_encoded_commands(spark, company_logs)
    assert_decoded_like_python(
        result_df, read_table_rows(company_logs, "process_events")
    )


def test_decoding_handles_base64_and_utf16_edge_cases(spark):
    # Synthetic scripts and deliberately malformed arguments.
    rng = random.Random(1)
    texts = [
        "dir",
        "\ufeffmarked",
        "\ufffe\ufffd\0",
        "資料 😀",
        "😀" * 20_000,
        "\ud83d",
        "\ude00a",
        "a\ud83db",
    ]
    payloads = [text.encode("utf-16-le", "surrogatepass") for text in texts]
    payloads += [
        bytes(rng.choices([0x41, 0xD8, 0xDC, 0], k=rng.randrange(1, 9)))
        for _ in range(200)
    ]
    arguments = [base64.b64encode(payload).decode() for payload in payloads] + [
        "QQA",
        "Q===",
        "====",
        "QQ=A",
        '"QQA="',
        "QQA=\n",
    ]
    command_lines = [f"run \t-EnC\t {argument} -enc QgA=" for argument in arguments]
    command_lines += [
        "-enc QQA=",
        "-enc -enc QQA=",
        "run -enc ",
        "run --enc QQA=",
        "run\n-enc QQA=",
        "-encoded QQA=",
        None,
    ]
    rows = [
        {"event_id": event_id, "process_command_line": line}
        for event_id, line in enumerate(command_lines)
    ]
    assert_decoded_like_python(
        processes.extract_encoded_commands(
            events(spark, "process_events", *rows, *rows)
        ),
        rows,
    )


def test_finds_indicator_at_end_of_long_command_line(spark):
    processes_df = events(
        spark, "process_events", {"process_command_line": "x " * 100_000 + "PsExec"}
    )
    assert collect_tuples(
        processes.flag_command_lines(processes_df), "indicators", "rule_alert"
    ) == [(["psexec"], False)]


def test_periodic_program_thresholds_are_inclusive(spark):
    intervals_by_host = {
        "exactly 80 percent": [90, 110, 100, 100, 100, 100, 100, 100, 10, 9000],
        "one microsecond off": [89.999999, 110, 100, 100, 100, 100, 100, 100, 10, 9000],
        "even count": [3599] * 5 + [3602] * 5,
        "too few": [100] * 8,
    }
    rows = [
        {
            "computer_name": host,
            "new_process_name": path,
            "event_time": at(sum(intervals[:i])),
        }
        for host, intervals in intervals_by_host.items()
        for i in range(len(intervals) + 1)
        for path in ("C:\\a\\job.exe", "JOB.exe")
    ]
    assert collect_tuples(
        persistence.find_periodic_programs(events(spark, "process_events", *rows))
    ) == [
        ("even count", "job.exe", 11, 3600.5, 10),
        ("exactly 80 percent", "job.exe", 11, 100.0, 8),
    ]


def test_hourly_failure_count_at_threshold_is_not_a_spike(spark):
    # Every other hour has four failures, so the mean and standard deviation are both 2 and the threshold is 8.
    def make_failure_history(host, last_hour_count):
        hours = [hour for hour in range(0, 168, 2) for _ in range(4)] + [
            168
        ] * last_hour_count
        return [
            {"computer_name": host, "success": False, "event_time": at(3600 * hour)}
            for hour in hours
        ]

    logins_df = events(
        spark,
        "login_events",
        *make_failure_history("at limit", 8),
        *make_failure_history("above", 9),
    )
    assert collect_tuples(guessing.find_failure_spikes(logins_df)) == [
        ("above", at(3600 * 168), 9, 2.0, 2.0)
    ]


def test_logging_gap_must_exceed_one_day_and_ends_at_next_event(spark):
    day = 86400
    arrivals = [
        ("punctual", 0),
        ("punctual", day),
        ("punctual", 2 * day),
        ("gone", 0),
        ("back", 2 * day),
    ]
    logins_df = events(
        spark,
        "login_events",
        *[{"computer_name": host, "arrived_at": at(s)} for host, s in arrivals],
    )
    inventory_df = events(
        spark,
        "host_inventory",
        *[{"computer_name": h} for h in ("punctual", "gone", "back", "mute")],
    )
    assert collect_tuples(log_health.find_logging_gaps(inventory_df, [logins_df])) == [
        (host, at(0), at(2 * day), host != "back") for host in ("back", "gone", "mute")
    ]


def test_masquerading_breaks_most_common_directory_ties_alphabetically(spark):
    paths = [
        "C:\\Apps\\a.exe",
        "C:\\Temp\\A.exe",
        "C:\\Temp\\b.exe",
        "C:\\Work\\b.exe",
        "C:\\Templates\\a.exe",
    ]
    processes_df = events(
        spark, "process_events", *[{"new_process_name": path} for path in paths]
    )
    assert collect_column(
        processes.find_masquerading_processes(processes_df), "event_id"
    ) == [2]
