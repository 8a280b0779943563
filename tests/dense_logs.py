"""Synthetic logs for a few hosts and IP addresses, with events concentrated at window boundaries.

Timestamps fall on a 30-second grid or one microsecond off it, so ties and exact boundary values are common.
The data deliberately includes nulls in every optional field, duplicate rows and malformed payloads.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import write_tables
from tripline import config

HOSTS = ["WKS-1"] * 5 + [
    "WKS1",
    "wks-1",
    "BÜRO-2",
    "büro2",
    "SRV-3",
    "SRV-4",
    "-",
    "",
    None,
]
ADDRESSES = ["240.0.1.5"] * 5 + [
    "10.0.0.1",
    "10.0.0.3",
    "010.0.0.1",
    "240.1.0.256",
    " 240.0.1.5",
    "",
    None,
]
COUNTRIES = ["USA", "USA", "India", "usa", " USA", "Oskuria", "Oskuria", "", None]
CREATORS = [
    "chrome.exe",
    "WinWord.exe",
    "excel.exe",
    "explorer.exe",
    "cmd.exe",
    "cmd.exe",
    " cmd.exe",
    None,
]
PATHS = [
    "C:\\Sys\\cmd.exe",
    "C:\\Sys\\CMD.EXE",
    "C:\\Temp\\cmd.exe",
    "C:\\Templates\\psexec.exe",
    "C:\\Apps\\winword.exe",
    "temp\\powershell.exe",
    "chrome.exe",
    "\\excel.exe",
    "C:\\Sys\\",
    None,
]
ACCOUNT_LISTS = [["ada"], ["ADA", "ada"], ["ben", None], [None], [], None]
BROKEN_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "42",
    '"ping"',
    "severity high",
    '{"geo": "Oskuria"',
]

ARCHIVE_START = datetime(2026, 3, 22, 21, tzinfo=timezone.utc)
LIVE_START = datetime(2026, 4, 2, 23, tzinfo=timezone.utc)


class _RandomGenerator(random.Random):
    def instant(self, start, hours):
        """Return a jittered grid timestamp within ``hours`` of ``start``, occasionally 8 or 24 hours later."""
        offset = timedelta(
            hours=self.choice([0] * 18 + [8, 24]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )
        return start + timedelta(seconds=30 * self.randrange(120 * hours)) + offset

    def delay(self):
        return timedelta(seconds=self.choice([0, 0, 0, 0, 30, 60, 300, 900, 3600]))

    def pick(self, choices):
        return {name: self.choice(values) for name, values in choices.items()}


def _generate_archive_rows(rng, count, **choices):
    rows = []
    for event_id in rng.sample(range(10 * count), count):
        time = rng.instant(ARCHIVE_START, 6)
        row = {"event_time": rng.choice([time] * 30 + [None]), **rng.pick(choices)}
        if rows and rng.random() < 0.05:
            row = rng.choice(rows)
        arrived_at = time + rng.delay() + timedelta(days=rng.choice([0] * 40 + [9]))
        rows += [row | {"event_id": event_id, "arrived_at": arrived_at}] * rng.choice(
            [1] * 9 + [3]
        )
    return rows


def _generate_periodic_events(first_id, count, interval, **values):
    """Generate events at a fixed interval. Callable values are called with each event's index."""
    return [
        {"event_id": first_id + n, "arrived_at": time, "event_time": time}
        | {
            name: value(n) if callable(value) else value
            for name, value in values.items()
        }
        for n, time in enumerate(ARCHIVE_START + n * interval for n in range(count))
    ]


def _generate_logins(rng):
    logins = _generate_archive_rows(
        rng,
        3000,
        event_code=["4624", "4624", "4625", "4634", None],
        computer_name=HOSTS,
        src_ip=ADDRESSES,
        geo=COUNTRIES,
        success=[True, False, False, False, None],
        logon_type=["2", "3", "3", "10", None],
    )
    # Add 20 failures in just under a day, 20 spanning exactly a day, a clock reset and a chain of remote logins.
    day = timedelta(days=1)
    failure = {"success": False, "computer_name": "SRV-9"}
    logins += _generate_periodic_events(
        100_000, 25, day / 20, src_ip="240.0.0.20", **failure
    )
    logins += _generate_periodic_events(
        100_100, 19, day / 20, src_ip="240.0.0.21", **failure
    )
    logins += _generate_periodic_events(
        100_200, 2, day, src_ip="240.0.0.21", **failure
    )[1:]
    logins += _generate_periodic_events(
        100_400,
        2,
        day,
        computer_name="SRV-9",
        event_time=datetime(1969, 7, 1, tzinfo=timezone.utc),
    )
    hops = {
        "src_ip": lambda n: f"10.0.0.{n + 3}",
        "computer_name": lambda n: f"JMP-{n + 4}",
    }
    return (
        logins
        + _generate_periodic_events(
            100_300,
            5,
            day / 4,
            event_code="4624",
            logon_type="10",
            success=True,
            **hops,
        )[1:]
    )


def _generate_processes(rng):
    processes = _generate_archive_rows(
        rng,
        900,
        computer_name=HOSTS + [f"LAP-{n}" for n in range(4)],
        new_process_name=PATHS,
        process_creator=CREATORS,
        process_command_line=[
            " ",
            "x --ENCoding",
            "WMIC psexec wmic",
            "lsass.exe",
            "lsassXexe",
            None,
        ],
    )
    scheduled_job = {
        "computer_name": "SRV-3",
        "new_process_name": "C:\\Jobs\\tick.exe",
        "process_creator": "cmd.exe",
    }
    job_runs = _generate_periodic_events(
        100_000, 14, timedelta(minutes=25), **scheduled_job
    )
    return processes + job_runs[:5] + job_runs[6:]


def _generate_topic_records(rng):
    host = {"ComputerName": HOSTS}
    topics = {
        config.LOGIN_TOPIC: (
            1500,
            host
            | {
                "EventCode": [4624, "4624", 4625, 4634],
                "src_ip": ADDRESSES + ["10.0.0.9"],
                "geo": COUNTRIES,
            }
            | {
                "success": [True, False, False, False, False, "false", 0],
                "LogonType": [2, 3, 3, 10, "10"],
            },
        ),
        config.PROCESS_TOPIC: (
            200,
            host
            | {
                "EventCode": [4688],
                "NewProcessName": PATHS + ["new.exe"],
                "ProcessCreator": CREATORS,
            },
        ),
        config.PRIVILEGE_TOPIC: (
            300,
            host
            | {
                "EventCode": [4672, 4624],
                "AccountName": ACCOUNT_LISTS + ["cy", 7],
                "Privilege": ["SeX"],
            },
        ),
        config.ACCOUNT_TOPIC: (
            20,
            host | {"EventCode": [4720], "new_account_name": ["ada"]},
        ),
        config.INSTALL_TOPIC: (
            60,
            {
                "EventCode": [4697],
                "Security ID": ["SYSTEM", "System"],
                "AccountName": HOSTS,
            }
            | {"ServiceName": ["Known", "fresh", "FRESH", "other"]},
        ),
        config.REGISTRY_TOPIC: (
            20,
            {"EventCode": [4657], "Account Name": ["ada"], "Object Name": ["\\Run"]},
        ),
        config.GEO_ALERTS: (10, {}),
        config.RDP_ALERTS: (10, {}),
    }
    rows = []
    for topic, (count, choices) in topics.items():
        for _ in range(count):
            time = rng.instant(LIVE_START, 2)
            zoned_timestamp = time.astimezone(
                timezone(timedelta(hours=-5, minutes=-30))
            ).isoformat()
            timestamps = [time.replace(tzinfo=None).isoformat()] * 12 + [
                zoned_timestamp,
                "2026-02-30T10:00:00",
            ]
            fields = rng.pick(
                choices
                | {
                    "timestamp": timestamps,
                    "severity": ["high", "HIGH", "low", 3, None],
                }
            )
            payload = json.dumps(
                {name: value for name, value in fields.items() if rng.random() > 0.02}
            )
            payload = rng.choice(BROKEN_PAYLOADS) if rng.random() < 0.05 else payload
            for _ in range(rng.choice([1] * 9 + [3])):
                time += rng.delay()
                rows.append({"topic": topic, "arrived_at": time, "payload": payload})
    offsets = {}
    rows.sort(key=lambda row: row["arrived_at"])
    for row, record_id in zip(rows, rng.sample(range(len(rows)), len(rows))):
        topic_partition = (row["topic"], rng.randrange(2))
        offsets[topic_partition] = offsets.get(topic_partition, 999_900) + rng.choice(
            [1] * 30 + [2, 7, 2_500_000]
        )
        row.update(
            record_id=record_id,
            partition_no=topic_partition[1],
            offset_no=offsets[topic_partition],
        )
    return rows


def _generate_lookup_tables(rng, processes):
    network = 240 << 24
    ranges = [
        (network, network + 2**24 - 1, "Oskuria"),
        (network + 256, network + 511, None),
        (network + 256, network + 511, "USA"),
        (network + 262, network + 260, "India"),
        (-5, (10 << 24) + 1, "Egypt"),
    ]
    addresses = {
        "WKS-1": "10.0.0.1",
        "SRV-4": "10.0.0.1",
        "SRV-3": "10.0.0.3",
        "BÜRO-2": "10.0.0.4",
    }
    addresses |= {f"JMP-{n}": f"10.0.0.{n}" for n in range(5, 9)} | {"MUTE-0": None}
    rule_choices = {
        "parent_name": ["CMD.exe", "chrome.exe", "winword.exe", "never.exe"],
        "child_contains": ["CMD", "temp", "s_s", "%", "", None],
        "severity": ["low", "medium", "critical"],
        "technique": ["X1", None],
    }
    verdict_choices = {
        "event_kind": ["process", "process", "login"],
        "event_id": [row["event_id"] for row in processes[:300]] + [-1],
        "malicious": [True, False, None],
        "decided_at": [ARCHIVE_START, LIVE_START],
    }
    return {
        "ip_ranges": [
            {
                "range_id": range_id,
                "first_ip": first_ip,
                "last_ip": last_ip,
                "country": country,
            }
            for range_id, (first_ip, last_ip, country) in enumerate(ranges)
        ],
        "host_inventory": [
            {
                "computer_name": name,
                "ip_address": address,
                "host_role": rng.choice(["server", None]),
            }
            for name, address in addresses.items()
        ],
        "process_rules": [
            {"rule_no": rule_no, **rng.pick(rule_choices)} for rule_no in range(20)
        ],
        "analyst_verdicts": [
            {"verdict_id": verdict_id, **rng.pick(verdict_choices)}
            for verdict_id in range(900)
        ],
    }


def write_dense_logs(output_dir, seed=1):
    """Write all tables to ``output_dir`` and return its path."""
    rng = _RandomGenerator(seed)
    processes = _generate_processes(rng)
    return write_tables(
        output_dir,
        topic_records=_generate_topic_records(rng),
        login_events=_generate_logins(rng),
        process_events=processes,
        privilege_events=_generate_archive_rows(
            rng,
            400,
            computer_name=HOSTS,
            account_names=ACCOUNT_LISTS,
            privilege_name=["SeX", "SeY", None],
        ),
        account_events=_generate_archive_rows(
            rng,
            90,
            computer_name=HOSTS,
            new_account_name=["Ada", "ben", None],
            account_privileges=["Local Admin", "Local Admin", "local admin", None],
        ),
        install_events=_generate_archive_rows(
            rng, 40, account_name=HOSTS, service_name=["KNOWN", "other ", None]
        ),
        registry_events=_generate_archive_rows(
            rng,
            40,
            object_name=[
                "A\\Run",
                "RunOnce\\B",
                "A\\Runtime",
                "A\\run",
                "A\\Run ",
                None,
            ],
        ),
        **_generate_lookup_tables(rng, processes),
    )
