"""Topic names, event codes and detection settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Any

# Input event topics.
LOGIN_TOPIC = "login_logs"
PROCESS_TOPIC = "process_creation_logs"
PRIVILEGE_TOPIC = "privileges_logs"
ACCOUNT_TOPIC = "user_create_logs"
INSTALL_TOPIC = "system_install_logs"
REGISTRY_TOPIC = "registry_key_logs"
EVENT_TOPICS = (
    LOGIN_TOPIC,
    PROCESS_TOPIC,
    PRIVILEGE_TOPIC,
    ACCOUNT_TOPIC,
    INSTALL_TOPIC,
    REGISTRY_TOPIC,
)

# Topics that the four detections publish to.
GEO_ALERTS = "geo_login"
BRUTE_FORCE_ALERTS = "proc_login"
PROCESS_ALERTS = "proc_exec"
RDP_ALERTS = "rdp_priv"
ALERT_TOPICS = (GEO_ALERTS, BRUTE_FORCE_ALERTS, PROCESS_ALERTS, RDP_ALERTS)

# Dashboard topics with their display titles, and the number of recent records shown per topic.
DASHBOARD_TOPICS = {
    LOGIN_TOPIC: "User Login Events",
    PROCESS_TOPIC: "Process Creation Events",
    INSTALL_TOPIC: "Software Install Events",
    ACCOUNT_TOPIC: "User Account Creation",
    BRUTE_FORCE_ALERTS: "Suspicious Process Logins",
    GEO_ALERTS: "Suspicious Geolocation Alerts",
    PROCESS_ALERTS: "Suspicious Process Execution",
}
RECENT_RECORDS = 100

# A record is suspicious if it is in one of these topics or has one of these severities.
SUSPICIOUS_TOPICS = (BRUTE_FORCE_ALERTS, GEO_ALERTS, PROCESS_ALERTS)
SUSPICIOUS_SEVERITIES = ("high", "critical")

# Windows security event codes and logon types, as strings.
LOGON_CODE = "4624"
FAILED_LOGON_CODE = "4625"
LOGOFF_CODE = "4634"
EVENT_CODES = {
    LOGIN_TOPIC: (LOGON_CODE, FAILED_LOGON_CODE, LOGOFF_CODE),
    PROCESS_TOPIC: ("4688",),
    PRIVILEGE_TOPIC: ("4672",),
    ACCOUNT_TOPIC: ("4720",),
    INSTALL_TOPIC: ("4697",),
    REGISTRY_TOPIC: ("4657",),
}
CONSOLE_LOGON = "2"
REMOTE_DESKTOP_LOGON = "10"


@dataclass(frozen=True)
class ProcessRule:
    """Rule for classifying processes spawned by ``parent``. A ``child_contains`` of None matches any child."""

    parent: str
    child_contains: str | None
    severity: str
    technique: str | None


# Countries that staff log in from.
ALLOWED_COUNTRIES = ("USA", "Germany", "Netherlands", "India", "Singapore", "Egypt")

# Default process rules with their MITRE ATT&CK labels, and the severity used when no rule matches.
PROCESS_RULES = (
    ProcessRule(
        "winword.exe",
        "powershell",
        "high",
        "T1059.001 - PowerShell (Possible phishing macro execution)",
    ),
    ProcessRule(
        "excel.exe", "cmd", "high", "T1059.003 - Command Shell (Macro execution)"
    ),
    ProcessRule(
        "chrome.exe",
        "psexec",
        "critical",
        "T1569.002 - Service Execution (Possible lateral movement)",
    ),
    ProcessRule(
        "explorer.exe",
        "temp",
        "high",
        "T1036 - Masquerading (Execution from Temp directory)",
    ),
)
HARMLESS_SEVERITY = "low"

_DURATIONS = (
    "failure_window",
    "failure_slide",
    "correlation_range",
    "lateness",
    "max_clock_lead",
)


@dataclass(frozen=True)
class Policy:
    """Detection settings, shared by streaming and archive jobs to keep their results consistent.

    Attributes:
        allowed_countries: country allowlist; logins from any other country trigger an alert.
        process_rules: ordered rules; the last match takes precedence.
        match_child: also require the child process path to contain the rule's ``child_contains``.
        failure_threshold: minimum failed logins per source IP and window that trigger an alert.
        failure_window: duration of the brute-force sliding window.
        failure_slide: slide interval of the brute-force window.
        correlated_topic: topic whose events are joined with RDP logons.
        correlation_range: maximum time after the logon for a correlated event to trigger an alert.
        correlation_lanes: number of salt buckets used to spread a hot host across tasks in the streaming
            join. Logons are replicated to every bucket. Must not change for the lifetime of a checkpoint.
        lateness: watermark delay; how long streams wait for late events before closing a window.
        max_clock_lead: if set, watermarked streams drop events whose event time exceeds their arrival
            time by more than this. Otherwise one future-dated event would make all subsequent events late.
    """

    allowed_countries: tuple[str, ...] = ALLOWED_COUNTRIES
    process_rules: tuple[ProcessRule, ...] = PROCESS_RULES
    match_child: bool = False
    failure_threshold: int = 5
    failure_window: timedelta = timedelta(minutes=2)
    failure_slide: timedelta = timedelta(seconds=30)
    correlated_topic: str = PRIVILEGE_TOPIC
    correlation_range: timedelta = timedelta(minutes=10)
    correlation_lanes: int = 16
    lateness: timedelta = timedelta(minutes=5)
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if self.failure_threshold < 1:
            raise ValueError("failure_threshold must be at least 1")
        if not timedelta(0) < self.failure_slide <= self.failure_window:
            raise ValueError(
                "failure_slide must be positive and at most failure_window"
            )
        if self.correlation_range <= timedelta(0):
            raise ValueError("correlation_range must be positive")
        if self.correlation_lanes < 1:
            raise ValueError("correlation_lanes must be at least 1")
        if self.lateness < timedelta(0):
            raise ValueError("lateness must not be negative")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Policy:
        """Build a policy from parsed JSON, with durations in seconds and rules as objects."""
        values = {name: value for name, value in settings.items() if value is not None}
        for name in values.keys() & _DURATIONS:
            values[name] = timedelta(seconds=values[name])
        if "allowed_countries" in values:
            values["allowed_countries"] = tuple(values["allowed_countries"])
        if "process_rules" in values:
            values["process_rules"] = tuple(
                ProcessRule(**rule) for rule in values["process_rules"]
            )
        return cls(**values)


DEFAULT_POLICY = Policy()

# Default train/test cutoff: models are trained on records that arrived before this time and
# evaluated on the rest. Can be overridden per job.
DEFAULT_CUTOFF = datetime(2026, 3, 23, tzinfo=timezone.utc)
