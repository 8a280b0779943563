"""The command line: list and run jobs, keep streams running, and print the dashboard's pages."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripline import catalog, dashboard
from tripline.config import (
    ALERT_TOPICS,
    DASHBOARD_TOPICS,
    DEFAULT_POLICY,
    RECENT_RECORDS,
    Policy,
)
from tripline.models import surprise
from tripline.session import build_session
from tripline.sources.alert_sinks import AlertSink, FileAlertSink, KafkaAlertSink
from tripline.sources.folders import Folder
from tripline.sources.topics import KafkaTopicSource, RecordedTopicSource
from tripline.streaming import access, attacks, ingest, live_tables, platform, service
from tripline.streaming.context import StreamContext, await_all

_StreamStarter = Callable[[StreamContext, argparse.Namespace], Iterable[StreamingQuery]]


def _build_stream_context(args: argparse.Namespace) -> StreamContext:
    spark = build_session(args.local)
    return StreamContext(
        (
            KafkaTopicSource(args.kafka, dict(args.kafka_option))
            if args.kafka
            else RecordedTopicSource(args.records)
        ),
        Folder(spark, args.outputs),
        Folder(spark, args.checkpoints),
        None if args.every is None else timedelta(seconds=args.every),
    )


def _build_alert_sink(context: StreamContext, args: argparse.Namespace) -> AlertSink:
    client_options = {
        key: value for key, value in args.kafka_option if key.startswith("kafka.")
    }
    return (
        KafkaAlertSink(args.kafka, client_options)
        if args.kafka
        else FileAlertSink(context.outputs.path)
    )


def _build_alert_cache(outputs: Folder) -> live_tables.DashboardCache:
    """Build the dashboard cache for file-based alerts, used when running without a Kafka broker."""
    return live_tables.DashboardCache(outputs, name="dashboard_alerts")


_STREAMS: dict[str, _StreamStarter] = {
    "detections": lambda context, args: service.start_detections(
        context, _build_alert_sink(context, args), args.policy
    ),
    "dashboard-cache": lambda context, _: [
        live_tables.DashboardCache(context.outputs).start(context)
    ],
    "topic-counters": lambda context, _: [
        live_tables.TopicCounters(context.outputs).start(context)
    ],
    "host-states": lambda context, _: [
        live_tables.HostStates(context.outputs).start(context)
    ],
    "land-logins": lambda context, _: ingest.start_login_landing(context),
    "land-events": lambda context, _: [ingest.start_event_landing(context)],
    "drop-resends": lambda context, _: [ingest.start_deduplication(context)],
    "geo-throttle": lambda context, args: [
        attacks.start_geo_throttle(context, args.policy)
    ],
    "attack-sessions": lambda context, args: [
        attacks.start_attack_sessions(context, args.policy)
    ],
    "distributed-attacks": lambda context, args: [
        attacks.start_distributed_attacks(context, args.policy)
    ],
    "orphan-privileges": lambda context, args: [
        access.start_orphan_privileges(context, args.policy)
    ],
    "new-sources": lambda context, args: [
        access.start_new_sources(context, args.data_dir)
    ],
    "process-surprise": lambda context, args: [
        surprise.start_surprise_scoring(context, args.data_dir)
    ],
}
_ARCHIVE_DEPENDENT_STREAMS = {"new-sources", "process-surprise"}
_JOB_OPTIONS = ("work_dir", "policy", "topic", "day", "cutoff", "searches")


def _policy(path: str) -> Policy:
    try:
        return Policy.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=100)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in catalog.jobs().items()
        )
    )


def _run_job(args: argparse.Namespace) -> None:
    job = catalog.jobs().get(args.job)
    if job is None:
        raise SystemExit(f"unknown job {args.job!r}; see 'tripline jobs'")
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no --{min(unsupported).replace('_', '-')}")
    _write_or_show(job(build_session(args.local), args.data_dir, **options), args)


def _follow_alert_files(
    context: StreamContext, args: argparse.Namespace
) -> Iterable[StreamingQuery]:
    alerts_exist = all((context.outputs / topic).exists() for topic in ALERT_TOPICS)
    if "dashboard-cache" in args.streams and not args.kafka and alerts_exist:
        file_context = replace(context, source=FileAlertSink(context.outputs.path))
        yield _build_alert_cache(context.outputs).start(file_context, ALERT_TOPICS)


def _run_streams(args: argparse.Namespace) -> None:
    if args.data_dir is None and (
        archive_streams := _ARCHIVE_DEPENDENT_STREAMS.intersection(args.streams)
    ):
        raise SystemExit(
            f"--data-dir is needed for {' and '.join(sorted(archive_streams))}"
        )
    context = _build_stream_context(args)
    selected_queries = (
        query
        for name in dict.fromkeys(args.streams)
        for query in _STREAMS[name](context, args)
    )
    downstream_queries = _follow_alert_files(context, args)
    # Without a trigger interval, a query only processes data available at startup, so downstream queries run second.
    for queries in (
        [selected_queries, downstream_queries]
        if context.interval is None
        else [chain(selected_queries, downstream_queries)]
    ):
        await_all(queries)


def _serve(args: argparse.Namespace) -> None:
    context = _build_stream_context(args)
    platform.run_platform(context, _build_alert_sink(context, args), args.policy)


def _show_dashboard(args: argparse.Namespace) -> None:
    outputs = Folder(build_session(args.local), args.outputs)
    if args.live:
        pages = platform.LiveDashboardState(outputs).read().orderBy("topic", "entry_no")
        _write_or_show(
            pages.filter(pages.topic == args.topic) if args.topic else pages, args
        )
        return
    cached = (
        live_tables.DashboardCache(outputs)
        .read()
        .unionByName(_build_alert_cache(outputs).read())
    )
    _write_or_show(
        (
            dashboard.topic_feed(cached, args.topic)
            if args.topic
            else dashboard.overview_page(cached)
        ),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--local", type=int, metavar="CORES", help="run here instead of on a cluster"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_options.add_argument(
        "--show", type=int, default=RECENT_RECORDS, help="or else print this many rows"
    )

    parser = argparse.ArgumentParser(prog="tripline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[session_options, output_options], help="run one job to its end"
    )
    run_parser.set_defaults(action=_run_job)
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "--work-dir", help="where the job keeps stored tables, models and checkpoints"
    )
    run_parser.add_argument(
        "--policy", type=_policy, help="a JSON file of detection settings"
    )
    run_parser.add_argument(
        "--topic", choices=DASHBOARD_TOPICS, help="the topic of a dashboard page"
    )
    run_parser.add_argument(
        "--day", type=date.fromisoformat, help="the one day to backfill"
    )
    run_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="learn from, or expire, what arrived before this time",
    )
    run_parser.add_argument(
        "--search",
        dest="searches",
        action="append",
        nargs="+",
        metavar="PHRASE",
        help="one log search",
    )

    streaming_options = argparse.ArgumentParser(
        add_help=False, parents=[session_options]
    )
    source_group = streaming_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read topics from, and alert to, this cluster",
    )
    source_group.add_argument(
        "--records", help="read topic records from this Parquet file or folder"
    )
    streaming_options.add_argument(
        "--kafka-option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option for the Kafka reader; one that starts with 'kafka.' also goes to the writer",
    )
    streaming_options.add_argument(
        "--outputs", required=True, help="the folder for tables and alert files"
    )
    streaming_options.add_argument(
        "--checkpoints", required=True, help="the folder for checkpoints"
    )
    streaming_options.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; else drain and stop",
    )
    streaming_options.add_argument(
        "--policy", type=_policy, default=DEFAULT_POLICY, help="a JSON file of settings"
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[streaming_options], help="run streams side by side"
    )
    stream_parser.set_defaults(action=_run_streams)
    stream_parser.add_argument(
        "streams",
        nargs="+",
        choices=_STREAMS,
        metavar="STREAM",
        help=", ".join(_STREAMS),
    )
    stream_parser.add_argument(
        "--data-dir", help="the folder that holds the archive, for streams that learn"
    )
    subparsers.add_parser(
        "serve", parents=[streaming_options], help="run the detections with live pages"
    ).set_defaults(action=_serve)

    dashboard_parser = subparsers.add_parser(
        "dashboard",
        parents=[session_options, output_options],
        help="print a page of the cache",
    )
    dashboard_parser.set_defaults(action=_show_dashboard)
    dashboard_parser.add_argument(
        "--outputs", required=True, help="the folder that dashboard-cache writes to"
    )
    dashboard_parser.add_argument(
        "--topic",
        choices=DASHBOARD_TOPICS,
        help="this topic's page, not the front page",
    )
    dashboard_parser.add_argument(
        "--live",
        action="store_true",
        help="the pages that serve keeps, instead of the cache",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    args.action(args)
