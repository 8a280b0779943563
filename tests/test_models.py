"""Tests for ML jobs: accuracy on held-out data, absence of data leakage, and degenerate inputs."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, xxhash64

from tests.support import (
    collect_dicts,
    events,
    make_record,
    total_shuffle_bytes,
    read_table_rows,
    collect_tuples,
    write_tables,
)
from tripline import config
from tripline.config import DEFAULT_CUTOFF
from tripline.functions.text import host_key
from tripline.models import classifiers, forecast, host_activity, peers, templates
from tripline.sources.folders import Folder, load_snapshot

CLASSIFIERS = [
    (classifiers.malicious_process_classifier, "process_events", "process", 0.9),
    (classifiers.login_risk_classifier, "login_events", "login", 0.94),
]
COUNTS_SCHEMA = "host int, successes bigint, failures bigint, process_starts bigint, privilege_count bigint"


@pytest.fixture(scope="module")
def large_logs(sample_data):
    return str(sample_data / "sf0.1")


def area_under_curve(positive_scores, negative_scores):
    score_diffs = np.subtract.outer(positive_scores, negative_scores)
    return np.mean((score_diffs > 0) + (score_diffs == 0) / 2)


@pytest.mark.parametrize(("job", "table", "kind", "least_area"), CLASSIFIERS)
def test_classifiers_meet_minimum_auc_on_held_out_data(
    spark, large_logs, job, table, kind, least_area
):
    verdicts = sorted(
        read_table_rows(large_logs, "analyst_verdicts"),
        key=lambda v: (v["decided_at"], v["verdict_id"]),
    )
    labels = {
        v["event_id"]: v["malicious"]
        for v in verdicts
        if v["event_kind"] == kind and v["malicious"] is not None
    }
    held_out_ids = {
        row["event_id"]
        for row in read_table_rows(large_logs, table)
        if row["arrived_at"] >= DEFAULT_CUTOFF
    }
    scored = collect_tuples(job(spark, large_logs))
    assert [row[:2] for row in scored] == [
        (event_id, labels.get(event_id)) for event_id in sorted(held_out_ids)
    ]
    assert all(0 <= score <= 1 for _, _, score in scored)
    scores_by_label = (
        [score for _, label, score in scored if label is target]
        for target in (True, False)
    )
    assert area_under_curve(*scores_by_label) >= least_area


@pytest.mark.parametrize(
    ("job", "table"), [classifier[:2] for classifier in CLASSIFIERS]
)
def test_future_events_and_held_out_labels_do_not_leak_into_scores(
    spark, company_logs, tmp_path, job, table
):
    rows = read_table_rows(company_logs, table)
    train_ids = {row["event_id"] for row in rows if row["arrived_at"] < DEFAULT_CUTOFF}
    verdicts = [
        (
            verdict
            if verdict["event_id"] in train_ids
            else verdict | {"malicious": not verdict["malicious"]}
        )
        for verdict in read_table_rows(company_logs, "analyst_verdicts")
    ]
    early_rows = [
        row
        for row in rows
        if row["arrived_at"] < DEFAULT_CUTOFF + timedelta(days=3, hours=12)
    ]
    modified_logs = write_tables(
        tmp_path, analyst_verdicts=verdicts, **{table: early_rows}
    )
    before, after = (
        dict(collect_tuples(job(spark, logs), "event_id", "score"))
        for logs in (company_logs, modified_logs)
    )
    assert after and after == pytest.approx(
        {event_id: before[event_id] for event_id in after}, abs=1e-9
    )


@pytest.mark.parametrize(
    ("job", "table"), [classifier[:2] for classifier in CLASSIFIERS]
)
def test_empty_event_gets_neutral_score_without_labels(spark, tmp_path, job, table):
    logs = write_tables(
        tmp_path, **{table: [{"event_id": 1, "arrived_at": DEFAULT_CUTOFF}] * 2}
    )
    assert collect_tuples(job(spark, logs)) == [(1, None, pytest.approx(0.5))]


def reference_activity_counts(data_dir, key_fn):
    counts_by_key = {}
    for table, count_index in (
        ("login_events", None),
        ("process_events", 2),
        ("privilege_events", 3),
    ):
        for row in {
            row["event_id"]: row for row in read_table_rows(data_dir, table)
        }.values():
            counts = counts_by_key.setdefault(key_fn(row), [0] * 5)
            counts[count_index or {True: 0, False: 1, None: 4}[row["success"]]] += 1
    return {key: tuple(counts[:4]) for key, counts in counts_by_key.items()}


def test_clusters_explain_most_of_the_variance(spark, company_logs, tmp_path):
    rows = collect_tuples(
        host_activity.host_behaviour_clusters(spark, company_logs, str(tmp_path))
    )
    counts = reference_activity_counts(company_logs, lambda row: row["computer_name"])
    hosts = sorted(
        row["computer_name"] for row in read_table_rows(company_logs, "host_inventory")
    )
    assert [row[:5] for row in rows] == [
        (host, *counts.get(host, (0, 0, 0, 0))) for host in hosts
    ]
    points = np.log1p([row[1:5] for row in rows])
    clusters = np.array([row[5] for row in rows])
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in clusters
    }
    distances = np.linalg.norm(
        points - [centroids[cluster] for cluster in clusters], axis=1
    )
    assert centroids.keys() <= set(range(8))
    assert [row[6] for row in rows] == pytest.approx(distances, abs=1e-9)
    assert (
        np.square(distances).sum() <= np.square(points - points.mean(axis=0)).sum() / 4
    )
    stored_centroids = dict(
        collect_tuples(
            load_snapshot(Folder(spark, tmp_path / "cluster_centres")),
            "cluster_no",
            "centre",
        )
    )
    assert stored_centroids == {
        cluster: pytest.approx(list(centroid))
        for cluster, centroid in centroids.items()
    }


def test_poor_model_fits_log_warnings(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(classifiers, "_ITERATIONS", 1)
    monkeypatch.setattr(host_activity, "_SEEDS", 1)
    train_df = spark.createDataFrame(
        [(["a"], True), (["b"], False)], "tokens array<string>, label boolean"
    )
    classifiers.TokenClassifier(Folder(spark, tmp_path)).train(train_df)
    hypercube_rows = [
        (host, *(100 * (host >> bit & 1) for bit in range(4))) for host in range(16)
    ]
    host_activity.cluster_hosts(
        spark.createDataFrame(hypercube_rows, COUNTS_SCHEMA), clusters=2
    )
    assert (
        "may not have converged" in caplog.text
        and "percent of the variance" in caplog.text
    )


def test_identical_hosts_form_one_cluster(spark):
    hosts_df, _ = host_activity.cluster_hosts(
        spark.createDataFrame([(n, 2, 0, 5, 1) for n in range(3)], COUNTS_SCHEMA)
    )
    assert (
        collect_tuples(hosts_df, "cluster_no", "distance")
        == [(0, pytest.approx(0))] * 3
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, company_logs):
    rows = collect_tuples(host_activity.host_day_anomaly_scores(spark, company_logs))
    daily_counts = reference_activity_counts(
        company_logs,
        lambda r: (r["computer_name"], r["event_time"] and r["event_time"].date()),
    )
    assert [row[:6] for row in rows] == sorted(
        (*key, *counts) for key, counts in daily_counts.items() if None not in key
    )
    points = np.log1p([row[2:6] for row in rows])
    centred = points - points.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(points.T, bias=True)) * centred).sum(
        axis=1
    )
    assert [row[6] for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("counts", "rank"),
    [([(7, 7, 7, 7)] * 3, 0), ([(n, n, 6, n % 2) for n in range(9)], 2)],
)
def test_anomaly_score_ignores_zero_variance_components(spark, counts, rank):
    scored_df = host_activity.with_anomaly_score(
        spark.createDataFrame([(0, *row) for row in counts], COUNTS_SCHEMA)
    )
    assert np.mean(collect_tuples(scored_df, "score")) == pytest.approx(rank)


@pytest.mark.parametrize("logs", ["company_logs", "large_logs"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, logs):
    data_dir = request.getfixturevalue(logs)
    logins = {
        row["event_id"]: row
        for row in read_table_rows(data_dir, "login_events")
        if row["success"]
    }.values()
    counts = Counter(
        (row["geo"], row["arrived_at"].replace(minute=0, second=0, microsecond=0))
        for row in logins
    )
    rows = collect_tuples(forecast.login_volume_forecast(spark, data_dir))
    hours = [DEFAULT_CUTOFF + timedelta(hours=hour) for hour in range(168)]
    assert [row[:3] for row in rows] == [
        (g, h, counts[g, h]) for g in sorted(config.ALLOWED_COUNTRIES) for h in hours
    ]
    naive_error = sum(
        (counts[geo, hour - timedelta(weeks=1)] - actual) ** 2
        for geo, hour, actual, _ in rows
    )
    assert min(row[3] for row in rows) >= 0
    assert (
        sum((predicted - actual) ** 2 for _, _, actual, predicted in rows)
        <= 0.7 * naive_error
    )


def test_forecast_learns_hourly_pattern_per_country_without_leakage(spark):
    def make_logins(geo, hour, count):
        return [
            {
                "geo": geo,
                "success": True,
                "arrived_at": DEFAULT_CUTOFF + timedelta(hours=hour),
            }
        ] * count

    midnight_offsets = range(-14 * 24, 0, 24)
    history = [
        row
        for hour in midnight_offsets
        for row in make_logins("East", hour + 2, 50)
        + make_logins("West", hour + 14, 50)
    ]
    history_only, with_future = (
        collect_tuples(
            forecast.forecast_week(
                events(spark, "login_events", *rows), ["East", "West"], DEFAULT_CUTOFF
            )
        )
        for rows in (history, history + make_logins("East", 0, 500))
    )
    assert [row[3] for row in history_only] == [row[3] for row in with_future]
    assert (history_only[2][3], history_only[14][3]) == pytest.approx((50, 0), abs=1)


def test_forecast_uses_history_of_any_age(spark):
    old_logins = [
        {
            "geo": "East",
            "success": True,
            "arrived_at": DEFAULT_CUTOFF - timedelta(weeks=60),
        }
    ] * 50
    first_hour = collect_tuples(
        forecast.forecast_week(
            events(spark, "login_events", *old_logins), ["East"], DEFAULT_CUTOFF
        )
    )[0]
    assert first_hour[3] == pytest.approx(50)


def test_templates_mask_variable_tokens_and_keep_constants(spark, tmp_path):
    # Synthetic command lines.
    rng = random.Random(1)

    def random_word():
        return "".join(rng.choices("abcdefgh", k=6))

    generators = {
        "<*>.exe --encoding utf8 --in <*>.txt": lambda: f"{random_word()}.exe --encoding utf8 --in {random_word()}.txt",
        "sync.exe <URL> --retry=<NUM>": lambda: f"SYNC.exe  https://{random_word()}.example/a\t--retry={rng.randrange(9)}",
        "edit.exe <PATH>": lambda: f'"C:\\My Apps\\edit.exe" "D:\\{random_word()} 資料.doc"',
        "login.exe --user=<*> <IP>": lambda: f"C:\\bin\\login.exe --user={random_word()} 10.0.0.{rng.randrange(99)}",
        "shell.exe -enc <BLOB>": lambda: f"shell.exe -enc {rng.choice(['QQA', '!!', 'QQA1' * 9])}",
        templates.EMPTY_TEMPLATE: lambda: rng.choice([None, "", " "]),
    }
    lines = [
        (template, make_line())
        for template, make_line in generators.items()
        for _ in range(30)
    ]
    lines += [("dump.exe lsass.exe <BLOB>", "dump.exe lsass.exe " + "QQA1" * 8000)]
    rows = [
        {
            "event_id": event_id,
            "arrived_at": DEFAULT_CUTOFF,
            "computer_name": random_word(),
            "process_command_line": line,
        }
        for event_id, (_, line) in enumerate(lines)
    ]
    result_df = templates.command_line_templates(
        spark, write_tables(tmp_path, process_events=rows * 2)
    )
    assert collect_tuples(
        result_df, "event_id", "template", "template_events", "is_rare"
    ) == [
        (
            event_id,
            template,
            30 if template in generators else 1,
            template not in generators,
        )
        for event_id, (template, _) in enumerate(lines)
    ]


def test_a_few_templates_cover_the_archive(spark, company_logs):
    process_events = read_table_rows(company_logs, "process_events")
    rows = collect_dicts(templates.command_line_templates(spark, company_logs))
    assert sorted(row["event_id"] for row in rows) == sorted(
        {row["event_id"] for row in process_events}
    )
    assert (
        len({row["template"] for row in rows})
        < len({row["process_command_line"] for row in process_events}) / 50
    )
    assert 0 < sum(row["is_rare"] for row in rows) < len(rows) / 20


def test_access_model_shuffles_and_stores_less_than_one_projection_per_edge(
    spark, tmp_path
):
    n_edges = 10_000
    logins_df = spark.range(n_edges).selectExpr(
        "id AS event_id",
        "concat('10.0.', id % 2000 div 200, '.', id % 200) AS src_ip",
        "concat('H', pmod(hash(id), 2000)) AS computer_name",
        "true AS success",
    )
    bytes_before = total_shuffle_bytes(spark)
    peers.AccessModel.learn(logins_df, Folder(spark, tmp_path))
    assert (
        total_shuffle_bytes(spark) - bytes_before + Folder(spark, tmp_path).size()
        < 1000 * n_edges
    )


def test_affinities_match_reference_random_projection_for_small_and_large_sums(
    spark, tmp_path
):
    login_counts = np.int64(np.random.default_rng(1).random((100, 2500)) < 0.01)
    login_counts[0, 5:], login_counts[1:, :3], login_counts[1:4, 3:5] = 1, 2, 1
    known_edges = [
        (f"10.0.0.{a}", f"h{h}")
        for a, h in np.argwhere(login_counts)
        for _ in range(login_counts[a, h])
    ]
    history = [(event_id, *edge, True) for event_id, edge in enumerate(known_edges)]
    logins_df = spark.createDataFrame(
        history, "event_id bigint, src_ip string, computer_name string, success boolean"
    )
    access_rows = [(a, h, f"10.0.0.{a}", f"h{h}") for a, h in np.ndindex(100, 12)]
    accesses_df = spark.createDataFrame(
        access_rows, "a int, h int, src_ip string, host string"
    )
    scored_df = peers.AccessModel.learn(logins_df, Folder(spark, tmp_path)).score(
        accesses_df, events(spark, "host_inventory")
    )

    hashes_df = spark.range(2500).select(
        *(xxhash64(lit(salt), concat(lit("h"), "id")) for salt in range(16))
    )
    signs = (np.array(hashes_df.collect())[:, :, None] >> np.arange(64) & 1).reshape(
        2500, -1
    ) * 2.0 - 1
    weights = np.log1p(login_counts) * -np.log((login_counts > 0).sum(axis=0) / 101)
    source_vectors = (
        weights @ signs / np.linalg.norm(weights @ signs, axis=1, keepdims=True)
    )
    host_vectors = weights.T @ source_vectors
    cosines = (
        source_vectors @ host_vectors.T / np.linalg.norm(host_vectors, axis=1)
    ).clip(0)
    actual = {
        (a, h): affinity
        for a, h, affinity in collect_tuples(scored_df, "a", "h", "affinity")
    }
    assert actual == pytest.approx(
        {idx: cosines[idx] for idx in np.ndindex(100, 12) if not login_counts[idx]},
        abs=1e-6,
    )


def test_affinities_approximate_exact_cosine_similarity(spark, tmp_path):
    rng = np.random.default_rng(0)
    login_counts = rng.integers(1, 4, (60, 40)) * (
        rng.random((60, 40)) < np.linspace(0.08, 0.3, 40)
    )
    login_counts[np.arange(60), np.arange(60) % 40] += 1
    pairs = [
        (f"10.0.0.{address}", f"H{host}")
        for address, host in np.ndindex(login_counts.shape)
    ]
    history = [
        {"src_ip": ip, "computer_name": host, "success": True}
        for ip, host in np.repeat(pairs, login_counts.flat, axis=0)
    ]
    model = peers.AccessModel.learn(
        events(spark, "login_events", *history), Folder(spark, tmp_path)
    )
    accesses_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, src_ip string, host string",
    )
    scored_df = model.score(
        accesses_df.withColumn("host", host_key("host")),
        events(spark, "host_inventory"),
    )

    def l2_normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    weights = np.log1p(login_counts) * -np.log((login_counts > 0).sum(axis=0) / 61)
    exact = l2_normalize(weights) @ l2_normalize(weights.T @ l2_normalize(weights)).T
    actual = np.array(
        [affinity for _, affinity in collect_tuples(scored_df, "n", "affinity")]
    )
    errors = np.abs(actual - exact[login_counts == 0])
    assert actual.min() >= 0 and errors.mean() < 0.03 and errors.max() < 0.13


def test_held_out_same_team_accesses_score_below_cross_team_accesses(spark, tmp_path):
    rng = random.Random(2)
    history, held_out, cross_team = [], [], []
    for team in range(30):
        for member in range(8):
            address, servers = f"10.0.{team}.{member}", rng.sample(
                [f"SRV-{team}x{n}" for n in range(5)], 4
            )
            history += [
                (address, host)
                for host in [*servers[1:], "GATE"]
                if host != "GATE" or team + member
            ]
            held_out.append((address, servers[0]))
            cross_team.append((address, f"SRV-{(team + rng.randrange(1, 30)) % 30}x0"))
    edge_cases = [("10.0.0.0", "GATE"), ("10.0.0.0", "OWN-1"), ("10.9.9.9", "NEW")]
    ignored = [("10.0.0.1", "gate"), ("240.0.0.1", "NEW")]
    logs = write_tables(
        tmp_path,
        login_events=[
            {
                "event_id": event_id,
                "arrived_at": DEFAULT_CUTOFF,
                "src_ip": ip,
                "computer_name": host,
                "success": True,
            }
            for event_id, (ip, host) in enumerate(history)
        ],
        topic_records=[
            make_record(
                record_id,
                config.LOGIN_TOPIC,
                {"src_ip": ip, "ComputerName": host, "success": True},
            )
            for record_id, (ip, host) in enumerate(
                (history + held_out + cross_team + edge_cases + ignored) * 2
            )
        ],
        host_inventory=[{"computer_name": "OWN-1", "ip_address": "10.0.0.0"}],
    )
    rows = collect_tuples(
        peers.unusual_access_scores(spark, logs), "src_ip", "computer_name", "score"
    )
    scores = {row[:2]: row[2] for row in rows}
    assert [row[:2] for row in rows] == sorted(held_out + cross_team + edge_cases)
    assert (
        area_under_curve(
            [scores[pair] for pair in cross_team], [scores[pair] for pair in held_out]
        )
        > 0.99
    )
    assert [scores[pair] for pair in edge_cases] == pytest.approx([0, 0, 1], abs=0.02)
