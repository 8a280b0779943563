"""Tests for the command-line interface."""

import json

import pytest

from tests.support import collect_column, append_topic_records, make_record
from tripline import catalog, cli, config


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


@pytest.fixture
def data_dir(tmp_path):
    append_topic_records(
        tmp_path,
        [
            make_record(n, config.LOGIN_TOPIC, {"geo": geo})
            for n, geo in enumerate(["USA", "Oskuria"])
        ],
    )
    return tmp_path


def test_jobs_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == catalog.jobs().keys()


def test_run_applies_policy_file(spark, data_dir):
    (data_dir / "policy.json").write_text(
        json.dumps({"allowed_countries": ["Oskuria"]})
    )
    cli.main(
        f"run geo_alerts {data_dir} --policy {data_dir}/policy.json --output {data_dir}/out".split()
    )
    assert collect_column(spark.read.parquet(f"{data_dir}/out"), "geo") == ["USA"]


def test_stream_writes_alert_files_and_dashboard_cache(spark, data_dir, capsys):
    path_args = f"--outputs {data_dir}/out --checkpoints {data_dir}/state"
    cli.main(
        f"stream detections dashboard-cache --records {data_dir}/topic_records.parquet {path_args}".split()
    )
    assert collect_column(spark.read.json(f"{data_dir}/out/geo_login"), "geo") == [
        "Oskuria"
    ]
    cli.main(f"dashboard --outputs {data_dir}/out".split())
    assert "User Login Events|    2|" in capsys.readouterr().out
    cli.main(f"dashboard --outputs {data_dir}/out --topic login_logs".split())
    assert "Oskuria" in capsys.readouterr().out
    cli.main(f"dashboard --outputs {data_dir}/out --topic geo_login".split())
    assert "geo_violation" in capsys.readouterr().out


def test_serve_populates_live_dashboard(data_dir, capsys):
    path_args = f"--outputs {data_dir}/out --checkpoints {data_dir}/state"
    cli.main(f"serve --records {data_dir}/topic_records.parquet {path_args}".split())
    cli.main(f"dashboard --outputs {data_dir}/out --live --topic geo_login".split())
    assert "geo_violation" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run nothing data", "unknown job"),
        ("run geo_alerts data --day 2026-03-30", "takes no --day"),
        (
            "stream new-sources --records r --outputs o --checkpoints c",
            "--data-dir is needed",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(command.split())
