import pyarrow.parquet as pq
import pytest

from tripline.llm import __main__ as command_line


def test_job_writes_all_output_rows(
    spark, corpus_dir, corpus_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        ["exact_copies", corpus_dir, "--output", str(tmp_path / "result")]
    )
    written_ids = pq.read_table(tmp_path / "result")["doc_id"].to_pylist()
    assert sorted(written_ids) == sorted(doc_id for doc_id, _ in corpus_rows)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert {job.__name__ for job in command_line.JOBS} <= set(
        capsys.readouterr().out.split()
    )
