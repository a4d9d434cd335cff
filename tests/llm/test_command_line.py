"""Tests for the corpus jobs CLI."""

from chartloom.llm import __main__ as command_line


def test_job_writes_output_files_and_result(
    spark, sample, sample_texts, output, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(["shard_documents", "--data", sample, "--output", output])
    for table in ("result", "files/rows"):
        assert spark.read.parquet(f"{output}/{table}").count() == len(sample_texts)
