"""Tests that retries after a mid-task failure, such as executor loss, leave no duplicate or partial files."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark import TaskContext

from chartloom.llm import jobs, token_files, warc
from chartloom.llm.byte_vocabulary import tokenizer_path
from tests.support.compare import assert_same_rows


def fail_once(func):
    def wrapper(*args):
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return func(*args)

    return wrapper


def test_token_shards_are_identical_after_task_retries(
    spark, odd_docs, tmp_path, monkeypatch
):
    docs_df = odd_docs.where("doc_id > 10")
    tokenizer = tokenizer_path(jobs.WORD_TOKENIZER)
    token_files.write_token_files(docs_df, f"{tmp_path}/calm", tokenizer, 1)
    # Inject the failure after a shard's token IDs are written but before its index is written.
    with monkeypatch.context() as patch:
        patch.setattr(token_files, "offsets_of", fail_once(token_files.offsets_of))
        token_files.write_token_files(docs_df, f"{tmp_path}/troubled", tokenizer, 1)
    assert_same_rows(
        *(
            token_files.read_token_files(spark, f"{tmp_path}/{run}")
            for run in ("troubled", "calm")
        )
    )


def test_archives_contain_each_record_exactly_once_after_task_retries(
    spark, sample_data, output, monkeypatch
):
    for func_name in ("flat_bytes", "_index_line"):
        monkeypatch.setattr(warc, func_name, fail_once(getattr(warc, func_name)))
    data_dir = str(sample_data / "sf0.001")
    archived_df = jobs.archive_pages(
        spark, data_dir, output, datetime(2026, 1, 1, tzinfo=UTC)
    )
    assert_same_rows(
        archived_df.select("page_id"),
        jobs.read_corpus_table(spark, data_dir, "pages").select("page_id"),
    )
    assert not list(Path(output).rglob("_staging*"))
