"""Run a corpus job: ``python -m chartloom.llm JOB --data DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from chartloom.llm import jobs
from chartloom.llm.task_files import require_empty
from chartloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.archive_pages,
        jobs.benchmark_contamination,
        jobs.count_document_tokens,
        jobs.document_licenses,
        jobs.export_token_ids,
        jobs.near_duplicate_documents,
        jobs.nearest_embeddings,
        jobs.score_document_quality,
        jobs.shard_documents,
        jobs.tokenize_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its result as Parquet to ``result`` and any additional output files to ``files``."""
    parser = argparse.ArgumentParser(
        prog="python -m chartloom.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for what the job writes"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parsed = parser.parse_args(argv)

    spark = build_session(parsed.master)
    job = JOBS[parsed.job]
    require_empty(spark, parsed.output)
    job_kwargs = (
        {"output_dir": f"{parsed.output}/files"}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    job(spark, parsed.data, **job_kwargs).write.parquet(f"{parsed.output}/result")


if __name__ == "__main__":
    main()
