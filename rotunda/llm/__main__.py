"""Run one of the corpus jobs and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from rotunda.llm import jobs
from rotunda.session import get_session
from rotunda.sinks.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.document_languages,
        jobs.toxicity_scores,
        jobs.license_findings,
        jobs.deduplicated_lines,
        jobs.duplicate_classes,
        jobs.benchmark_overlap,
        jobs.packed_documents,
        jobs.stored_token_digests,
        jobs.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="rotunda.llm",
        description=__doc__,
        epilog="\n".join(f"{name:22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    with scratch_scope():
        JOBS[args.job](get_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
