"""Run one of the ready-made corpus jobs on a folder of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from dealmill.llm import queries
from dealmill.session import build_session

ARCHIVE_JOBS = (queries.pages_of_crawl, queries.audit_of_crawl)
JOBS = (
    queries.archived_pages,
    *ARCHIVE_JOBS,
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.periodic_runs,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.formatted_chats,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m dealmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        inputs = (
            "*.warc.gz files"
            if job in ARCHIVE_JOBS
            else "documents.parquet and the others"
        )
        subparser.add_argument(
            "--data", required=True, help=f"the folder that holds {inputs}"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result, as Parquet"
        )
        if job in (queries.stored_tokens, queries.archived_pages):
            subparser.add_argument(
                "--location",
                required=True,
                help="a new folder for the files that the job writes",
            )

    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (options.pop(name) for name in ("job", "data", "out"))
    job(build_session(), data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
