"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from gaugeworks.llm import jobs
from gaugeworks.registry import Job
from gaugeworks.session import build_session

JOBS = (
    jobs.repeated_passages,
    jobs.toxicity_scores,
    jobs.texts_without_boilerplate,
    jobs.benchmark_leaks,
    jobs.spot_signature_classes,
    jobs.simhash_groups,
    jobs.language_model_scores,
    jobs.archived_pages,
    jobs.token_counts,
    jobs.sentence_piece_digests,
)

# Help text for the optional job parameters.
_OPTIONS = {
    "tokenizer_dir": "the folder of the tokenizer files (default: $TOKENIZER_DIR)",
    "archive_dir": "the folder to add the archives to (default: a scratch folder)",
}


def main(
    available_jobs: Sequence[Job] = JOBS, argv: Sequence[str] | None = None
) -> None:
    """Run the job from `available_jobs` named in `argv`, then write or show its result."""
    parser = argparse.ArgumentParser(
        description="Spark jobs that prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in available_jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the rows as Parquet (default: print the first)",
        )
        for name in _OPTIONS.keys() & inspect.signature(job).parameters.keys():
            subparser.add_argument("--" + name.replace("_", "-"), help=_OPTIONS[name])
    options = vars(parser.parse_args(argv))
    job, data_dir, output_path = (
        options.pop(name) for name in ("job", "data", "output")
    )
    result_df = job(build_session(), data_dir, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
