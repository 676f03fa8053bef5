"""Runs a corpus job over a data folder, or converts ARC files, and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from tillwatch.llm import arc_to_warc, queries
from tillwatch.runtime.session import get_session

_QUERIES = (
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.exact_copies,
    queries.near_copies,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tillwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    jobs = {query: ["data_dir"] for query in _QUERIES} | {
        arc_to_warc.convert: ["arc_path", "warc_folder"]
    }
    for job, path_args in jobs.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job, paths=path_args)
    args = parser.parse_args(argv)
    args.job(
        get_session(), *(getattr(args, path_arg) for path_arg in args.paths)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
