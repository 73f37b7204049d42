"""Run a corpus job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from carestrata.llm import jobs
from carestrata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m carestrata.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            "data_dir" in inspect.signature(job).parameters
            and job is not jobs.read_table
        ):
            subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            subparser.add_argument("data_dir", help="folder of the corpus tables")
            subparser.add_argument("result", help="path of a new Parquet table")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
